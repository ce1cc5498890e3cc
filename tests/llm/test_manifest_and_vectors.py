"""Merkle manifest, learned partitions and vector codes against brute force, on small tables with odd rows."""

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mallsense.llm import learned_partitions, merkle, vector_codes


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves):
    """Root of a tree, and the digests beside each leaf's way to it."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, a in enumerate(at):
            run = a // 8 * 8
            paths[i].append(("".join(leaves[run:a]), "".join(leaves[a + 1:run + 8])))
            at[i] = a // 8
        leaves = [sha(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 8, "b": 9, "é": 65, "B": 1}, {f"g{i:02}": i % 3 + 1 for i in range(70)}, {"a": 600}])
def test_manifest_equals_a_tree_built_by_hand(spark, sizes):
    chances = np.random.default_rng(0)
    ids = {g: sorted({int(x) for x in chances.integers(-2**62, 2**62, n - n // 2)} | set(range(n // 2))) for g, n in sizes.items()}
    rows = [(g, i, sha(str(g), str(i)), "x") for g, own in ids.items() for i in own]
    got = merkle.prove(spark.createDataFrame(rows, "group string, id long, leaf string, path2 string").repartition(3))
    got = {(r.group, r.id): r for r in got.withColumn("folded", merkle.fold("path", F.col("leaf"))).withColumn(
        "proof", merkle.proof("path")).collect()}
    groups = sorted(ids, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: brute_tree([sha(str(g), str(i)) for i in ids[g]]) for g in groups}
    root, over = brute_tree([trees[g][0] for g in groups])
    assert len(got) == len(rows)
    for g, top in zip(groups, over):
        for i, path in zip(ids[g], trees[g][1]):
            r = got[g, i]
            assert (r.subroot, r.root, r.folded) == (trees[g][0], root, root)
            assert [tuple(x) for x in r.path] == path + top
            assert r.proof == sha(*(a + b for a, b in path + top))


def test_manifest_shows_what_changed_and_which_ids_clash(spark):
    # Two equal rows, two unlike ones with the same id, and rows without an id.
    rows = [("a", 1, "aa"), ("a", 1, "aa"), ("a", 2, "bb"), ("a", 2, "cc"), ("a", None, "dd"), (None, None, "ee")]
    got = merkle.prove(spark.createDataFrame(rows, "group string, id long, leaf string")).withColumn(
        "right", merkle.fold("path", F.col("leaf")) == F.col("root")).withColumn(
        "changed", merkle.fold("path", F.lit("other")) == F.col("root"))
    assert sorted((r.leaf, r.right) for r in got.collect()) == [
        ("aa", True), ("aa", True), ("bb", True), ("cc", False), ("dd", True), ("ee", True)]
    assert not any(r.changed for r in got.collect())
    assert merkle.prove(spark.createDataFrame([], "group string, id long, leaf string")).count() == 0


def test_field_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([("é", None, "", -5)], "a string, b string, c string, d long").select(
        *(merkle.field(F.col(c)).alias(c) for c in "abcd")).first()
    assert tuple(row) == ("2:é", "-", "0:", "2:-5")


# Null and zero vectors, null and undefined components, a shorter one and rows without an id.
ODD = [(9001, None), (9002, [0.0] * 32), (9003, [None] + [0.5] * 31), (9004, [math.nan] * 32), (9005, [math.inf] * 32),
       (9000, [0.5] * 7), (9100, [0.25] * 7), (None, [0.1] * 32), (9006, [])]


def embeddings(spark, vectors, odd=True):
    rows = [(i, v.tolist(), int(i % 3) or None) for i, v in enumerate(vectors)] + [(i, v, 7) for i, v in ODD if odd]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)


def test_search_finds_the_nearest_and_measures_exactly(spark):
    chances = np.random.default_rng(4)
    centres = chances.normal(size=(30, 32))
    vectors = (centres[chances.integers(0, 30, 3000)] + 0.5 * chances.normal(size=(3000, 32))).astype(np.float32)
    vectors[::3] = vectors[0]  # a third of all are equal
    table = embeddings(spark, vectors)
    got = collections.defaultdict(list)
    for r in learned_partitions.search(table, F.col("vec_id") % 50 == 0).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert got.pop(9000) == [(1, 9100, pytest.approx(0.25 * 7**0.5))] and got.pop(9100)[0][1] == 9000
    assert sorted(got) == list(range(0, 3000, 50))
    found, exact = 0, vectors.astype(float)
    for query, rows in got.items():
        apart = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        assert [r[0] for r in sorted(rows)] == list(range(1, 11)) and query not in {r[1] for r in rows}
        assert all(score == pytest.approx(apart[i], abs=1e-12) for _, i, score in rows)
        assert sorted(rows) == [(n, *r[1:]) for n, r in enumerate(sorted(rows, key=lambda r: (r[2], r[1])), 1)]
        apart[query] = np.inf
        want = np.lexsort((np.arange(3000), apart))[:10].tolist()
        found += len({r[1] for r in rows} & set(want))
        if query % 3 == 0:
            assert [r[1] for r in sorted(rows)] == want
    assert found >= 0.9 * 10 * len(got)


def test_search_of_few_vectors_returns_all(spark):
    table = embeddings(spark, np.eye(32, dtype=np.float32)[:4], odd=False)
    got = learned_partitions.search(table, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 2), (3, 3)]
    assert learned_partitions.search(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("count", [0, 5, 700])
def test_codes_equal_a_full_comparison(spark, count):
    vectors = np.random.default_rng(5).normal(0, 0.5, (count, 32)).astype(np.float32)
    vectors[1::4] = vectors[:1]
    codes, books = vector_codes.encode(embeddings(spark, vectors, odd=False))
    parts = np.floor(vectors.astype(float) * 256).astype(int).reshape(count, 16, 2)
    want = parts[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        apart = ((parts[:, :, None] - want[None]) ** 2).sum(-1)
        if count:
            numbers, errors = apart.argmin(2), apart.min(2).sum(1)
        for i in range(0 if last or not count else 16):
            for entry in set(numbers[:, i].tolist()):
                own = parts[numbers[:, i] == entry, i]
                want[i, entry] = own.sum(0) // len(own)
    assert (books == want).all()
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert got == {i: ("".join(f"{x:02x}" for x in numbers[i]), errors[i]) for i in range(count)}


def test_codes_of_odd_vectors(spark):
    codes, _ = vector_codes.encode(embeddings(spark, np.ones((3, 32), np.float32) * 1e30))
    got = collections.Counter(r.vec_id for r in codes.collect())
    assert got == collections.Counter([0, 1, 2, 9002, 9000, 9100, None, 9006])
