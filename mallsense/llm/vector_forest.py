"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again at the median of their projections on a random
direction, until a leaf holds about ``LEAF`` of them. Vectors close to a split go both ways
(spill). Those that meet in a leaf are compared exactly, in double precision; two that are
alike are rarely apart in all trees. Medians come from a sample of ``SAMPLE`` vectors; where
it has run out, splits are at zero. All vectors are indexed.

Splits through a group of near copies tear it apart, as its members differ in all directions
alike. Where vectors have more links than a leaf has room for, by the sample, they are
therefore compared around a centre too: a vector whose cosine with the centre is high enough
for a link meets everything within twice that angle, and so all that it is linked with.

For the others, up to ``QUERIES`` sampled vectors, half of them those with the most links, are
compared with all vectors, and trees are added until they find ``RECALL`` of these links, or
of ``PAIRS`` of them.

Equal vectors are one member with a count. A pair counts in the first leaf that it shares
and nowhere else, so leaves return a count and a link per vector, never pairs. A leaf that
is much too large, as around a centre, is compared in blocks.

Vectors that are null, zero or have null or non-finite components are linked with nothing.
Vectors of unequal length are never compared. A vector without an id is linked like others, but
never names a component, unless none of its vectors has an id; those are all kept. Members are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.llm.components import components
from mallsense.llm.scratch import stored

LEAF = 300
SAMPLE = 20_000
SPILL = 0.08
BLOCK = 3_000
QUERIES = 400
PAIRS = 50_000
RECALL = 0.97


class Tree:
    """One tree: a direction for each level, and a threshold and margin for each node."""

    def __init__(self, number: int, depth: int, sample: np.ndarray):
        self.number, self.depth = number, depth
        chances = np.random.default_rng([7, number])
        width = sample.shape[1]
        self.directions = chances.normal(size=(depth, width)) / np.sqrt(width)
        self.thresholds: dict[int, float] = {}
        nodes = np.ones(len(sample), np.int64)
        self.margins = [SPILL * float(np.std(sample @ d)) if len(sample) else 0.0 for d in self.directions]
        for direction in self.directions:
            at = sample @ direction
            order = np.argsort(nodes, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1):
                if len(part) >= 8:
                    self.thresholds[int(nodes[part[0]])] = float(np.median(at[part]))
            nodes = 2 * nodes + (at > self._threshold(nodes))

    def _threshold(self, nodes: np.ndarray) -> np.ndarray:
        own, place = np.unique(nodes, return_inverse=True)
        return np.array([self.thresholds.get(n, 0.0) for n in own.tolist()])[place] if len(nodes) else np.zeros(0)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the leaves that they reach; near a split, both."""
        rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        for direction, margin in zip(self.directions, self.margins):
            beyond = (vectors @ direction)[rows] - self._threshold(nodes)
            right, left = beyond > -margin, beyond <= margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes


class Centres:
    """Centres of the groups in which vectors have more links than a leaf has room for."""

    def __init__(self, sample: np.ndarray, most: float, least: float):
        """``most`` is the number of links within ``sample`` that trees can do with."""
        self.links = np.concatenate([np.zeros(0, np.int64), *(
            (sample[i:i + 512] @ sample.T >= least).sum(1) - 1 for i in range(0, len(sample), 512))])
        self.reach = 2 * least * least - 1 - 1e-9 if least > 0 else -2.0
        self.covered = np.zeros(len(sample), bool)
        centres = []
        for i in np.argsort(-self.links, kind="stable").tolist():
            if self.links[i] <= most:
                break
            if not self.covered[i]:
                centre = units(sample[sample @ sample[i] >= least].mean(0, keepdims=True))[0]
                if centre @ sample[i] < least:
                    centre = sample[i]
                centres.append(centre)
                self.covered |= sample @ centre >= least
                self.covered[i] = True
        self.centres = np.array(centres).reshape(-1, sample.shape[1])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the centres within reach."""
        return np.nonzero(vectors @ self.centres.T >= self.reach)


def enough_trees(depth: int, sample: np.ndarray, queries: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> list[Tree]:
    """Trees that find ``RECALL`` of ``pairs``, the numbers of ``queries`` and the vectors linked with them.

    Both the share of all pairs and the mean share of a query count.
    """
    query, linked = pairs
    apart = np.ones(len(query), bool)
    own = np.bincount(query, minlength=len(queries))
    trees: list[Tree] = []
    while True:
        trees.append(Tree(len(trees) + 1, depth, sample))
        if not depth:
            return trees
        rows, nodes = trees[-1].leaves(queries)
        reached = np.unique((rows << 40) + nodes)
        rows, nodes = trees[-1].leaves(linked)
        apart[rows[np.isin((query[rows] << 40) + nodes, reached)]] = False
        lost = np.bincount(query[apart], minlength=len(queries))
        if len(trees) >= depth + 3 and max(lost.sum() / max(1, own.sum()), (lost / np.maximum(own, 1)).sum() / max(
                1, (own > 0).sum())) <= 1 - RECALL:
            return trees


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare_leaf(code: int, ids: np.ndarray, counts: np.ndarray, vectors: np.ndarray, codes: list[np.ndarray],
                 least: float, between: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a leaf the number of others linked first here, and the least id of its group.

    ``codes`` has all leaves of each vector; with ``between`` (a block number each), only
    vectors of unequal blocks are compared.
    """
    n = len(ids)
    links, root = np.zeros(n, np.int64), np.arange(n)
    earlier = np.concatenate(codes)
    owner = np.repeat(np.arange(n), [len(c) for c in codes])
    owner, earlier = owner[earlier < code], earlier[earlier < code]
    _, place, times = np.unique(earlier, return_inverse=True, return_counts=True)
    shared = times[place] > 1
    columns = np.unique(place[shared], return_inverse=True)[1]
    met = np.zeros((n, columns.max() + 1 if len(columns) else 1), bool)
    met[owner[shared], columns] = True
    met = np.packbits(met, axis=1)
    unit = units(vectors)
    for start in range(0, n, 512):
        near = unit[start:start + 512] @ unit.T >= least
        for i, row in enumerate(near, start):
            others = np.flatnonzero(row[i + 1:]) + i + 1
            if between is not None:
                others = others[between[others] != between[i]]
            if len(columns):
                others = others[~(met[others] & met[i]).any(1)]
            if not len(others):
                continue
            links[i] += counts[others].sum()
            links[others] += counts[i]
            for other in np.unique(root[others]).tolist():
                a, b = sorted((other, int(root[i])))
                if a != b:
                    root[root == b] = a
    return links, ids[root]


def linked_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): n_links, component_id and kept, for cosines of ``least`` or more."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    members = stored(rows.where(sound).groupBy("embedding").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies")).withColumn("member", F.xxhash64("embedding")), "vectors")
    widths = [r[0] for r in members.groupBy(F.size("embedding")).count().orderBy(F.desc("count")).collect()]
    counts = stored(members.select("member", F.lit(0).cast("long").alias("links"), F.col("member").alias("root")).limit(0), "none")
    for width in widths:
        counts = counts.union(_forest(members.where(F.size("embedding") == width), width, least))
    counts = stored(counts, "leaf-links")
    groups = components(counts.select(F.col("member").alias("a"), F.col("root").alias("b")))
    found = members.join(counts.groupBy("member").agg(F.sum("links").alias("links")), "member", "left").join(
        groups, F.col("member") == F.col("node"), "left").select(
        F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "member").alias("root"), "least")
    names = found.groupBy("root").agg(F.min("least").alias("name"))
    found = found.drop("least").join(names, "root")
    component = F.coalesce("name", "vec_id")
    return rows.join(found, F.col("embedding") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _forest(members: DataFrame, width: int, least: float) -> DataFrame:
    """Rows (member, links, root) from the leaves of all trees over vectors of one length."""
    n = members.count()
    depth = max(0, int(np.ceil(np.log2(max(1, n / LEAF)))))
    arrow = members.orderBy(F.xxhash64("member")).limit(SAMPLE).select("embedding").toArrow()
    sample = units(arrow["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, width))
    centres = Centres(sample, LEAF * len(sample) / n if depth else n, least)
    others = np.flatnonzero(~centres.covered)
    densest = others[np.argsort(-centres.links[others], kind="stable")[:QUERIES // 2]]
    queries = sample[np.union1d(densest, others[:QUERIES // 2])]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = units(batch["embedding"].flatten().to_numpy().reshape(-1, width))
            cosines = queries @ own.T
            query, row = np.nonzero((cosines >= least) & (cosines < 1 - 1e-12))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array([v.tobytes() for v in own[row]], pa.binary())],
                                             ["query", "vector"])

    found = members.select("embedding").mapInArrow(linked, "query long, vector binary").orderBy(
        F.xxhash64("vector")).limit(PAIRS).toArrow() if depth else None
    pairs = (found["query"].to_numpy(), np.frombuffer(b"".join(found["vector"].to_pylist())).reshape(-1, width)
             ) if depth else (np.zeros(0, np.int64), sample[:0])
    forest = [centres, *enough_trees(depth, sample, queries, pairs)]

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                own = part["embedding"].flatten().to_numpy().reshape(-1, width)
                found = [tree.leaves(units(own)) for tree in forest]
                rows = np.concatenate([r for r, _ in found])
                codes = np.concatenate([(t << 48) + leaves for t, (_, leaves) in enumerate(found)])
                order = np.lexsort([codes, rows])
                rows, codes = rows[order], codes[order]
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
                all_codes = pa.array([codes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                raw = pa.array([v.tobytes() for v in own], pa.binary())
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes), part["member"].take(take), part["copies"].take(take), raw.take(take),
                     all_codes.take(take)], ["leaf", "member", "copies", "vector", "leaves"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def found() -> pa.RecordBatch:
            ids, copies, raw, codes, own = zip(*held)
            ids = np.array(ids)
            links, root = compare_leaf(
                key[0], ids, np.array(copies), np.frombuffer(b"".join(raw)).reshape(-1, width),
                [np.frombuffer(c, np.int64) for c in codes], least, np.array(own) if key[1] != key[2] else None)
            some = links > 0
            return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(root[some])],
                                              ["member", "links", "root"])

        for batch in batches:
            for *new, member, copies, vector, codes, own in zip(*(batch[c].to_pylist() for c in (
                    "leaf", "i", "j", "member", "copies", "vector", "leaves", "own"))):
                if new != key:
                    if len(held) > 1:
                        yield found()
                    key, held = new, []
                held.append((member, copies, vector, codes, own))
        if len(held) > 1:
            yield found()

    dealt = stored(members.mapInArrow(grown, "leaf long, member long, copies long, vector binary, leaves binary"), "leaves")
    sizes = dealt.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = dealt.join(sizes, "leaf").withColumn("own", F.pmod(F.xxhash64("member"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    return blocks.repartition("leaf", "i", "j").sortWithinPartitions("leaf", "i", "j", "member").mapInArrow(
        compared, "member long, links long, root long")
