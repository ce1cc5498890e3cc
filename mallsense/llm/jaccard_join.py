"""Exact join of documents whose word shingles have a Jaccard similarity of 0.8 or more.

One minus the similarity is a metric, which lets the join divide the documents by their
distance to pivots and compare them within small regions only.

1. Every single shingle is a pivot of the first level. A set is nearest to the pivots that
   it contains; the first of them in a fixed order is its home. A set at a distance of at
   most 0.2 lacks at most a fifth of the shingles, so it is enough to copy each set from its
   home to the regions of the pivots that follow, as far as that fifth goes: this is the
   window of boundary documents. Shingles that are common in the corpus come last in the
   order, so they rarely found a region.
2. The least set of each region becomes a pivot of the second level. All regions with the
   same pivot form one cell, which a document enters once, however many regions led to it.
3. Counting a set's shingles in equal parts of the hash range maps it to a coarse space where
   no two sets are further apart than before. Members of a cell that are too far from all
   others even there leave it; the rest regroup under the least of those within reach.
4. Within a cell each set in turn is the pivot of those that are left. The triangle
   inequality on distances to the cell's pivot, and the sizes, exclude most pairs; sets that
   are linked already, if by way of others, need no comparison. A very large cell is divided
   into blocks, and every two blocks meet in a task of their own.

Documents with equal sets are one member, so copies cost nothing. The result is exact but
for collisions of 64-bit hashes.

A document with fewer than five words has all of them as its only shingle. Null, empty and
blank texts have no shingle and are linked with nothing. Rows with equal ids are compared
like others; a null id never names a component, unless all of its rows have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mallsense.llm.components import components
from mallsense.llm.scratch import stored
from mallsense.llm.summed import slices_of, total
from mallsense.llm.word_hashes import SPACES, groups, mix, ngrams, small

WORDS = 5
#: Similarity in hundredths.
LEAST = 80
#: Counters of the corpus-wide sketch of shingle frequencies; its size is fixed.
COUNTERS = 1 << 18
#: A set's shingles are counted in so many parts of the hash range that a part has 4 to 8.
LEAST_PARTS = 64
#: Members of a cell up to which all distances in the coarse space are taken.
COARSE = 2_000
#: Members that one task compares; larger cells are divided.
BLOCK = 20_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, group in groups(texts):
        starts, ends = group.spans(SPACES)
        words = group.hashes(starts, ends, lower=True)
        bounds = np.searchsorted(starts, group.at)
        del starts, ends  # a long text has many words
        grams = ngrams(words, WORDS)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            found = grams[a:b - WORDS + 1] if b - a >= WORDS else ngrams(words[a:b], max(1, b - a))
            found.sort()
            new = np.ones(len(found), bool)
            new[1:] = found[1:] != found[:-1]
            yield found[new]


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit hash for a sorted set."""
    places = mix(np.arange(1, len(shingles) + 1, dtype=np.uint64))
    return int(mix(np.array([(shingles * (places | np.uint64(1))).sum()], np.uint64)).view(np.int64)[0])


def coarse(shingles: np.ndarray) -> np.ndarray:
    """A set's counts in each part of the hash range, up to 255."""
    bits = (max(LEAST_PARTS, len(shingles) // 4) - 1).bit_length()
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _summaries(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_key, n_shingles, set, coarse) for documents, and each task's sketch as (slice, counts)."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "n_shingles", "set", "coarse", "slice", "counts"]
        seen = np.zeros(COUNTERS, np.int64)
        for batch in small(batches):
            sets = list(shingle_sets(batch["text"]))
            sizes = [len(s) for s in sets]
            hashes = [set_hash(s) if len(s) else None for s in sets]
            if sets:
                seen += np.bincount(_slot(np.concatenate(sets)), minlength=COUNTERS)
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()),
                 pa.array([coarse(s).tobytes() for s in sets], pa.binary()),
                 none.cast(pa.int32()), none.cast(pa.binary())], names)
        for i, counts in slices_of(seen):
            yield pa.RecordBatch.from_arrays(
                [*[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.binary()),
                 pa.array([i], pa.int32()), pa.array([counts], pa.binary())], names)

    return docs.mapInArrow(summed, "doc_id long, text_key long, n_shingles long, set long, coarse binary, slice int, counts binary")


def commonness(counts: np.ndarray) -> np.ndarray:
    """A class from 0 (rare) to 15 for each counter: how far it exceeds what chance explains."""
    usual = np.median(counts)
    excess = np.maximum((counts - usual) / np.sqrt(usual + 1) / 4, 1e-9)
    return np.clip(np.ceil(np.log2(excess)), 0, 15).astype(np.uint8)


def _windows(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """Rows (pivot, set): each set in its home region and in those within the window."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in small(batches):
            pivots, members = [], []
            for shingles in shingle_sets(batch["text"]):
                if not len(shingles) or (name := set_hash(shingles)) in done:
                    continue
                done.add(name)
                n = len(shingles) + LEAST * -len(shingles) // 100 + 1
                rank = classes[_slot(shingles)].astype(np.uint64) << np.uint64(60)
                rank |= shingles >> np.uint64(4)
                pivots.append(shingles[np.argpartition(rank, n - 1)[:n]] if n < len(shingles) else shingles)
                members.append(np.full(n, name))
            if pivots:
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(pivots)), pa.array(np.concatenate(members))],
                                                 ["pivot", "set"])

    return docs.mapInArrow(dealt, "pivot long, set long")


def _cells(windows: DataFrame) -> DataFrame:
    """Rows (cell, set): the least set of each region with company, and all sets of the region."""

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, least = None, None  # the region under way, and its least set
        for batch in batches:
            pivots, sets = batch["pivot"].to_numpy(), batch["set"].to_numpy()
            if not len(pivots):
                continue
            new = np.ones(len(pivots), bool)
            new[1:] = pivots[1:] != pivots[:-1]
            new[0] = pivots[0] != last
            # Rows are in order, so a region's first set is its least.
            firsts = np.flatnonzero(new)
            cell = np.concatenate([[least if least is not None else 0], sets[firsts]])[np.cumsum(new)]
            pairs = np.unique(np.stack([cell, sets])[:, cell != sets], axis=1)
            last, least = pivots[-1], cell[-1]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["cell", "set"])

    regions = windows.repartition("pivot").sortWithinPartitions("pivot", "set")
    pairs = regions.mapInArrow(celled, "cell long, set long").distinct()
    return pairs.union(pairs.select("cell", F.col("cell").alias("set")).distinct())


def within_reach(maps: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each set the first one that it may be linked with, if by way of others, by their coarse maps.

    Sets of similar size have maps of equal length, or one of twice the other's, whose
    neighbouring parts are then added up.
    """
    root = np.arange(len(maps))
    parts = np.array([len(m) for m in maps])
    for level in np.unique(parts).tolist():
        same, double = np.flatnonzero(parts == level), np.flatnonzero(parts == 2 * level)
        rows = [maps[i].astype(np.int16) for i in same]
        rows += [np.minimum(maps[i].reshape(-1, 2).sum(1, dtype=np.int16), 255) for i in double]
        table, members = np.array(rows), np.concatenate([same, double])
        for k, i in enumerate(same.tolist()):
            others = k + 1 + np.flatnonzero(root[members[k + 1:]] != root[i])
            total = sizes[members[others]] + sizes[i]
            others = others[(100 + LEAST) * np.abs(sizes[members[others]] - sizes[i]) <= (100 - LEAST) * total]
            if len(others):
                apart = np.abs(table[others] - table[k]).sum(1, dtype=np.int64)
                near = (100 + LEAST) * apart <= (100 - LEAST) * (sizes[members[others]] + sizes[i])
                for other in np.unique(root[members[others[near]]]).tolist():
                    a, b = sorted((other, int(root[i])))
                    root[root == b] = a
    return root


def _refined(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows (cell, set) of ``cells`` that have others within reach, under the least of those.

    Cells above ``COARSE`` stay as they are; the comparison by blocks divides them later.
    """

    def regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, names, maps, sizes = None, [], [], []

        def found() -> pa.RecordBatch:
            named = np.array(names, np.int64)
            root = within_reach([np.frombuffer(m, np.uint8) for m in maps], np.array(sizes))
            stay = np.bincount(root, minlength=len(root))[root] > 1
            return pa.RecordBatch.from_arrays([pa.array(named[root[stay]]), pa.array(named[stay])], ["cell", "set"])

        for batch in batches:
            for key, name, size, counts in zip(*(batch[c].to_pylist() for c in ("cell", "set", "n_shingles", "coarse"))):
                if key != cell:
                    if len(names) > 1:
                        yield found()
                    cell, names, maps, sizes = key, [], [], []
                names.append(name)
                maps.append(counts)
                sizes.append(size)
        if len(names) > 1:
            yield found()

    large = stored(cells.groupBy("cell").count().where(F.col("count") > COARSE).select("cell"), "large-cells")
    rows = cells.join(large, "cell", "left_anti").join(sets, "set").repartition("cell").sortWithinPartitions("cell", "set")
    return rows.mapInArrow(regrouped, "cell long, set long").union(
        cells.join(large, "cell", "left_semi").select("cell", "set")).distinct()


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (set, shingles) for the documents ``wanted`` (text_key, set)."""

    def slots(batch: pa.RecordBatch) -> np.ndarray:
        return _slot(batch["text_key"].to_numpy().view(np.uint64))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            marks[slots(batch)] = 1
        for i, part in slices_of(marks):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part])], ["slice", "counts"])

    # A filter of fixed size keeps most of the other texts out of the join.
    marks = total(wanted.select("text_key").mapInArrow(marked, "slice int, counts binary"), COUNTERS) > 0

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marks[slots(batch)]))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # rows with equal ids and texts share a key; one of them is enough
        for batch in small(batches):
            sets, names = list(shingle_sets(batch["text"])), batch["set"].to_pylist()
            same = np.zeros(len(sets), bool)
            for i, (shingles, name) in enumerate(zip(sets, names)):
                same[i] = len(shingles) > 0 and name not in done and set_hash(shingles) == name
                if same[i]:
                    done.add(name)
            yield pa.RecordBatch.from_arrays(
                [batch["set"], pa.array([s.tobytes() for s in sets], pa.binary())], ["set", "shingles"]
            ).filter(pa.array(same))

    texts = docs.select("text_key", "text").mapInArrow(likely, "text_key long, text string")
    joined = texts.join(wanted, "text_key").select("set", "text")
    return joined.mapInArrow(made, "set long, shingles binary")


def link_members(sets: list[np.ndarray]) -> np.ndarray:
    """For each of ``sets`` the number of the first one that it is linked with, if by way of others."""
    n = len(sets)
    root = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    mark = np.zeros(codes.max() + 1, bool)
    from_pivot = None
    for i in range(n - 1):
        left = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
        small, large = np.minimum(sizes[left], sizes[i]), np.maximum(sizes[left], sizes[i])
        near = 100 * small >= LEAST * large
        if from_pivot is not None:
            near &= np.abs(from_pivot[left] - from_pivot[i]) <= 1 - LEAST / 100 + 1e-9
        elif n > 2:
            near[:] = True  # the distances to the first set serve all later ones
        left = left[near]
        if not len(left):
            continue
        lengths = sizes[left]
        stops = np.cumsum(lengths)
        places = np.arange(stops[-1]) + np.repeat(ends[left] - stops, lengths)
        own = codes[ends[i] - sizes[i]:ends[i]]
        mark[own] = True
        shared = np.add.reduceat(mark[codes[places]], stops - lengths, dtype=np.int64)
        mark[own] = False
        union = sizes[i] + lengths - shared
        if from_pivot is None:
            from_pivot = np.zeros(n)
            from_pivot[left] = 1 - shared / union
        for other in np.unique(root[left[100 * shared >= LEAST * union]]).tolist():
            a, b = sorted((other, int(root[i])))
            root[root == b] = a
    return root


def _links(members: DataFrame) -> DataFrame:
    """Links (a, b) from each set to the first of its group, for members (cell, i, j, set, shingles)."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, names, sets = None, [], []

        def found() -> pa.RecordBatch:
            named = np.array(names, np.int64)
            root = link_members(sets) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            other = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(named[other]), pa.array(named[root[other]])], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("cell", "i", "j", "set")))
            for (*key, name), shingles in zip(keys, batch["shingles"]):
                if key != cell:
                    if len(sets) > 1:
                        yield found()
                    cell, names, sets = key, [], []
                if not names or names[-1] != name:
                    names.append(name)
                    sets.append(np.frombuffer(shingles.as_py(), np.uint64))
        if len(sets) > 1:
            yield found()

    return members.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j", "set").mapInArrow(
        linked, "a long, b long")


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, set and root, the least set reachable by links."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Ids may be null or repeated; with its text, a row is told apart from all that differ.
    docs = docs.withColumn("text_key", F.xxhash64("doc_id", "text"))
    summaries = stored(_summaries(docs), "summaries")
    classes = commonness(total(summaries.where("slice is not null").select("slice", "counts"), COUNTERS))
    rows = summaries.where("slice is null")
    members = rows.where("set is not null").groupBy("set").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("coarse").alias("coarse"))

    cells = stored(_refined(stored(_cells(_windows(docs, classes)), "regions"), members.drop("text_key")), "cells")
    wanted = stored(members.select("text_key", "set").join(cells.select("set").distinct(), "set"), "members")
    blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    dealt = cells.join(blocks, "cell").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cell", "set", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    groups_of = components(_links(dealt.join(_sets(docs, wanted), "set")))

    return rows.join(groups_of, rows["set"] == groups_of["node"], "left").select(
        "doc_id", "n_shingles", "set", F.coalesce("root", "set").alias("root"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles and component_id, the least id reachable by links."""
    named = _grouped(docs)
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return named.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, that of the least id; rows without words all stay."""
    no_id = F.lit(-(1 << 63))  # stands for null, which never equals anything
    chosen = _grouped(docs).where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), "doc_id", "set")).alias("first")).select(
        F.coalesce("first.doc_id", no_id).alias("id"), F.col("first.set").alias("set"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = [set_hash(s) if len(s) else None for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array(sets, pa.int64())], ["row", "id", "set"])

    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), no_id).alias("id"), "text")
    schema = StructType([StructField("row", rows.schema["row"].dataType), StructField("id", LongType()),
                         StructField("set", LongType())])
    marked = rows.mapInArrow(named, schema)
    first = marked.join(chosen, ["id", "set"], "left_semi").groupBy("id", "set").agg(F.first("row").alias("row"))
    return first.select("row.*").union(marked.where("set is null").select("row.*"))
