"""Nearest neighbours by partitions that are learned from a graph of neighbours.

The graph links each of up to ``SAMPLE`` vectors with its ``NEIGHBOURS`` nearest ones. It is cut
into parts of equal size, so that few links cross, by moving vectors to the part that most of
their neighbours are in. A small network then learns in which parts the neighbours of a vector
are. It assigns all vectors of the table to parts, and names for each query the parts to look in.

How many parts a query looks in is found by measuring: the true neighbours of ``TRIALS`` vectors,
compared with the whole table, have to be in them with a share of ``RECALL``. Where neighbours
are spread at random, that is most of the parts. A small table has one part and an exact search.

Within its parts a query meets all vectors, in blocks, and distances are exact, so a part of any
size is shared by many tasks. Of equally near vectors the ones with smaller ids are taken, and
equal vectors are always in one part.

Vectors that are null, zero or have null or non-finite components take no part, nor do those
without an id. Vectors of unequal length are never compared: those unlike the sample's most
common length form a part for each length. A query is never its own neighbour, nor are others
with its id; an id that unlike vectors share has neighbours for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallsense.llm.scratch import give_back, stored
from mallsense.llm.vectors import finite, lengths, pieces, rows_of

SAMPLE, PART, MOST_PARTS, NEIGHBOURS = 8192, 128, 64, 10
TRIALS, RECALL = 300, 0.95
BLOCK, QUERIES = 16_384, 4_096


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, by products: fast, with rounding errors."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of each vector."""
    found = []
    for start in range(0, len(vectors), 128):
        apart = squared(vectors[start:start + 128], vectors)
        apart[np.arange(len(apart)), np.arange(start, start + len(apart))] = np.inf
        found.append(np.argpartition(apart, k - 1, 1)[:, :k])
    return np.concatenate(found)


def cut_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Parts of nearly equal size with few links between them; ``parts`` is a power of two.

    Halving along the widest direction gives the first parts. Then vectors move to where most
    of their neighbours are, those that gain most first, as long as sizes stay within a tenth.
    """
    n = len(vectors)
    part = np.zeros(n, np.int64)
    for level in range(parts.bit_length() - 1):
        for own in range(2**level):
            rows = np.flatnonzero(part == own)
            centred = vectors[rows] - vectors[rows].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[rows[np.argsort(along, kind="stable")[len(rows) // 2:]]] += 2**level
    chances = np.random.default_rng(1)
    least, most = int(0.9 * n / parts), int(1.1 * n / parts) + 1
    for _ in range(rounds):
        votes = votes_of(graph, part, parts)
        gain = votes - votes[np.arange(n), part][:, None]
        best = gain.argmax(1)
        gain = gain[np.arange(n), best]
        size, moved = np.bincount(part, minlength=parts), 0
        # Half of them at a time, or neighbours would keep changing places.
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if chances.random() < 0.5 and size[best[i]] < most and size[part[i]] > least:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if moved * 500 < n:
            break
    return part


def votes_of(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """How many links each vector has to every part, in both directions."""
    n, k = graph.shape
    a, b = np.repeat(np.arange(n), k), graph.ravel()
    return (np.bincount(a * parts + part[b], minlength=n * parts)
            + np.bincount(b * parts + part[a], minlength=n * parts)).reshape(n, parts).astype(float)


@dataclass
class Router:
    """A network with one hidden layer that rates the parts for a vector of ``width`` components."""

    width: int
    parts: int
    scale: float
    weights: list[np.ndarray]

    def rate(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(vectors * self.scale @ self.weights[0] + self.weights[1], 0)
        return hidden @ self.weights[2] + self.weights[3]


def train(vectors: np.ndarray, wanted: np.ndarray, hidden: int = 128, passes: int = 30, step: float = 2e-3) -> Router:
    """Fit a router to the shares ``wanted`` (vector, part) by gradient steps with momentum."""
    n, width = vectors.shape
    parts = wanted.shape[1]
    chances = np.random.default_rng(2)
    router = Router(width, parts, 8 / max(float(np.sqrt((vectors**2).sum(1).mean())), 1e-300), [
        chances.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros((hidden, parts)), np.zeros(parts)])
    mean, spread, t = [0.0] * 4, [0.0] * 4, 0
    for _ in range(passes if parts > 1 else 0):
        for rows in np.array_split(chances.permutation(n), -(-n // 256)):
            inputs = vectors[rows] * router.scale
            active = np.maximum(inputs @ router.weights[0] + router.weights[1], 0)
            rates = active @ router.weights[2] + router.weights[3]
            shares = np.exp(rates - rates.max(1, keepdims=True))
            error = (shares / shares.sum(1, keepdims=True) - wanted[rows]) / len(rows)
            back = error @ router.weights[2].T * (active > 0)
            t += 1
            for i, slope in enumerate((inputs.T @ back, back.sum(0), active.T @ error, error.sum(0))):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                spread[i] = 0.999 * spread[i] + 0.001 * slope**2
                router.weights[i] = router.weights[i] - step * mean[i] / (1 - 0.9**t) / (np.sqrt(spread[i] / (1 - 0.999**t)) + 1e-8)
    return router


def learn(rows: DataFrame) -> tuple[Router, np.ndarray]:
    """A router for ``rows`` (embedding), and the unlike vectors of its sample."""
    sample = rows.orderBy(F.xxhash64("embedding"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return train(np.zeros((1, 1)), np.ones((1, 1))), np.zeros((0, 1))
    own = lengths(sample)
    width = int(np.bincount(own).argmax())
    vectors = np.unique(rows_of(sample.filter(pa.array(own == width)), width), axis=0)
    parts = min(MOST_PARTS, 1 << max(0, (len(vectors) // PART).bit_length() - 1))
    if parts == 1:
        return train(vectors, np.ones((len(vectors), 1))), vectors
    graph = neighbour_graph(vectors, NEIGHBOURS)
    part = cut_graph(vectors, graph, parts)
    votes = votes_of(graph, part, parts)
    votes[np.arange(len(part)), part] += NEIGHBOURS / 2
    return train(vectors, votes / votes.sum(1, keepdims=True)), vectors


def parts_needed(index: DataFrame, router: Router, trials: np.ndarray, k: int) -> int:
    """In how many parts the ``k`` nearest vectors of ``trials`` are to be looked for, to find ``RECALL`` of them."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((len(trials), 0)), np.zeros((len(trials), 0), np.int64)]
        for batch in pieces(batches, router.width):
            part = np.asarray(batch["part"])
            apart = squared(trials, rows_of(batch["embedding"], router.width))
            both = [np.concatenate([best[0], apart], 1), np.concatenate([best[1], np.broadcast_to(part, apart.shape)], 1)]
            near = np.argsort(both[0], 1, "stable")[:, :k + 1]
            best = [np.take_along_axis(x, near, 1) for x in both]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(trials)), best[0].shape[1])), pa.array(best[0].ravel()), pa.array(best[1].ravel())],
            ["trial", "apart", "part"])

    if router.parts == 1:
        return 1
    found = index.where(F.col("part") >= 0).select("embedding", "part").mapInArrow(compared, "trial long, apart double, part long")
    order = Window.partitionBy("trial").orderBy("apart", "part")
    # The nearest is the vector itself.
    true = found.withColumn("place", F.row_number().over(order)).where(F.col("place").between(2, k + 1)).toPandas()
    ranks = np.argsort(np.argsort(-router.rate(trials), 1, "stable"), 1)[true["trial"], true["part"]]
    return 1 + int(np.sort(ranks)[min(len(ranks) - 1, int(np.ceil(RECALL * len(ranks))) - 1)]) if len(ranks) else router.parts


def closest(query: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its number, the ids of its ``k`` nearest vectors but those with its own id, and their distances."""
    for start in range(0, len(query), 64):
        apart = squared(query[start:start + 64], vectors)
        apart[own[start:start + 64, None] == ids] = np.inf
        # Products round: what may be among the nearest is measured again, component by component.
        room = 1e-12 * float((query[start:start + 64] ** 2).sum(1).max() + (vectors**2).sum(1).max())
        limit = np.partition(apart, k - 1, 1)[:, k - 1] if apart.shape[1] > k else np.full(len(apart), np.finfo(float).max)
        for i, row in enumerate(apart, start):
            near = np.flatnonzero((row <= limit[i - start] + room) & (row < np.inf))
            exact = np.sqrt(((vectors[near] - query[i]) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            yield np.full(len(best), i), ids[near[best]], exact[best]


def search(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) for those of them that ``queries`` selects.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance.
    """
    sound = finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", queries.alias("asks"))
    router, sample = learn(rows)
    give_back()
    kind = rows.schema["embedding"].dataType.simpleString()

    def rated(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sample's length and what the router says on them."""
        same = lengths(column) == router.width
        return same, router.rate(rows_of(column.filter(pa.array(same)), router.width))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, router.width):
            part = -lengths(batch["embedding"]).astype(np.int64)
            same, rates = rated(batch["embedding"])
            part[same] = rates.argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], [*batch.schema.names, "part"])

    index = stored(rows.mapInArrow(assigned, f"vec_id long, embedding {kind}, asks boolean, part long"), "vector-index")
    chances = np.random.default_rng(3)
    enough = parts_needed(index, router, sample[chances.permutation(len(sample))[:TRIALS]], k)
    sizes = index.groupBy("part").agg(F.count("*").alias("n"))
    held = np.zeros(router.parts, np.int64)
    for row in sizes.where("part >= 0").collect():
        held[row["part"]] = row["n"]

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max(router.width, 64 * router.parts)):
            same, rates = rated(batch["embedding"])
            order = np.argsort(-rates, 1, "stable")
            # More parts where the first ones hold too few vectors.
            before = np.cumsum(held[order], 1) - held[order]
            take = (np.arange(router.parts) < enough) | (before < k + 1)
            chosen = iter([row[t].tolist() for row, t in zip(order, take)])
            own = [next(chosen) if s else [-n] for s, n in zip(same.tolist(), lengths(batch["embedding"]).tolist())]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(own, pa.list_(pa.int64()))],
                                             ["vec_id", "embedding", "parts"])

    asked = index.where("asks").select("vec_id", "embedding").distinct().mapInArrow(
        routed, f"vec_id long, embedding {kind}, parts array<long>").select(
        "vec_id", F.xxhash64("embedding").alias("query"), "embedding", F.explode("parts").alias("part"))
    asked = stored(asked, "vector-queries")
    # Large parts are dealt out in blocks, and so are their queries.
    grid = stored(sizes.join(asked.groupBy("part").agg(F.count("*").alias("asked")), "part").select(
        "part", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("asked") / QUERIES).alias("turns")), "vector-grid")
    salt = F.xxhash64("vec_id", "embedding")
    left = asked.join(grid, "part").select(
        "vec_id", "query", "embedding", "part", F.pmod(salt, "turns").alias("turn"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    right = index.join(grid, "part").select(
        "vec_id", "embedding", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"),
        F.pmod(salt, "blocks").alias("block"))

    def compared(asking: pa.Table, others: pa.Table) -> pa.Table:
        names = ["query_id", "query", "vec_id", "score"]
        if asking.num_rows and others.num_rows:
            asking, others = asking.combine_chunks(), others.combine_chunks()
            width = int(lengths(asking["embedding"].chunk(0))[0])
            own = np.asarray(asking["vec_id"])
            found = list(closest(rows_of(asking["embedding"].chunk(0), width), rows_of(others["embedding"].chunk(0), width),
                                 own, np.asarray(others["vec_id"]), k))
            row, ids, scores = map(np.concatenate, zip(*found))
            return pa.table([own[row], np.asarray(asking["query"])[row], ids, scores], names)
        return pa.table([pa.array([], pa.int64())] * 3 + [pa.array([], pa.float64())], names)

    keys = ["part", "turn", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        compared, "query_id long, query long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
