"""Short codes for vectors: each of ``PARTS`` parts of a vector by the number of its nearest codebook entry.

Components are whole numbers, the floor of 256 times the original, so codes, codebooks and
errors are the same on every machine and for every order of the rows.

An assignment needs the nearest of up to ``ENTRIES`` entries for every part. The distances of
each part to a few fixed pivots are computed once and stored with it. In each round only the
pivots' distances to the new entries are computed: by the triangle inequality, the difference
of the two is a lower bound for the distance of part and entry. The entry with the least bound
is measured first, and then only those whose bound doesn't exceed what was found.

Null vectors and those with null or non-finite components have no code. Shorter vectors are
filled up with zeros to the longest one's length, and that to a multiple of ``PARTS``.
Components beyond ``LIMIT`` / 256 count as that. Vectors with equal or null ids all have a
row; those without an id come last where ids are ordered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.llm.scratch import stored
from mallsense.llm.summed import slices_of, total
from mallsense.llm.vectors import finite, lengths, pieces

PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 4
LIMIT = 1 << 22


def whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as (row, part, component) of whole numbers, filled up to ``width`` components."""
    own = lengths(column)
    values = np.clip(np.floor(np.asarray(column.flatten(), np.float64) * 256), -LIMIT, LIMIT).astype(np.int64)
    out = np.zeros((len(own), width), np.int64)
    out[np.arange(width) < own[:, None]] = values
    return out.reshape(len(own), PARTS, width // PARTS)


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Distance of every part to every entry of the same position."""
    return np.sqrt(((parts[:, :, None] - entries[None]) ** 2).sum(-1)).astype(np.float32)


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each of ``parts`` (row, component) and its squared distance.

    ``to_pivots`` are the parts' distances to the pivots and ``from_pivots`` (pivot, entry) those of the entries.
    """
    n = len(parts)
    least = np.zeros((n, len(entries)), np.float32)
    for own, others in zip(to_pivots.T, from_pivots):
        np.maximum(least, np.abs(own[:, None] - others), out=least)
    first = least.argmin(1)
    found = ((parts - entries[first]) ** 2).sum(1)
    # What single precision may have added to a bound.
    slack = 1 + 1e-6 * float(to_pivots.max(initial=0) + from_pivots.max(initial=0))
    near = least <= (np.sqrt(found) + slack)[:, None]
    near[np.arange(n), first] = True
    row, entry = np.nonzero(near)
    # Equal distances go to the lower number.
    ranked = ((parts[row] - entries[entry]) ** 2).sum(1) * ENTRIES + entry
    best = np.minimum.reduceat(ranked, np.searchsorted(row, np.arange(n))) if n else ranked
    return best % ENTRIES, best // ENTRIES


@dataclass
class Codebooks:
    """Entries (part, number, component) and the pivots that are fixed for all rounds."""

    entries: np.ndarray
    pivots: np.ndarray

    def assign(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and squared distances of the nearest entries, each (row, part)."""
        between = distances(self.pivots.transpose(1, 0, 2), self.entries)
        both = [nearest(parts[:, i], to_pivots[:, i], self.entries[i], between[:, i]) for i in range(PARTS)]
        return np.stack([b[0] for b in both], 1), np.stack([b[1] for b in both], 1)


def _pivots(entries: np.ndarray) -> np.ndarray:
    """Of each part's first entries some that are far from each other."""
    chosen = []
    for own in entries:
        picked = [0]
        while len(picked) < min(PIVOTS, len(own)):
            apart = ((own[:, None] - own[picked][None]) ** 2).sum(-1).min(1)
            picked.append(int(apart.argmax()))
        chosen.append(own[picked])
    return np.array(chosen)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    n = batch.num_rows
    parts = np.frombuffer(b"".join(batch["parts"].to_pylist()), np.int32).reshape(n, PARTS, -1).astype(np.int64)
    return parts, np.frombuffer(b"".join(batch["to_pivots"].to_pylist()), np.float32).reshape(n, PARTS, -1)


def encode(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label) and the codebooks, as an array (part, entry, component).

    A row has vec_id, label, code (two hexadecimal digits a part) and error, the squared
    distance of the vector's whole numbers from what its code stands for.
    """
    rows = vectors.where(finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(PARTS, -(-longest // PARTS) * PARTS)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(ENTRIES).toArrow()
    start = whole(first["embedding"].combine_chunks(), width).transpose(1, 0, 2)
    books = Codebooks(start, _pivots(start) if start.size else start)
    schema = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, "

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, width):
            parts = whole(batch["embedding"], width)
            to_pivots = distances(parts, books.pivots)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([p.tobytes() for p in parts.astype(np.int32)], pa.binary()),
                 pa.array([p.tobytes() for p in to_pivots], pa.binary())], ["vec_id", "label", "parts", "to_pivots"])

    table = stored(rows.mapInArrow(measured, schema + "parts binary, to_pivots binary"), "vector-parts")
    size = books.entries.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, size, width // PARTS + 1), np.int64)
        for batch in pieces(batches, width):
            parts, to_pivots = _arrays(batch)
            numbers = books.assign(parts, to_pivots)[0]
            for i in range(PARTS):
                np.add.at(sums[i, :, :-1], numbers[:, i], parts[:, i])
                sums[i, :, -1] += np.bincount(numbers[:, i], minlength=size)
        own = slices_of(sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in own], pa.int32()), pa.array([s for _, s in own], pa.binary())],
                                         ["slice", "counts"])

    for _ in range(ROUNDS if size else 0):
        sums = total(table.mapInArrow(summed, "slice int, counts binary"), PARTS * size * (width // PARTS + 1))
        sums = sums.view(np.int64).reshape(PARTS, size, -1)
        used = sums[:, :, -1:] > 0
        books.entries = np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books.entries)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, width):
            numbers, errors = books.assign(*_arrays(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([row.tobytes().hex() for row in numbers.astype(np.uint8)], pa.string()),
                 pa.array(errors.sum(1), pa.int64())], ["vec_id", "label", "code", "error"])

    return table.mapInArrow(coded, schema + "code string, error long"), books.entries
