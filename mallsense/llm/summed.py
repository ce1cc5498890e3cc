"""Fixed-size arrays of counts, filled by many tasks and added up by Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 16


def slices_of(counts: np.ndarray) -> list[tuple[int, bytes]]:
    """Numbered parts of one task's array of counts, without those that are all zero."""
    return [(i, part.tobytes()) for i, part in enumerate(np.split(counts.astype(np.uint64), SLICES)) if part.any()]


def total(slices: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' arrays of ``size`` counts, from rows of (slice int, counts binary)."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                own = np.frombuffer(counts.as_py(), np.uint64)
                sums[i] = sums[i] + own if i in sums else own
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                ["slice", "counts"])

    schema = "slice int, counts binary"
    out = np.zeros((SLICES, size // SLICES), np.uint64)
    # First within the partitions of the input, then one sum for each slice.
    for row in slices.mapInArrow(added, schema).repartition(SLICES, "slice").mapInArrow(added, schema).collect():
        out[row["slice"]] = np.frombuffer(row["counts"], np.uint64)
    return out.ravel()
