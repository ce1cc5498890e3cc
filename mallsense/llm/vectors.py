"""Vectors of a table as numpy arrays, and which of them can be compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there, without null, infinite or undefined components."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))


def lengths(column: pa.Array) -> np.ndarray:
    """Number of components of each vector."""
    return np.diff(np.asarray(column.offsets))


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list array that all have ``width`` components, in double precision."""
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of about half a million components, which bounds what is computed for them at once."""
    for batch in batches:
        rows = max(1, (1 << 19) // max(1, width))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
