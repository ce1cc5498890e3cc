"""Words of many texts at once, as 64-bit hashes in numpy.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return. Hashes come from running sums of a polynomial over the bytes, so a batch of
texts takes a few array operations and no object per word. Bytes are taken ``SLICE`` at a time, so
a very long text needs memory for its words only. Equal words have equal hashes on every machine; two given unequal ones agree with a probability of about 2 to the power -64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mallsense.llm.scratch import give_back

_BASE = 0x9E3779B97F4A7C15
SLICE = 1 << 20
#: Which of the 256 byte values stand between words, between lines, and begin a character of UTF-8.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BREAKS = np.arange(256) == 10
CHARACTERS = (np.arange(256) & 0xC0) != 0x80


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base % 2**64, np.uint64)]))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_table: list[np.ndarray] = []


def _tables() -> list[np.ndarray]:
    """Powers of the base and of its inverse, for the places in a slice."""
    if not _table:
        _table[:] = _powers(_BASE, SLICE), _powers(pow(_BASE, -1, 2**64), SLICE)
    return _table


@dataclass
class Texts:
    """Some texts after one another: their bytes and where each begins; the last entry is the end."""

    data: np.ndarray
    at: np.ndarray

    def _slices(self) -> Iterator[tuple[int, int]]:
        for start in range(0, len(self.data), SLICE):
            yield start, min(start + SLICE, len(self.data))

    def spans(self, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs without bytes in ``gaps``; none crosses from one text to the next."""
        starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in self._slices():
            gap = gaps[self.data[a:b]]
            before, after = np.ones(b - a, bool), np.ones(b - a, bool)
            before[1:], after[:-1] = gap[:-1], gap[1:]
            if a:
                before[0] = gaps[self.data[a - 1]]
            if b < len(self.data):
                after[-1] = gaps[self.data[b]]
            before[self.at[slice(*np.searchsorted(self.at, [a, b]))] - a] = True
            after[self.at[slice(*np.searchsorted(self.at, [a, b], "right"))] - a - 1] = True
            starts.append(np.flatnonzero(~gap & before) + a)
            ends.append(np.flatnonzero(~gap & after) + a + 1)
        return np.concatenate(starts), np.concatenate(ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hashes of the given stretches of bytes, in order; ``lower`` takes A to Z for a to z."""
        powers, inverse = _tables()
        codes = _LOWER_CODES if lower else _CODES
        found, before = np.zeros(len(starts), np.uint64), np.zeros(1, np.uint64)
        for a, b in self._slices():
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(codes[self.data[a:b]] * powers[:b - a], out=sums[1:])
            sums *= np.uint64(pow(_BASE, a, 2**64))
            sums += before
            own = slice(*np.searchsorted(starts, [a, b]))
            found[own] -= sums[starts[own] - a]
            own = slice(*np.searchsorted(ends, [a, b], "right"))
            found[own] += sums[ends[own] - a]
            before = sums[-1:]
        for a, b in self._slices():
            own = slice(*np.searchsorted(starts, [a, b]))
            found[own] *= inverse[starts[own] - a] * np.uint64(pow(_BASE, -a, 2**64))
        return mix(found)

    def count(self, kinds: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Number of bytes in ``kinds`` before each of ``places``, which are in order."""
        found, before = np.zeros(len(places), np.int64), 0
        for a, b in self._slices():
            sums = np.zeros(b - a + 1, np.int64)
            np.cumsum(kinds[self.data[a:b]], out=sums[1:])
            own = slice(*np.searchsorted(places, [a, b], "right"))
            found[own] = sums[places[own] - a] + before
            before += int(sums[-1])
        return found


def small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of at most ``rows``, to bound what a task holds for them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    give_back()


def groups(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[int, int, Texts]]:
    """``texts`` (nulls: empty) in groups of about ``size`` bytes, a longer text alone, with the rows that each covers."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` words in a row."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        total *= np.uint64(_BASE)
        total += words[k:k + len(total)]
    return mix(total)
