"""Quality rules on how much of a text repeats itself.

The share of a text's characters inside repeated n-grams of 5 to 10 words, and inside
repeated lines, is measured with rolling hashes. Only what comes again counts: the first
occurrence is no repetition. A text is kept if it passes the base rules (50 words, at most
half of them in repeated three-word windows) and no share exceeds its bound.

A null, empty or blank text has no words, so it fails the base rules. Rows with equal or
null ids are judged each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.llm.word_hashes import BREAKS, CHARACTERS, SLICE, SPACES, Texts, groups, mix, ngrams

#: Largest share of characters in repeated n-grams, by their number of words.
NGRAM_BOUNDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in repeated lines.
LINE_BOUND = 0.20
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those are not the first of their kind."""
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        for start in range(0, len(keys), SLICE):
            own = keys[start:start + SLICE]
            several[start:start + SLICE] = twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own
        found = np.flatnonzero(several)
        _, first = np.unique(keys[found], return_index=True)
        later[found] = True
        later[found[first]] = False
    return several, later


def _covered(windows: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the windows that start at the given words."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + width, -1)
    return np.cumsum(change[:-1]) > 0


def measure_texts(texts: Texts) -> dict[str, np.ndarray]:
    """Counts and verdict for each of ``texts``."""
    n_texts = len(texts.at) - 1
    starts, ends = texts.spans(SPACES)
    bounds = np.searchsorted(starts, texts.at)
    owner = np.repeat(np.arange(n_texts, dtype=np.int32), np.diff(bounds))
    # A hash of the text's number makes equal words of different texts unequal.
    own = mix(np.arange(1, n_texts + 1, dtype=np.uint64) << np.uint64(20))
    words = texts.hashes(starts, ends)
    word_chars = texts.count(CHARACTERS, ends) - texts.count(CHARACTERS, starts)
    out = {"n_words": np.diff(bounds), "n_symbols": np.diff(texts.count(_SYMBOL, texts.at)),
           "word_chars": np.bincount(owner, word_chars, n_texts).astype(np.int64)}
    total = np.maximum(out["word_chars"], 1)

    def windows(n: int) -> np.ndarray:
        return np.flatnonzero(owner[n - 1:] == owner[:len(owner) - n + 1]) if len(owner) >= n else np.zeros(0, np.int64)

    def grams(n: int, at: np.ndarray) -> np.ndarray:
        keys = ngrams(words, n)[at]
        keys ^= own[owner[at]]
        return keys

    at = windows(3)
    several, _ = _again(grams(3, at))
    out["n_repeat_words"] = np.bincount(owner[_covered(at[several], 3, len(words))], minlength=n_texts)

    good = np.ones(n_texts, bool)
    at = at[several]  # a longer n-gram can only come again where its first three words do
    for n, bound in NGRAM_BOUNDS.items():
        at = at[at + n <= len(owner)]
        at = at[owner[at] == owner[at + n - 1]]
        several, later = _again(grams(n, at))
        inside = _covered(at[later], n, len(words))
        share = np.bincount(owner[inside], word_chars[inside], n_texts) / total
        out[f"dup_{n}gram_share"] = share
        good &= share <= bound
        at = at[several]

    line_starts, line_ends = texts.spans(BREAKS)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    of = np.searchsorted(texts.at, line_starts, "right") - 1
    _, later = _again(texts.hashes(line_starts, line_ends) ^ own[of])
    out["n_dup_lines"] = np.bincount(of[later], minlength=n_texts)
    spent = np.concatenate([[0], np.cumsum(word_chars)])
    line_chars = spent[np.searchsorted(starts, line_ends)] - spent[np.searchsorted(starts, line_starts)]
    share = np.bincount(of[later], line_chars[later], n_texts) / total
    out["dup_line_share"] = share
    out["base_failed"] = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    out["kept"] = ~out["base_failed"] & good & (share <= LINE_BOUND)
    return out


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Counts, shares and the verdict ``kept`` for every row of ``docs`` (doc_id, text)."""
    shares = [*(f"dup_{n}gram_share" for n in NGRAM_BOUNDS), "dup_line_share"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in groups(batch["text"]):
                found = measure_texts(texts)
                columns = [pa.array(found[c], pa.int64()) for c in COUNTS]
                columns += [pa.array(found[c], pa.bool_()) for c in ("base_failed", "kept")]
                columns += [pa.array(found[c], pa.float64()) for c in shares]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, end - row), *columns],
                                                 ["doc_id", *COUNTS, "base_failed", "kept", *shares])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean",
                        *(f"{c} double" for c in shares)])
    return rows.mapInArrow(measured, schema)


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules, with all their columns."""
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [measure_texts(texts)["kept"] for _, _, texts in groups(batch.column(place))]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(kept, docs.schema)
