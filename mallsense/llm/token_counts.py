"""Token counts of texts without making their tokens.

Byte-pair merging starts from a piece's symbols and joins the adjacent pair of lowest rank
until none is left, so a piece has as many tokens as it had symbols, less its merges. The
pairs wait in a heap; a linked list over the symbols finds the neighbours of a merged pair.

A null text counts as an empty one, with no bytes and no tokens. Rows with equal or null
ids all stay. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.llm.text_units import UnitValues, plain_words


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens that ``symbols`` merge into."""
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    left = len(symbols)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j >= len(symbols) or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two has merged with another neighbour
        symbols[i] = joined = pair[0] + pair[1]
        symbols[j] = ""
        left -= 1
        after[i] = k = after[j]
        if k < len(symbols):
            before[k] = i
            pair = joined, symbols[k]
            if pair in ranks:
                heappush(heap, (ranks[pair], i, pair))
        h = before[i]
        if h >= 0:
            pair = symbols[h], joined
            if pair in ranks:
                heappush(heap, (ranks[pair], h, pair))
    return left


@lru_cache(maxsize=2)
def _word_counts(tokenizer_file: str) -> UnitValues:
    ranks: dict[tuple[str, str], int] = {}

    def tokens(units: UnitValues, piece: str) -> int:
        if not ranks:
            ranks.update((pair, rank) for rank, pair in enumerate(units.merges))
        if piece in units.special or len(piece) == 1:
            return 1
        return count_merged([*piece[:-1], piece[-1] + units.word_end], ranks)

    return UnitValues(tokenizer_file, tokens, sum)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes, n_tokens and over_limit, whether those exceed ``limit``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_counts(tokenizer_file)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            counts = [sum(known.values(plain_words(text.as_py()))) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
