"""Token ids of a corpus in compact files that decode block by block.

The files are Parquet tables in ascending order of document. A row is a block of whole
documents: their ids follow each other as 64-bit words in Simple-8b coding. The top four
bits of a word select how many ids it packs and at what width (``PACKED`` of ``WIDTH``
bits); selector 15 stands for one value too wide for any of them, which is taken from the
block's list of escapes. Each block has its number of tokens per document and the
position of its first id in the file, so a reader can start at any block.

Rows: a null text is an empty one, and an empty text has only the end id. Rows with equal
or null document ids all stay; nulls come first and ties follow the hash of their text.
An empty corpus makes files without blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallsense.llm.text_units import UnitValues, plain_words

PACKED = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTH = 60 // PACKED
ESCAPE = 15
#: Ids that a word takes, by selector.
TAKEN = np.array([*PACKED, 1, 1])
BLOCK_IDS = 1 << 17

BLOCK_SCHEMA = ("part int, first_id long, doc_ids array<long>, n_tokens array<long>, "
                "words binary, escapes binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escaped values of unsigned 64-bit ``ids``, each word as full as can be."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    ids = np.ascontiguousarray(ids, np.uint64)
    small = ids.astype(np.uint32) if ids.max() < 1 << 32 else ids
    widths = np.unique(WIDTH)
    # class_[i]: how many of the widths are too small for id i.
    class_ = np.zeros(n, np.uint8)
    for width in widths[widths <= int(ids.max()).bit_length()].tolist():
        class_ += small >= small.dtype.type(1 << width)
    # selector[i]: the fullest word that can start at i, by the widest class among the ids it takes.
    selector = np.where(class_ < len(widths), len(PACKED) - 1, ESCAPE).astype(np.uint8)
    most, reach = class_, 1
    for s in range(len(PACKED) - 2, -1, -1):
        while reach < min(PACKED[s], n):
            most = np.maximum(most[:-1], class_[reach:])
            reach += 1
        fits = most <= np.searchsorted(widths, WIDTH[s])
        if reach < PACKED[s] or most.min() > 8:  # no word of 8 or more ids will be found either
            break
        selector[:len(fits)][fits] = s
    after = (np.arange(n) + TAKEN[selector]).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = after[at]
    starts = np.array(starts)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[chosen != ESCAPE]).tolist():
        here = np.flatnonzero(chosen == s)
        first, word = starts[here], words[here]
        for k in range(PACKED[s]):
            word |= ids[first + k] << np.uint64(k * WIDTH[s])
        words[here] = word
    return words, ids[starts[chosen == ESCAPE]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` made into ``words`` and ``escapes``."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    taken = TAKEN[chosen]
    starts = np.cumsum(taken) - taken
    ids = np.zeros(int(taken.sum()), np.uint64)
    for s, (count, width) in enumerate(zip(PACKED.tolist(), WIDTH.tolist())):
        here = np.flatnonzero(chosen == s)
        for k in range(count if len(here) else 0):
            ids[starts[here] + k] = words[here] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    ids[starts[chosen == ESCAPE]] = escapes
    return ids


def _piece_ids(units: UnitValues, piece: str) -> bytes:
    """Ids of one piece as the bytes of 32-bit integers."""
    ids = [units.special[piece]] if piece in units.special else [t.id for t in units.tokenizer.model.tokenize(piece)]
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> UnitValues:
    return UnitValues(tokenizer_file, _piece_ids, b"".join)


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write its ids, then ``end_id``, to ``path``.

    The tokenizer must drop white space between words and treat words apart from each other.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, known = TaskContext.get().partitionId(), _word_ids(tokenizer_file)
        end = np.array([end_id], np.uint32).tobytes()
        doc_ids, coded, held, first = [], [], 0, 0

        def block() -> pa.RecordBatch:
            words, escapes = pack(np.frombuffer(b"".join(coded), np.uint32))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([[len(x) // 4 for x in coded]], pa.list_(pa.int64())),
                pa.array([words.tobytes()]), pa.array([escapes.tobytes()])],
                ["part", "first_id", "doc_ids", "n_tokens", "words", "escapes"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                coded.append(b"".join(known.values(plain_words(text.as_py() or ""))) + end)
                held += len(coded[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    first += held
                    doc_ids, coded, held = [], [], 0
        if doc_ids:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: doc_id, start (ids before it), n_tokens, ids_crc32 of its ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["escapes"], np.uint64))
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(starts + row["first_id"]), pa.array(row["n_tokens"], pa.int64()),
                    pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())],
                    ["doc_id", "part", "at", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    # One row per file: the ids in all files before it.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    read = blocks.mapInArrow(documents, "doc_id long, part int, at long, n_tokens long, ids_crc32 long")
    return read.join(before, "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
