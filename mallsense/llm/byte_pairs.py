"""Byte-pair encoding and decoding with forced boundaries.

Tokens only grow by joining neighbours, so two bytes that stand side by side in no token of
the vocabulary always end up in different ones. Every such place is a certain cut: the
fragments between cuts are encoded on their own and their ids put together, and as there are
far fewer distinct fragments than words, most are met again.

A null text is encoded as an empty one: no ids, and an empty text when decoded. Rows with
equal or null ids all stay.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.llm.scratch import give_back
from mallsense.llm.text_units import UnitValues, byte_symbols, spaced_words


class Codec:
    """Encoder and decoder of one byte-level tokenizer file."""

    def __init__(self, tokenizer_file: str):
        self.units = UnitValues(tokenizer_file, lambda _, piece: self._piece(piece), b"".join, 200_000, 200_000)
        special = self.units.special
        self.inside = {token[i:i + 2] for token in self.units.vocab if token not in special
                       for i in range(len(token) - 1)}
        self.fragments: dict[str, bytes] = {}
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.bytes_of = [b""] * (1 + max([*self.units.vocab.values(), *special.values()]))
        for token, i in self.units.vocab.items():
            self.bytes_of[i] = bytes(map(byte_of.__getitem__, token))
        for token, i in special.items():
            self.bytes_of[i] = token.encode()

    def cuts(self, piece: str) -> list[str]:
        """``piece`` cut between every two bytes that no token has side by side."""
        fragments, start = [], 0
        for i in range(1, len(piece)):
            if piece[i - 1:i + 1] not in self.inside:
                fragments.append(piece[start:i])
                start = i
        return [*fragments, piece[start:]]

    def _piece(self, piece: str) -> bytes:
        if piece in self.units.special:
            return struct.pack("<I", self.units.special[piece])
        coded = []
        for fragment in self.cuts(piece):
            ids = self.fragments.get(fragment)
            if ids is None:
                if len(self.fragments) > 300_000:
                    self.fragments.clear()
                found = [t.id for t in self.units.tokenizer.model.tokenize(fragment)]
                ids = self.fragments[fragment] = struct.pack(f"<{len(found)}I", *found)
            coded.append(ids)
        return b"".join(coded)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if "  " in text or " \n" in text or "\n " in text or text[-1:] in ("\n", " ", ""):
            return b"".join(self.units.values(spaced_words(text)))
        first, *others = text.split(" ")
        return b"".join(self.units.values([first, *[" " + word for word in others]]))

    def decode(self, ids: bytes) -> str:
        """Text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        tokens = map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")

    def forget(self) -> None:
        """Drop what was learnt from texts, which the worker's next tasks may have no use for."""
        self.units.units, self.units.pieces, self.fragments = {}, {}, {}


@lru_cache(maxsize=2)
def codec(tokenizer_file: str) -> Codec:
    return Codec(tokenizer_file)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_tokens, ids (32-bit little-endian) and the text decoded from them."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back()
        own = codec(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [own.encode(text.as_py() or "") for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(list(map(own.decode, ids)), pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])
        own.forget()
        give_back()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(coded, "doc_id long, n_tokens long, ids binary, decoded string")
