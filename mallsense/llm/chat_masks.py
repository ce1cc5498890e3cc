"""Conversations as token ids with a loss mask over what the assistant says.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings inside a
role or text are escaped: every ``<``, backslashes, ``|`` gets one backslash more, which
reading back removes. A whole conversation is rendered and then encoded once, with the
offset of every token; the sorted spans of the assistant's texts are looked up among the
offsets by binary search, which gives the tokens under the mask. As control strings are
tokens of their own, no token lies across the end of a text.

Turns come in order of ``turn``, nulls first, ties by role and text. A null role or text is
an empty one. Rows without a conversation id form one conversation. A conversation of more
than ``SEGMENT`` characters is encoded in segments of whole turns, which gives the same ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.llm.text_units import load_tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
SEGMENT = 1 << 20
TOKENS = "conv_id long, segment int, ids array<int>, loss_mask array<boolean>, n_chars long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of ``turns`` (role, text), and where each of the assistant's texts starts and ends in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def under(spans: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which tokens, by their sorted ``offsets``, lie inside one of the sorted ``spans``."""
    mask = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(mask, np.searchsorted(offsets[:, 0], spans[:, 0]), 1)
    np.add.at(mask, np.searchsorted(offsets[:, 0], spans[:, 1]), -1)
    return np.cumsum(mask[:-1]) > 0


@lru_cache(maxsize=2)
def chat_tokenizer(tokenizer_file: str):
    """The tokenizer of the file, with the control strings as further special tokens."""
    tokenizer = load_tokenizer(tokenizer_file)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    return tokenizer


def format_chats(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids and loss mask per conversation of ``turns`` (conv_id, turn, role, text)."""

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_file)
        conversation, segment, held, size = None, 0, [], 0

        def coded() -> pa.RecordBatch:
            text, spans = render(held)
            found = tokenizer.encode(text, add_special_tokens=False)
            mask = under(spans, np.array(found.offsets, np.int64).reshape(-1, 2))
            return pa.RecordBatch.from_arrays([
                pa.array([conversation], pa.int64()), pa.array([segment], pa.int32()),
                pa.array([found.ids], pa.list_(pa.int32())), pa.array([mask], pa.list_(pa.bool_())),
                pa.array([len(text)], pa.int64())], ["conv_id", "segment", "ids", "loss_mask", "n_chars"])

        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if held and (conv_id != conversation or size > SEGMENT):
                    yield coded()
                    segment = segment + 1 if conv_id == conversation else 0
                    held, size = [], 0
                conversation = conv_id
                held.append((role, text))
                size += len(text)
        if held:
            yield coded()

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        formatted, TOKENS)


def read_chats(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digests of what the ids and masks of ``format_chats`` say, per conversation.

    n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (the text under the mask), formatted_chars.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_file)
        start, separator, end = map(tokenizer.token_to_id, (START, SEPARATOR, END))
        done, n_turns, loss_chars, chars = [], 0, 0, 0
        turns, loss = hashlib.sha256(), hashlib.sha256()

        def text_of(ids: np.ndarray) -> str:
            return unescape(tokenizer.decode(ids.tolist(), skip_special_tokens=False)) if len(ids) else ""

        for batch in batches:
            columns = zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "n_chars")), batch["ids"], batch["loss_mask"])
            for conv_id, segment, n_chars, ids, mask in columns:
                if segment == 0 and n_turns:
                    done.append((last, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    n_turns, loss_chars, chars = 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                last, chars = conv_id, chars + n_chars
                ids = ids.values.to_numpy()
                mask = np.concatenate([[False], mask.values.to_numpy(zero_copy_only=False), [False]])
                for a, b, c in zip(*(np.flatnonzero(ids == mark) for mark in (start, separator, end))):
                    turns.update(f"{text_of(ids[a + 1:b])}\n{text_of(ids[b + 1:c])}\n".encode())
                    n_turns += 1
                change = np.flatnonzero(mask[1:] != mask[:-1])
                for a, b in zip(change[::2], change[1::2]):
                    text = text_of(ids[a:b])
                    loss.update(text.encode())
                    loss_chars += len(text)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done])
                done = []
        if n_turns:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (last, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))])

    return tokens.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
