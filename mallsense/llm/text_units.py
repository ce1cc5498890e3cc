"""Values of texts, put together from those of the pieces within which tokens form.

A unit is a stretch of text whose tokens do not depend on its neighbours, such as a word.
Words repeat, so a worker computes each distinct one once, from its pieces, which repeat
even more: a byte-pair tokenizer cuts words at punctuation and digits.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

#: Letters and numbers below U+0250, for which the short way below holds.
LETTERS = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
_UNUSUAL = re.compile(f"[^\n -~\xa1-\xac\xae-ɏ]|<\\|").search
#: How the tokenizer files split usual text; a zero character stands between units.
_WORDS = re.compile(f"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{NUMBERS}]|[^ \n\0{LETTERS}{NUMBERS}]+|\0").findall
_SPACED = re.compile(f" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^ \n\0{LETTERS}{NUMBERS}]+"
                     "|[ \n]+(?![^ \n\0])|[ \n]+|\0").findall
#: White space and its opposite as tokenizers see them: Python adds four separators, 0x1c to 0x1f.
_SPACED_WORD = re.compile("[^\\S\x1c-\x1f]*[\\S\x1c-\x1f]+|[^\\S\x1c-\x1f]+").findall


def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation or padding and on one core: Spark keeps the others busy."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_words(text: str) -> list[str]:
    """``text`` cut at blanks and line feeds; other white space stays inside a word."""
    return text.replace("\n", " ").split(" ")


def spaced_words(text: str) -> list[str]:
    """``text`` cut before each run of white space, which stays with the word after it."""
    return _SPACED_WORD(text)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for those from 256 on.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class UnitValues:
    """Values of units of text under one byte-pair tokenizer file.

    ``piece_value`` is given the byte symbols of a piece, and ``join`` the values of a
    unit's pieces. The memories are emptied when they are full, which costs time and never
    changes a result.
    """

    def __init__(self, tokenizer_file: str, piece_value: Callable[[UnitValues, str], object],
                 join: Callable[[list], object], units: int = 600_000, pieces: int = 400_000):
        self.tokenizer = load_tokenizer(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocab, self.word_end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._lower = self.tokenizer.normalizer is not None
        self._symbols = dict(enumerate(byte_symbols()))
        self.piece_value, self.join = piece_value, join
        self.most_units, self.most_pieces = units, pieces
        self.units: dict = {}
        self.pieces: dict = {}

    def values(self, units: list[str]) -> Iterable:
        """The value of every one of ``units``, in order."""
        missing = set(units).difference(self.units)
        if missing:
            if len(self.units) + len(missing) > self.most_units:
                self.units = {}
                missing = set(units)
            self._learn(list(missing))
        return map(self.units.__getitem__, units)

    def _learn(self, units: list[str]) -> None:
        text = "\0".join(units)
        # Zero characters of the texts' own are unusual too.
        if text.count("\0") >= len(units) or _UNUSUAL(text.replace("\0", "\n")):
            usual = []
            for unit in units:
                if _UNUSUAL(unit):
                    self.units[unit] = self.join([self.piece_value(self, p) for p in self._unusual(unit)])
                else:
                    usual.append(unit)
            units, text = usual, "\0".join(usual)
        if not units:
            return
        known, parts, each = self.pieces, [], iter(units)
        if len(known) > self.most_pieces:
            known.clear()
        for piece in (_WORDS(text.lower()) if self._lower else _SPACED(text)):
            if piece == "\0":
                self.units[next(each)] = self.join(parts)
                parts = []
                continue
            value = known.get(piece)
            if value is None:
                value = known[piece] = self.piece_value(self, piece.encode().decode("latin-1").translate(self._symbols))
            parts.append(value)
        self.units[next(each)] = self.join(parts)

    def _unusual(self, unit: str) -> list[str]:
        """Pieces by the tokenizer's own steps; special tokens are pieces too."""
        found = []
        for i, part in enumerate(self._at_special.split(unit)):
            if i % 2:
                found.append(part)
            elif part:
                if self._lower:
                    part = self.tokenizer.normalizer.normalize_str(part)
                found += [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        return found
