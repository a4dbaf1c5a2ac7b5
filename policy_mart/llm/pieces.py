"""Token ids of whole texts with a published tokenizer, encoding each distinct piece of text once.

Byte-level tokenizers never join a word to the one before it, so a text can be cut before every
single space that a word follows, and a piece has the same tokens wherever it stands. Their ids are
kept for the next texts of the same Python worker. Tokenizers of another kind, and texts that hold
one of the tokenizer's special strings, are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

_CUT = re.compile(r" (?=\S)")
#: A word and the marks behind it: the two runs that byte-level tokenizers encode one by one.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")
#: Pieces kept per worker; beyond it the worker starts afresh.
KEPT_PIECES = 1_500_000


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def digest(definition: str) -> str:
    return hashlib.sha256(definition.encode()).hexdigest()


def bytes_to_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(0x100) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + place) for place, byte in enumerate(others)}


class _Pieces(dict):
    """The ids of every piece that follows a space, found out when a piece is first asked for."""

    def __init__(self, encode: Callable[[str], bytes], run: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode, self.run = encode, run
        shown = bytes_to_characters()
        self.latin = {letter: "".join(shown[byte] for byte in chr(letter).encode()) for letter in range(0xC0, 0x100)}
        self.space, self.line = shown[0x20], shown[0x0A]
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, shown: str) -> bytes:
        if shown not in self.parts:
            self.parts[shown] = self.run(shown)
        return self.parts[shown]

    def __missing__(self, piece: str) -> bytes:
        lines = [_PLAIN.fullmatch(line) for line in piece.split("\n")]
        if not all(lines):
            ids = self.encode(" " + piece)
        elif len(lines) == 1 and not lines[0][2]:
            ids = self.run(self.space + piece.translate(self.latin))
        else:
            first, *more = lines
            ids = self[first[1]] + self._part(first[2])
            for line in more:
                ids += self._part(self.line) + self._part(line[1].translate(self.latin)) + self._part(line[2])
        self[piece] = ids
        return ids

    def shrink(self) -> None:
        if len(self) + len(self.parts) > KEPT_PIECES:
            self.clear()
            self.parts = {"": b""}


class Encoder:
    """``encode`` gives the ids of texts as bytes, numbers of type ``dtype``."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        parts = {"pre_tokenizer": None, "normalizer": None} | json.loads(definition)
        before = parts["pre_tokenizer"] or {}
        self.by_piece = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not parts["normalizer"]
        self.pieces = _Pieces(self._whole, self._run)

    def _whole(self, text: str) -> bytes:
        return array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _run(self, shown: str) -> bytes:
        """The ids of one run of letters or marks, written in the characters that stand for bytes."""
        return array(self.dtype.char, [token.id for token in self.tokenizer.model.tokenize(shown)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if not self.by_piece or any(string in text for string in self.special):
            return self._whole(text)
        self.pieces.shrink()
        first, *others = _CUT.split(text)
        return self._whole(first) + b"".join(map(self.pieces.__getitem__, others))


_encoder: Callable[[str], Encoder] = lru_cache(maxsize=1)(Encoder)


def encoded(definition: str, texts: Iterable[str | None]) -> Iterator[tuple[bytes, np.dtype]]:
    """The ids of each text, as bytes and their number type, with the encoder that this worker keeps."""
    encoder = _encoder(definition)
    for text in texts:
        yield encoder.encode(text), encoder.dtype
