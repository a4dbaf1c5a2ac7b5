"""Words of Arrow text columns as NumPy arrays: where they lie, and 64-bit hashes of them.

A text is never turned into Python strings: word borders and hashes are computed on the UTF-8
bytes of a whole batch at once. Hashing goes through the bytes in blocks, so its memory does not
grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words: all but space, tab and the line and page breaks.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to words of letters and digits; every byte of a non-ASCII character does.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Word i has the bytes ``data[starts[i]:ends[i]]``; row r has the words ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def places(self) -> np.ndarray:
        """The position of each word in its row."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's border in them; null rows are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, letters: np.ndarray, lower: bool = False) -> Words:
    """Longest runs of ``letters`` in each text; ``lower`` turns A-Z into a-z first."""
    data, borders = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(borders))
    opens[borders[full]] = inside[borders[full]]
    closes[borders[full + 1] - 1] = inside[borders[full + 1] - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, borders))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2 and so on, modulo 2 ** 64."""
    steps = np.full(count, base & _MASK, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads what distinguishes the values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_POWERS, _INVERSE = powers(_BASE, _BLOCK), powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same wherever the word stands."""
    out = np.zeros(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        begin = words.starts[at]
        upto = max(at + 1, np.searchsorted(words.ends, begin + _BLOCK, "right"))
        length = words.ends[upto - 1] - begin
        up, down = (_POWERS, _INVERSE) if length <= _BLOCK else (powers(_BASE, length), _INVERSE)
        values = np.append(_BYTE_VALUES[words.data[begin : begin + length]] * up[:length], np.uint64(0))
        borders = np.empty(2 * (upto - at), np.int64)
        borders[::2], borders[1::2] = words.starts[at:upto] - begin, words.ends[at:upto] - begin
        out[at:upto] = np.add.reduceat(values, borders)[::2] * down[borders[::2]]
        at = upto
    return mixed(out)


def hash_windows(hashes: np.ndarray, size: int, base: int = 0xA0761D6478BD642F) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes; different bases give independent hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, block, span, step = np.zeros(count, np.uint64), 0, hashes, 1, base
    while span <= size:
        if size & span:
            total = total * np.uint64(step) + block[done : done + count]
            done += span
        if 2 * span <= size:
            block = block[:-span] * np.uint64(step) + block[span:]
        span, step = 2 * span, step * step & _MASK
    return mixed(total)


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    which = np.flatnonzero(kept)
    rows = words.rows()[which]
    sizes = words.ends[which] - words.starts[which]
    spaced = sizes + np.append(rows[1:] == rows[:-1], False)[: len(sizes)]
    ends = np.cumsum(spaced)
    total = int(ends[-1]) if len(ends) else 0
    out = np.empty(total, np.uint8)
    at = 0
    while at < len(which):
        begin = ends[at] - spaced[at]
        upto = max(at + 1, np.searchsorted(ends, begin + _BLOCK, "right"))
        source = np.repeat(words.starts[which[at:upto]] - (ends[at:upto] - spaced[at:upto]), spaced[at:upto])
        source += np.arange(begin, ends[upto - 1])
        out[begin : ends[upto - 1]] = words.data[np.minimum(source, len(words.data) - 1)]
        at = upto
    out[(ends - 1)[spaced > sizes]] = 0x20
    borders = np.append(0, ends)[np.searchsorted(rows, np.arange(len(words.first)))]
    return pa.Array.from_buffers(pa.large_string(), len(words.first) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(out)])


def row_blocks(texts: pa.Array, most: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each; a longer text is a range of its own."""
    _, borders = utf8(texts)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(borders, borders[row] + most, "right")) - 1)
        yield row, upto
        row = upto


def groups(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal parts together, each part once, and its borders in that order."""
    order = np.argsort(parts, kind="stable")
    ordered = parts[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    return order, ordered[heads], np.append(heads, len(ordered))


def lists(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """An Arrow list column whose rows are ``values`` between the borders."""
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(values))
