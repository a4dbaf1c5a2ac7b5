"""Documents that repeat passages of a benchmark, found with suffix arrays over the documents.

Each task takes its documents in shards and sorts the suffixes of their word sequences: a suffix
array. Every window of the benchmark is then found by binary search, word group by word group, and
consecutive windows join to the longest verbatim match and its location. Documents never leave the
task that reads them. The benchmark is sent to all tasks in blocks of bounded size.

A window is ``window`` consecutive words of one benchmark item; an item with fewer words, but not
none, is one window. Words are runs of letters and digits (every non-ASCII character counts as a
letter), with A-Z read as a-z. Null and empty texts have no words and no matches. A very long text is
searched piece by piece: neighbouring pieces share all but one of a window's words, and runs of windows
that go on in the next piece are joined, so the result is that of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.words import ALPHANUMERIC, LOWER, Words, find_words, hash_words, row_blocks, utf8

#: Text of the benchmark that one block holds; larger benchmarks are searched block after block.
BLOCK_BYTES = 16 << 20
#: Text that is searched at a time, so that memory doesn't grow with the longest text.
PIECE_BYTES = 4 << 20
MATCHES = "struct<n_words: bigint, matches: array<struct<item_id: string, start: int, length: int>>>"
#: Words of a suffix that fit in one 64-bit sort key.
_PACKED, _WORD_BITS = 2, 31


@dataclass
class _Benchmark:
    """Distinct windows as rows of word numbers (0 after the end), their lengths, and the items that have them."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    first_item: np.ndarray
    names: list[str | None]


def _packed(rows: np.ndarray, filler: int = 0) -> np.ndarray:
    """Rows of word numbers as columns of 64-bit keys that sort alike."""
    short = -rows.shape[1] % _PACKED
    rows = np.pad(rows, ((0, 0), (0, short)), constant_values=filler).astype(np.uint64)
    return (rows[:, ::2] << np.uint64(_WORD_BITS)) | rows[:, 1::2]


def _read_benchmark(table: pa.Table, window: int) -> _Benchmark:
    words = find_words(table.column("text").combine_chunks(), ALPHANUMERIC, lower=True)
    vocabulary, numbers = np.unique(hash_words(words), return_inverse=True)
    counts, places = np.repeat(words.counts, words.counts), words.places()
    starts = np.flatnonzero((places + window <= counts) | (places == 0))
    lengths = np.minimum(counts[starts], window)
    padded = np.append(numbers + 1, np.zeros(window, np.int64))
    rows = np.where(np.arange(window) < lengths[:, None], padded[starts[:, None] + np.arange(window)], 0)
    windows, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, np.zeros(0, np.int64))
    names = sorted({name for name in table.column("item_id").to_pylist() if name is not None})
    number = {name: place for place, name in enumerate(names)} | {None: len(names)}
    items = np.array([number[name] for name in table.column("item_id").to_pylist()], np.int64)[words.rows()[starts]]
    pairs = np.unique(np.stack([which.reshape(-1), items], axis=1), axis=0)
    return _Benchmark(vocabulary, windows, (windows > 0).sum(1), pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)), [*names, None])


def _bisect(keys: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For each wanted key, where it belongs in its own sorted range of the keys, before or after equal ones."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        right = keys[middle] <= wanted[open_] if after else keys[middle] < wanted[open_]
        low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
    return low


def _runs(row: np.ndarray, item: np.ndarray, start: np.ndarray, last: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joins runs of windows of the same row and item where one begins at most one word after the last window of another.

    ``start`` and ``last`` are where a run's first and last window begin, ``end`` is where its farthest window ends.
    """
    order = np.lexsort((start, item, row))
    row, item, start, last, end = (values[order] for values in (row, item, start, last, end))
    other = np.zeros(len(row), np.int64)
    other[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
    # Each row and item gets a range of its own, far from the others.
    apart = np.cumsum(other) << 32
    reached = np.maximum.accumulate(last + apart)
    fresh = np.ones(len(row), bool)
    fresh[1:] = (start + apart)[1:] > reached[:-1] + 1
    heads = np.flatnonzero(fresh)
    return row[heads], item[heads], start[heads], np.maximum.reduceat(last, heads), np.maximum.reduceat(end, heads)


def _found(texts: pa.Array, bench: _Benchmark, window: int) -> tuple[Words, tuple[np.ndarray, ...]]:
    """The words of the texts, and runs of benchmark windows in them, by word of their row."""
    words = find_words(texts, ALPHANUMERIC, lower=True)
    hashes, size = hash_words(words), len(words.starts)
    slot = np.minimum(np.searchsorted(bench.vocabulary, hashes), len(bench.vocabulary) - 1)
    numbers = np.append(np.where(bench.vocabulary[slot] == hashes, slot + 1, 0), np.zeros(window + 1, np.int64))
    breaks = numbers[: size + 1] == 0
    breaks[words.first] = True
    following = np.minimum.accumulate(np.where(breaks, np.arange(size + 1), size)[::-1])[::-1]
    stop = np.where(numbers[:size] > 0, np.append(following[1:], size)[:size], np.arange(size))
    suffixes = np.flatnonzero(stop - np.arange(size) >= bench.lengths.min())
    rows = np.where(suffixes[:, None] + np.arange(window) < stop[suffixes][:, None], numbers[suffixes[:, None] + np.arange(window)], 0)
    keys = _packed(rows)
    order = np.lexsort(keys.T[::-1])
    suffixes, keys = suffixes[order], keys[order]

    low, high = np.zeros(len(bench.windows), np.int64), np.full(len(bench.windows), len(suffixes))
    least = _packed(bench.windows)
    most = _packed(np.where(bench.windows > 0, bench.windows, (1 << _WORD_BITS) - 1), (1 << _WORD_BITS) - 1)
    for column in range(keys.shape[1]):
        going = np.flatnonzero((low < high) & (bench.lengths > column * _PACKED))
        key = np.ascontiguousarray(keys[:, column])
        begin = _bisect(key, low[going], high[going], least[going, column], after=False)
        high[going] = _bisect(key, low[going], high[going], most[going, column], after=True)
        low[going] = begin

    found = np.flatnonzero(low < high)
    which = np.repeat(found, (high - low)[found])
    at = suffixes[np.arange(len(which)) - np.repeat(np.cumsum((high - low)[found]) - high[found], (high - low)[found])]
    owners = np.diff(bench.first_item)[which]
    pair = np.repeat(np.arange(len(which)), owners)
    item = bench.items[np.arange(len(pair)) - np.repeat(np.cumsum(owners) - bench.first_item[which + 1], owners)]
    at, length = at[pair], bench.lengths[which][pair]
    row = words.rows()[at]
    at = at - words.first[row]
    return words, _runs(row, item, at, at, at + length)


def _pieces(data: np.ndarray, most: int) -> Iterator[int]:
    """Where to cut a text: after about ``most`` bytes each, never inside a word."""
    at = 0
    while at < len(data):
        at += most
        while at < len(data):
            gaps = np.flatnonzero(~ALPHANUMERIC[LOWER[data[at : at + 4096]]])
            if len(gaps):
                at += int(gaps[0])
                break
            at += 4096
        yield min(at, len(data))


def _found_in_pieces(text: pa.Array, bench: _Benchmark, window: int, most: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """The number of words of a single text, and its runs of benchmark windows."""
    data, _ = utf8(text)
    begin, before, count, runs = 0, 0, 0, None
    for end in _pieces(data, most):
        piece = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, end - begin], np.int64)), pa.py_buffer(data[begin:end])])
        words, (row, item, *places) = _found(piece, bench, window)
        found = (row, item, *[place + before for place in places])
        runs = found if runs is None else _runs(*map(np.concatenate, zip(runs, found)))
        count = before + len(words.starts)
        # The next piece begins with the last words of this one, one less than a window has.
        shared = min(window - 1, len(words.starts))
        begin, before = (begin + int(words.starts[-shared]) if shared else end), count - shared
    return np.array([count]), runs


def _search(texts: pa.Array, bench: _Benchmark, window: int, most: int = PIECE_BYTES) -> pa.Array:
    """Number of words and matches of each text."""
    counts, parts = [np.zeros(0, np.int64)], [tuple(np.zeros(0, np.int64) for _ in range(5))]
    for begin, upto in row_blocks(texts, most):
        block = texts[begin:upto]
        if upto == begin + 1:
            n_words, runs = _found_in_pieces(block, bench, window, most) if pc.binary_length(block)[0].as_py() else (np.zeros(1, np.int64), parts[0])
        else:
            words, runs = _found(block, bench, window)
            n_words = words.counts
        counts.append(n_words)
        parts.append((runs[0] + begin, *runs[1:]))
    row, item, start, _, end = map(np.concatenate, zip(*parts))
    matches = pa.StructArray.from_arrays(
        [pa.array(bench.names, pa.string()).take(pa.array(item)), pa.array(start, pa.int32()), pa.array(end - start, pa.int32())],
        ["item_id", "start", "length"],
    )
    borders = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.ListArray.from_arrays(borders, matches)], ["n_words", "matches"])


def _search_column(bench, window: int) -> Column:
    @F.arrow_udf(MATCHES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _search(texts, bench.value, window)

    return search("text")


def _blocks(benchmark: DataFrame, window: int) -> Iterator[_Benchmark]:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // BLOCK_BYTES)
    for number in range(count):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).toArrow()
        bench = _read_benchmark(table, window)
        if len(bench.windows):
            yield bench


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` as one struct column ``doc``, with ``n_words`` and ``matches``.

    A match is the longest run of words, from ``start`` on, in which every window is one of the
    item ``item_id``. Items with a null id match too; repeated ids count as one item.
    """
    context = docs.sparkSession.sparkContext
    blocks = [_search_column(context.broadcast(bench), window).alias(f"block{number}") for number, bench in enumerate(_blocks(benchmark, window))]
    texts = docs.select(F.struct("*").alias("doc"), "text")
    if not blocks:
        count = F.regexp_count(F.translate(F.coalesce("text", F.lit("")), "\0", " "), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
        return texts.select("doc", count.cast("bigint").alias("n_words"), F.array().cast("array<struct<item_id: string, start: int, length: int>>").alias("matches"))
    searched = texts.select("doc", *blocks)
    matches = F.concat(*(F.col(f"block{number}.matches") for number in range(len(blocks))))
    return searched.select("doc", F.col("block0.n_words").alias("n_words"), matches.alias("matches"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """As ``benchmark_matches``, with ``n_hit`` (words in matches), ``item_ids`` (sorted) and ``contaminated``.

    A document is contaminated if it has matches and they hold at least ``share`` of its words.
    """
    borders = F.array_sort(F.transform("matches", lambda match: F.struct(match["start"].alias("low"), (match["start"] + match["length"]).alias("high"))))
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))
    covered = F.aggregate(borders, zero, lambda sofar, match: F.struct(
        (sofar["covered"] + F.greatest(F.lit(0), match["high"] - F.greatest(match["low"], sofar["upto"]))).alias("covered"),
        F.greatest(sofar["upto"], match["high"]).alias("upto"),
    ))["covered"]
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda match: match["item_id"]), lambda item: item.isNotNull())))
    found = benchmark_matches(docs, benchmark, window)
    measured = found.select("*", covered.cast("bigint").alias("n_hit"), items.alias("item_ids"))
    return measured.select("*", ((F.col("n_hit") > 0) & (F.col("n_hit") / F.greatest("n_words", F.lit(1)) >= share)).alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    return benchmark_overlap(docs, benchmark, window, share).where(~F.col("contaminated")).select("doc.*")
