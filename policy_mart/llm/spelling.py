"""Spelling variants: words that differ by one letter, and the common form each rare one stands for.

A bit-sliced position index answers which words are near another one. For every position and letter
it holds a bitset over the vocabulary: the words with that letter at that position. Reading a word
letter by letter, a few bit operations keep track of all vocabulary words at once, 64 in each machine
word: those that agree so far, and those with one letter replaced, added or left out, which are
looked up at the same, the next and the previous position.

Two words one letter apart have their first or their last half in common, so each word is only
compared with those that share a half with it. The words that do are cut into cells of bounded size,
each asking part against each answering part, however many words share a half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.stored import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The shortest words compared; nearly everything is one letter away from a short word.
SHORTEST = 7
#: A common form occurs at least so many times as often as its variant.
FORM_FACTOR = 10
#: The most words that ask, and that answer, in one cell.
CELL = 1 << 15

_CELL_KEYS = ["shorter", "tail", "half", "asking", "answering"]
_FOUND = "word string, n_near bigint, near string, near_n bigint"
_ROWS_AT_ONCE = 1 << 19
_ALL = np.uint64(2**64 - 1)


def words_of(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``shortest`` letters in ``text``, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), 0)).alias("word"))
    return runs.withColumn("word", F.translate("word", UPPER, LOWER))


def count_words(words: DataFrame, shortest: int = SHORTEST, fewest: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of at least ``shortest`` letters in at least ``fewest`` rows."""
    long_enough = words.where(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _bits(flags: np.ndarray) -> np.ndarray:
    """64 flags to a machine word, the first in its lowest bit."""
    return np.packbits(np.append(flags, np.zeros(-len(flags) % 64, bool)), bitorder="little").view(np.uint64)


class _PositionIndex:
    """For a position and letter, the bitset of the words that have it there, in blocks of 64 words."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy()
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        known = np.zeros(int(points.max()) + 1, bool)
        known[points] = True
        # Letter 0 stands for the end of a word.
        self.letters, self.alphabet = np.append(np.cumsum(known)[points], 0), int(known.sum()) + 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.blocks = -(-len(words) // 64)

    def at(self, position: int) -> np.ndarray:
        """The letter of every word at a position."""
        return np.where(position < self.lengths, self.letters[np.minimum(self.starts + position, len(self.letters) - 1)], 0)

    def bitsets(self, position: int) -> np.ndarray:
        """The bitsets of a position: one row for each block, one column for each letter."""
        sets = np.zeros((self.blocks, self.alphabet), np.uint64)
        if position >= 0:
            letters = np.append(self.at(position), np.zeros(-len(self.lengths) % 64, np.int64)).reshape(-1, 64)
            block = np.arange(self.blocks)
            for bit in range(min(64, len(self.lengths))):
                sets[block, letters[:, bit]] |= np.uint64(1 << bit)
            sets[:, 0] = 0
        return sets


def _near(index: _PositionIndex, rows: np.ndarray, blocks: np.ndarray, among: np.ndarray, shorter: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and block, the bitsets of the words in ``among`` one letter away: the shorter ones, and the longer ones.

    ``shorter`` is the length of the shorter words of the row's cell; the others have one letter more.
    Two of the longer ones are not compared, as another cell has both as its shorter words. Cells by
    ``tail`` leave out words that also share the first half. Rows come longest first.
    """
    lengths, half = index.lengths[rows], shorter // 2
    same, same_half = among.copy(), among.copy()
    replaced, added, missing = np.zeros((3, len(rows)), np.uint64)
    previous, here, following = index.bitsets(-1), index.bitsets(0), index.bitsets(1)
    for position in range(int(lengths[0]) if len(rows) else 0):
        live = slice(0, int(np.searchsorted(-lengths, -position)))
        block, letter = blocks[live], index.at(position)[rows[live]]
        agree, equal = here[block, letter], same[live]
        added[live] = (added[live] | equal) & following[block, letter]
        missing[live] = (missing[live] & previous[block, letter]) | equal
        replaced[live] = (replaced[live] & agree) | (equal & ~agree)
        same[live] = equal & agree
        np.copyto(same_half[live], same[live], where=position < half[live])
        previous, here, following = here, following, index.bitsets(position + 2)
    asks_shorter, among = lengths == shorter, np.where(tail, among & ~same_half, among)
    return np.where(asks_shorter, replaced, missing) & among, np.where(asks_shorter, added | same, np.uint64(0)) & among


def _search(cells: pa.Table) -> pa.RecordBatch:
    """Each asking word's number of near words in its cell, and the most frequent of them."""
    words = cells["word"].combine_chunks()
    index = _PositionIndex(words)
    shorter, tail, part, asking, answering = (cells[name].to_numpy() for name in ("shorter", "tail", "part", "asking", "answering"))
    heads = np.append(np.flatnonzero(_borders(cells)), len(words))
    cell = np.repeat(np.arange(len(heads) - 1), np.diff(heads))
    first_block, last_block = heads[:-1] // 64, (heads[1:] - 1) // 64
    answers, longer = _bits(part == answering), _bits(index.lengths > shorter)
    order = pc.sort_indices(cells, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    asks = np.flatnonzero((part == asking) & (np.diff(heads)[cell] > 1))
    spans = (last_block - first_block + 1)[cell[asks]]
    upto = np.cumsum(spans)
    begin = 0
    while begin < len(asks):
        end = max(begin + 1, int(np.searchsorted(upto, upto[begin] + _ROWS_AT_ONCE)))
        rows = np.repeat(asks[begin:end], spans[begin:end])
        blocks = first_block[cell[rows]] + np.arange(len(rows)) - np.repeat(upto[begin:end] - spans[begin:end] - (upto[begin] - spans[begin]), spans[begin:end])
        by_length = np.argsort(-index.lengths[rows], kind="stable")
        rows, blocks = rows[by_length], blocks[by_length]
        skipped = np.clip(heads[cell[rows]] - 64 * blocks, 0, 63).astype(np.uint64)
        beyond = np.clip(64 * (blocks + 1) - heads[cell[rows] + 1], 0, 63).astype(np.uint64)
        among = (_ALL << skipped) & (_ALL >> beyond) & answers[blocks]
        to_shorter, to_longer = _near(index, rows, blocks, among, shorter[rows], tail[rows])
        found = (to_shorter & ~longer[blocks]) | (to_longer & longer[blocks])
        some = np.flatnonzero(found)
        which, bit = np.nonzero(np.unpackbits(found[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        asked, near = rows[some[which]], 64 * blocks[some[which]] + bit
        np.add.at(n_near, asked, 1)
        np.minimum.at(best, asked, rank[near])
        begin = end
    asked = np.flatnonzero(n_near)
    near = order[best[asked]]
    return pa.RecordBatch.from_arrays(
        [words.take(asked), pa.array(n_near[asked]), words.take(near), cells["n"].combine_chunks().take(near)], ["word", "n_near", "near", "near_n"]
    )


def _borders(rows: pa.Table) -> np.ndarray:
    """Where a new cell begins."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in _CELL_KEYS:
        column = rows[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return new


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches whole cells, many small ones at once; rows arrive cell by cell."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= 2 * CELL:
            rows = pa.Table.from_batches(waiting)
            last = int(np.flatnonzero(_borders(rows))[-1])
            if last:
                yield _search(rows.slice(0, last))
            waiting = rows.slice(last).to_batches()
    if sum(map(len, waiting)):
        yield _search(pa.Table.from_batches(waiting))


def near_words(vocabulary: DataFrame, cell: int = CELL) -> DataFrame:
    """``word``, ``n_near``, ``near`` and ``near_n`` for every word that has another one letter away.

    ``vocabulary`` has distinct non-empty words and their counts ``n``. Near are words that differ by one
    letter added, left out or replaced; ``near`` is the most frequent one, the first in code-point order on a tie.
    """
    length = F.length("word")
    halves = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).select(
        "word", "n", "shorter", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail")
    )
    size = F.floor(F.col("shorter") / 2).cast("int")
    half = F.when(F.col("tail"), F.substring("word", length - size + 1, size)).otherwise(F.substring("word", F.lit(1), size))
    halves = halves.withColumn("half", half)
    groups = halves.groupBy("shorter", "tail", "half").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / cell).cast("int")
    dealt = halves.join(groups, ["shorter", "tail", "half"]).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    cells = F.concat(
        F.transform(others, lambda other: F.struct(F.col("part").alias("asking"), other.alias("answering"))),
        F.transform(F.array_remove(others, F.col("part")), lambda other: F.struct(other.alias("asking"), F.col("part").alias("answering"))),
    )
    placed = dealt.select("word", "n", "shorter", "tail", "half", "part", F.inline(cells))
    found = placed.repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS).mapInArrow(_search_cells, _FOUND)
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.near").alias("near"), (-F.col("first.less")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends. A form is always more frequent, so it does end."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, fewest: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every distinct word.

    ``words`` has one row for each occurrence of a ``word``; other columns are ignored, and so are null and
    empty words. ``form`` is the most frequent word one letter away, if that occurs at least ten times as
    often, else null. ``root`` is where following the forms ends; a word without a form is its own root.
    Without words the result is empty. Words may be of any length; letters are compared by code point.
    """
    vocabulary = stored(count_words(words, max(shortest, 1), fewest), "vocabulary")
    is_form = F.col("near_n") >= FORM_FACTOR * F.col("n")
    marked = stored(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
        ),
        "forms",
    )
    roots = _roots(marked.where("form IS NOT NULL"))
    return marked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
