"""Removal of long word sequences that already occur earlier in the corpus.

A window is ``window`` consecutive words of one document. A word goes if a window that covers it
also starts earlier: in a document with a smaller id, or further up in the same document.

Comparing every window of a corpus would move every word several times. Instead, short anchors are
hashed only at positions whose remainder modulo a period lies in a difference cover: for any two
equal windows there is a common shift at which both have an anchor, so windows without a repeated
anchor have no copy and leave the comparison early. Around repeated anchors the match is extended:
whole windows are hashed (128 bits) and the first place of each is found. Both steps first settle
what repeats within a batch of texts and send one row entry for each distinct hash, so a passage
that a third of the documents share does not pile up in one task.

Null and empty texts have no words. Rows that share an id count as one place: what they have in
common at the same position is kept in each. A null id comes before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.stored import dealt, parts_for, stored
from policy_mart.llm.words import NOT_BLANK, Words, find_words, groups, hash_windows, hash_words, joined, lists, row_blocks

#: Period and the remainders that cover every difference modulo it, for windows of so many words at least.
COVERS = {20: (13, (0, 1, 3, 9)), 10: (7, (0, 1, 3)), 4: (3, (0, 1)), 1: (1, (0,))}
SECOND_BASE = 0xE7037ED1A0B428DB
NO_ID = -(1 << 63)
PLACES = "part int, kind int, docs array<bigint>, starts array<int>"


def _cover(window: int) -> tuple[int, np.ndarray, int]:
    """The period, which remainders are sampled, and how many words an anchor has."""
    period, remainders = next(cover for least, cover in COVERS.items() if window >= least)
    sampled = np.zeros(period, bool)
    sampled[list(remainders)] = True
    return period, sampled, window - period + 1


def _same_as_previous(*columns: np.ndarray) -> np.ndarray:
    same = np.ones(len(columns[0]), bool)
    same[:1] = False
    for column in columns:
        same[1:] &= column[1:] == column[:-1]
    return same


def _places(parts: np.ndarray, kind: int, docs: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    order, heads, borders = groups(parts)
    return {"part": pa.array(heads, pa.int32()), "kind": pa.array(np.full(len(heads), kind), pa.int32()), "docs": lists(docs[order], borders), "starts": lists(starts[order].astype(np.int32), borders)}


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table.column(column)).to_numpy()


def _anchors(window: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries (kind 0) for each distinct anchor of a batch, dealt by hash; places (kind 1) of those the batch repeats, dealt by document."""
    period, sampled, span = _cover(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in row_blocks(batch.column("text"), 16 << 20):
                words = find_words(batch.column("text")[begin:end], NOT_BLANK)
                places, counts = words.places(), np.repeat(words.counts, words.counts)
                at = np.flatnonzero(sampled[places % period] & (places + span <= counts) & (counts >= window))
                if not len(at):
                    continue
                keys = hash_windows(hash_words(words), span)[at]
                docs = batch.column("doc_id")[begin:end].to_numpy()[words.rows()[at]]
                starts = places[at]
                order = np.argsort(keys, kind="stable")
                later = _same_as_previous(keys[order])
                again = later | np.append(later[1:], False)
                for kind, chosen in ((0, np.sort(order[~later])), (1, np.sort(order[again]))):
                    dealt = (keys[chosen] % np.uint64(parts)).astype(np.int64) if kind == 0 else docs[chosen] % parts
                    out = _places(dealt, kind, docs[chosen], starts[chosen])
                    by_part, _, borders = groups(dealt)
                    out["keys"] = lists(keys[chosen][by_part].view(np.int64), borders)
                    yield pa.RecordBatch.from_pydict(out)

    return run


def _repeated_anchors(parts: int) -> Callable[[pa.Table], pa.Table]:
    """The places of anchors that more than one batch has, and those already known, by part of their document."""

    def run(table: pa.Table) -> pa.Table:
        seen = table.filter(pc.equal(table.column("kind"), 0))
        keys, docs, starts = _flat(seen, "keys"), _flat(seen, "docs"), _flat(seen, "starts")
        order = np.argsort(keys, kind="stable")
        later = _same_as_previous(keys[order])
        found = order[later | np.append(later[1:], False)[: len(later)]]
        out = pa.table(_places(docs[found] % parts, 0, docs[found], starts[found]))
        known = table.filter(pc.equal(table.column("kind"), 1)).select(["part", "docs", "starts"])
        known = known.add_column(1, "kind", pa.array(np.zeros(len(known)), pa.int32()))
        return pa.concat_tables([out, known.cast(out.schema)])

    return run


def _in_rows(ids: np.ndarray, docs: np.ndarray, starts: np.ndarray, words: Words, span: int) -> np.ndarray:
    """Word indexes of places given by document and start; rows that share an id all get them."""
    order = np.argsort(ids, kind="stable")
    low, high = np.searchsorted(ids[order], docs, "left"), np.searchsorted(ids[order], docs, "right")
    which = np.repeat(np.arange(len(docs)), high - low)
    row = order[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    fits = starts[which] + span <= words.counts[row]
    return (words.first[row] + starts[which])[fits]


def _covered(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return np.cumsum(np.bincount(begins, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1])[:size] > 0


class _Part:
    """The words of one part's texts and the windows around repeated anchors, each distinct one's first place in front."""

    def __init__(self, texts: pa.Table, anchors: pa.Table, window: int) -> None:
        period, _, span = _cover(window)
        self.ids = texts.column("doc_id").to_numpy()
        self.words = words = find_words(texts.column("text").combine_chunks(), NOT_BLANK)
        size, places = len(words.starts), words.places()
        hit = _in_rows(self.ids, _flat(anchors, "docs"), _flat(anchors, "starts"), words, span)
        near = _covered(np.maximum(hit - period + 1, 0), hit + 1, size)
        at = np.flatnonzero(near & (places + window <= np.repeat(words.counts, words.counts)))
        hashes = hash_words(words) if len(at) else np.zeros(0, np.uint64)
        first, second = (hash_windows(hashes, window, *base)[at] if len(at) else hashes for base in ((), (SECOND_BASE,)))
        docs, starts = self.ids[words.rows()[at]], places[at]
        order = np.lexsort((starts, docs, second, first))
        self.at, self.first, self.second, self.docs, self.starts = at[order], first[order], second[order], docs[order], starts[order]
        self.later = _later(self.first, self.second, self.docs, self.starts)


def _later(first: np.ndarray, second: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of sorted windows, those with an equal one at an earlier place."""
    same = _same_as_previous(first, second)
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    return (docs != docs[head]) | (starts != starts[head])


def _windows(window: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The first place in this part of each distinct window near a repeated anchor, dealt by hash."""

    def run(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        part = _Part(texts, anchors, window)
        chosen = np.flatnonzero(~_same_as_previous(part.first, part.second))
        chosen = chosen[np.lexsort((part.starts[chosen], part.docs[chosen]))]
        dealt = (part.first[chosen] % np.uint64(parts)).astype(np.int64)
        order, _, borders = groups(dealt)
        out = _places(dealt, 0, part.docs[chosen], part.starts[chosen])
        out |= {name: lists(values[chosen][order].view(np.int64), borders) for name, values in (("keys", part.first), ("more", part.second))}
        return pa.table(out)

    return run


def _later_windows(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Of the windows that several parts have, all places but the first, by part of their document."""

    def run(table: pa.Table) -> pa.Table:
        first, second, docs, starts = (_flat(table, name) for name in ("keys", "more", "docs", "starts"))
        order = np.lexsort((starts, docs, second, first))
        later = order[_later(first[order], second[order], docs[order], starts[order])]
        return pa.table(_places(docs[later] % parts, 1, docs[later], starts[later]))

    return run


def _without_repeats(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, places: pa.Table) -> pa.Table:
        part = _Part(texts, places.filter(pc.equal(places.column("kind"), 0)), window)
        later = places.filter(pc.equal(places.column("kind"), 1))
        elsewhere = _in_rows(part.ids, _flat(later, "docs"), _flat(later, "starts"), part.words, window)
        begins = np.append(part.at[part.later], elsewhere)
        gone = _covered(begins, begins + window, len(part.words.starts))
        removed = np.append(0, np.cumsum(gone))[part.words.first]
        return pa.table({
            "doc_id": texts.column("given_id"),
            "text": joined(part.words, ~gone).cast(pa.string()),
            "n_words": pa.array(part.words.counts, pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
        })

    return run


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, what is left of ``text`` (words joined by one space), ``n_words`` and ``n_removed`` per row of ``docs``.

    Only ``doc_id`` (an integer) and ``text`` are read; windows are judged on the texts as given.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    parts = parts_for(docs)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("given_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    by_part = dealt(texts.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int")), parts)
    anchors = texts.select("doc_id", "text").mapInArrow(_anchors(window, parts), f"{PLACES}, keys array<bigint>")
    repeated = stored(dealt(anchors, parts).groupBy("part").applyInArrow(_repeated_anchors(parts), PLACES), "repeated-anchors")
    windows = by_part.groupBy("part").cogroup(dealt(repeated, parts).groupBy("part")).applyInArrow(_windows(window, parts), f"{PLACES}, keys array<bigint>, more array<bigint>")
    places = repeated.unionByName(dealt(windows, parts).groupBy("part").applyInArrow(_later_windows(parts), PLACES))
    return by_part.groupBy("part").cogroup(dealt(places, parts).groupBy("part")).applyInArrow(_without_repeats(window), "doc_id bigint, text string, n_words bigint, n_removed bigint")
