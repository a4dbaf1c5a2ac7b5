"""Language identification with Bloom filters that share one table.

Each language has a Bloom filter of the letter runs common in its texts. All filters use the same
places, so the table holds one bit for every language at each place, and one look-up of a run
returns every language that has it. Counting the bits over a text says how many of its runs each
language knows. What a filter would answer by chance is taken off before the languages are compared.

Runs are four bytes of a text in lower case, in which one blank stands for all between two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policy_mart.llm.words import mixed, row_blocks, utf8

UNDETERMINED = "und"
RUN = 4
PLACES = 1 << 20
#: Bytes of letters: a-z and all of a non-ASCII character.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_STEP = 1 << 20
#: Counted once for every text; no run of letters and blanks has this number.
ANY_TEXT = 0


@dataclass
class LanguageFilters:
    """``table[i // 8, place]`` has bit ``i % 8`` set if language i uses the place; ``chance`` is each filter's rate of false answers."""

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case with a blank around every word, and each row's border in them."""
    blank = pa.scalar(" ", pa.large_string())
    lower = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    data, borders = utf8(pc.binary_join_element_wise(blank, lower, blank, pa.scalar("", pa.large_string())))
    inside = LETTER[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    kept[borders[:-1]] = True
    sizes = np.add.reduceat(kept, borders[:-1], dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
    return np.where(inside, data, np.uint8(0x20))[kept], np.append(0, np.cumsum(sizes))


def _runs(data: np.ndarray) -> np.ndarray:
    """The four bytes that start at each byte but the last three, as one number."""
    count = max(0, len(data) - RUN + 1)
    runs = np.zeros(count, np.uint32)
    for offset in range(RUN):
        runs |= data[offset : offset + count].astype(np.uint32) << np.uint32(8 * offset)
    return runs


def _places(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each run."""
    hashes = mixed(runs.astype(np.uint64))
    return (hashes % np.uint64(PLACES)).astype(np.int64), (hashes >> np.uint64(40)).astype(np.int64) % PLACES


def _distinct_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each language have a run."""
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        code = languages.indices.to_numpy()
        for begin, end in row_blocks(batch.column("text")):
            data, borders = _letters(batch.column("text")[begin:end])
            runs = [np.append(np.unique(_runs(data[a:b])), ANY_TEXT).astype(np.uint64) for a, b in zip(borders, borders[1:])]
            pairs = [found | np.uint64(int(code[row]) << 32) for row, found in enumerate(runs, begin)]
            keys, texts = np.unique(np.concatenate(pairs), return_counts=True)
            columns = [languages.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))), pa.array((keys & np.uint64(2**32 - 1)).astype(np.int64)), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "texts"])


def train_languages(docs: DataFrame, per_language: int = 2000, share: float = 0.03) -> LanguageFilters:
    """Learns from ``text`` and ``lang``; a filter gets the runs that at least ``share`` of its language's texts have.

    At most ``per_language`` distinct texts of each language are looked at, chosen by their hash, so reruns
    agree and copies count once. Rows without a language or text are left out.
    """
    known = docs.select("lang", "text", F.xxhash64("text").alias("mark")).where("lang IS NOT NULL AND text IS NOT NULL")
    by_mark = Window.partitionBy("lang").orderBy("mark")
    chosen = known.select("lang", "mark").distinct().withColumn("place", F.row_number().over(by_mark)).where(F.col("place") <= per_language).drop("place")
    # Two numbers for each chosen text: small enough to send to every task.
    sample = known.join(F.broadcast(chosen), ["lang", "mark"]).dropDuplicates(["lang", "mark"])
    runs = sample.select("lang", "text").mapInArrow(_distinct_runs, "lang string, run bigint, texts bigint").groupBy("lang", "run").agg(F.sum("texts").alias("texts"))
    sampled = runs.where(F.col("run") == ANY_TEXT).select("lang", F.col("texts").alias("sampled"))
    common = runs.where(F.col("run") != ANY_TEXT).join(F.broadcast(sampled), "lang").where(F.col("texts") >= share * F.col("sampled")).select("lang", "run").toArrow()
    sizes = {row.lang: row["count"] for row in docs.where("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    table = np.zeros((-(-len(languages) // 8), PLACES), np.uint8)
    number = pc.index_in(common.column("lang"), value_set=pa.array(languages, pa.string())).to_numpy()
    runs_of = common.column("run").to_numpy()
    for language in range(len(languages)):
        for places in _places(runs_of[number == language]):
            table[language // 8, places] |= np.uint8(1 << language % 8)
    used = [np.mean(table[language // 8] >> np.uint8(language % 8) & 1) for language in range(len(languages))]
    return LanguageFilters(languages, table, np.array(used) ** 2)


def count_known_runs(filters: LanguageFilters, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many runs of each text every language's filter has, and how many there are."""
    data, borders = _letters(texts)
    total = np.maximum(np.diff(borders) - RUN + 1, 0)
    counts = np.zeros((len(texts), len(filters.languages)))
    for plane, table in enumerate(filters.table):
        masks = np.zeros(len(data), np.uint8)
        for begin in range(0, len(data), _STEP):
            one, other = _places(_runs(data[begin : begin + _STEP + RUN - 1]))
            masks[begin : begin + len(one)] = table[one] & table[other]
        for back in range(1, RUN):
            masks[np.maximum(borders[1:] - back, borders[:-1])] = 0
        for language in range(8 * plane, min(8 * plane + 8, len(filters.languages))):
            counts[:, language] = np.add.reduceat(masks >> np.uint8(language % 8) & np.uint8(1), borders[:-1], dtype=np.int64)
    return counts, total


def identify(filters: LanguageFilters, texts: pa.Array) -> pa.Array:
    """``lang`` and ``score`` of each text."""
    if not len(texts) or not filters.languages:
        return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], ["lang", "score"])
    counts, total = count_known_runs(filters, texts)
    known = np.maximum(counts - filters.chance * total[:, None], 0) / (1 - filters.chance)
    best = known.argmax(axis=1)
    has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
    score = known.max(axis=1) / np.maximum(known.sum(axis=1), 1e-9)
    names = pa.array(filters.languages, pa.string()).take(pa.array(best))
    columns = [pc.if_else(has_letter, names, UNDETERMINED), pc.if_else(has_letter, pa.array(score), 0.0)]
    return pa.StructArray.from_arrays(columns, ["lang", "score"])


def language(filters, text: Column | str) -> Column:
    """The language of a text column and the share of it in all that the filters know of the text; ``filters`` is broadcast.

    Null texts and texts without a letter are ``und`` with a score of 0, and so is every text if no language
    was learned. If no filter knows a text, or several know it equally well, the language with most texts is named.
    """

    @F.arrow_udf("lang string, score double")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [identify(filters.value, texts[begin:end]) for begin, end in row_blocks(texts)]
            yield pa.concat_arrays(parts) if parts else identify(filters.value, texts)

    return found(text)
