"""What each filter of a cleaning pipeline removes, whatever the order they run in.

Filters overlap: what one removes, a later one would have removed too. Documents are therefore counted
by the exact set of filters they fail. From these counts follows, for each coalition of filters, how
many documents it removes, and from the coalitions everything else: the steps of an order are the
differences between growing coalitions, and a filter's fair share (its Shapley value) is the
potential of all filters less the potential without it. The potential of a coalition is defined by
those of its parts, so 32 coalitions of five filters are enough for all 120 orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: The filters, by letter: short texts, repetitive texts, capitals, odd signs, and copies of an earlier document.
FILTERS = "ABCDE"
MEASURES = ["texts", "good", "toxic"]
_STEPS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters that look at the text alone, A to D."""
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals.cast("bigint") > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``failed``, a bit for each filter that a document fails, the first in the lowest bit.

    A null text is an empty one. A copy fails the last filter if a row with a smaller id has the same text, so
    rows with equal id and text don't make each other fail, and rows without an id neither fail it nor count.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"), F.array(*text_failures(text)).alias("fails"))
    bits = [F.when(F.col("fails")[place], 1 << place).otherwise(0) for place in range(len(FILTERS) - 1)]
    judged = stored(judged.select("doc_id", "source", "digest", sum(bits, F.lit(0)).alias("failed")), "failures")
    first = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copies = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(FILTERS) - 1).otherwise(0)
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "source", (F.col("failed") + copies).alias("failed"))


def count_failures(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``part`` (source) and set of failed filters, the number of all, of good and of toxic texts.

    An id labelled twice counts with its larger labels.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counted = failed.join(known, "doc_id", "left").groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed")
    return counted.agg(F.count("*").alias("texts"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))


def removed_by_coalition(counts: np.ndarray) -> np.ndarray:
    """How many texts each coalition removes; ``counts`` are by the exact set of failed filters."""
    sets = np.arange(len(counts))
    return np.array([counts[sets & coalition > 0].sum() for coalition in sets])


def potentials(removed: np.ndarray) -> list[int]:
    """The potential of each coalition times the factorial of its size, which makes it a whole number.

    A coalition's potential is the mean, over its members, of what it removes and of the potentials without each.
    """
    scaled = [0] * len(removed)
    for coalition in range(1, len(removed)):
        members = [1 << place for place in range(coalition.bit_length()) if coalition >> place & 1]
        scaled[coalition] = factorial(len(members) - 1) * int(removed[coalition]) + sum(scaled[coalition ^ member] for member in members)
    return scaled


def _audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its counts by set of failed filters."""
    size = len(FILTERS)
    counts = np.zeros((len(MEASURES), 1 << size), np.int64)
    counts[:, rows["failed"]] = rows[MEASURES].to_numpy().T
    texts, good, toxic = map(removed_by_coalition, counts)
    everyone, total, potential = (1 << size) - 1, int(counts[0].sum()), potentials(texts)
    steps = []
    for order in permutations(range(size)):
        before = 0
        for step, place in enumerate(order, 1):
            after = before | 1 << place
            removed = texts[after] - texts[before]
            without = everyone ^ 1 << place
            share = potential[everyone] - size * potential[without]
            steps.append((
                "".join(FILTERS[place] for place in order), step, total - texts[after], removed, texts[1 << place] - removed,
                texts[everyone] - texts[without], good[after] - good[before], toxic[after] - toxic[before], share,
            ))
            before = after
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    audited = pd.DataFrame(steps, columns=columns)
    audited.insert(0, "part", rows["part"].iloc[0])
    return audited


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step``: what the step's filter does to the part's documents.

    Parts are the sources; a null source is the empty part. Counted are the texts ``kept`` after the step,
    ``removed`` in it, ``redundant`` (failing its filter but removed before), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (removed in it with that label), and ``shapley``, what its filter
    removes in all orders together. Without documents the result is empty.
    """
    counts = count_failures(failed_filters(docs), labels)
    # A part has one row for each set of failed filters, 32 at most.
    return counts.groupBy("part").applyInPandas(_audit_part, _STEPS)
