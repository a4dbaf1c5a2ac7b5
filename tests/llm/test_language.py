"""Language identification on made-up words of two alphabets, and its accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from policy_mart.llm import language
from policy_mart.llm.labelled import remainder

SCHEMA = "doc_id long, text string, lang string"


def _texts(letters: str, count: int, seed: int) -> list[str]:
    dice = random.Random(seed)
    return [" ".join("".join(dice.choices(letters, k=dice.randint(3, 8))) for _ in range(60)) for _ in range(count)]


def _named(spark, filters, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = table.select("doc_id", language.language(spark.sparkContext.broadcast(filters), "text").alias("found")).orderBy("doc_id").collect()
    return [(row.found.lang, row.found.score) for row in found]


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(0, text, "x") for text in _texts("abcd", 30, 1)] + [(0, text, "y") for text in _texts("éöпр", 12, 2)]
    odd = [(1, None, "x"), (2, "", "y"), (3, "abcd", None), *[(4, "a" * 40, "x")] * 500]
    return language.train_languages(spark.createDataFrame(rows + odd, SCHEMA))


def test_names_languages_and_odd_texts(spark, filters):
    assert filters.languages == ["x", "y"]
    texts = [_texts("abcd", 1, 3)[0], _texts("éöпр", 1, 4)[0].upper(), None, "", "12 -- 3!", "ω", _texts("abcd", 1, 5)[0] * 5000]
    named = _named(spark, filters, texts)
    assert [lang for lang, _ in named] == ["x", "y", "und", "und", "und", "x", "x"]
    assert all(0 <= score <= 1 for _, score in named) and named[0][1] > 0.9 and named[2][1] == 0


def test_counts_equal_looking_up_every_run(filters):
    texts = ["Abcd, abd  c", None, "éп ab", "  b"]
    counts, total = language.count_known_runs(filters, pa.array(texts))
    for row, text in enumerate(texts):
        words = "".join(letter if letter.isalpha() else " " for letter in (text or "").lower()).split()
        data = "".join(f" {word}" for word in words).encode() + b" "
        if not words or not (text or "")[0].isalpha():
            data = b" " + data.lstrip() if words else b" "
        runs = [data[at : at + 4] for at in range(len(data) - 3)]
        assert total[row] == len(runs)
        for number in range(2):
            places = [language._places(np.frombuffer(run, np.uint32)) for run in runs]
            assert counts[row, number] == sum(bool(filters.table[0][one[0]] & filters.table[0][other[0]] & 1 << number) for one, other in places)


def test_the_sample_is_bounded_and_copies_count_once(spark):
    rows = [(at, text, "x") for at, text in enumerate(_texts("abcd", 40, 6))] + [(at, "copied text", "x") for at in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    common = language.train_languages(docs, per_language=20, share=0.5)
    counts, _ = language.count_known_runs(common, pa.array(["copied"]))
    assert counts.sum() == 0


def test_nothing_learned_is_undetermined(spark):
    filters = language.train_languages(spark.createDataFrame([], SCHEMA))
    assert _named(spark, filters, ["some text", None]) == [("und", 0.0), ("und", 0.0)]


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = remainder("doc_id", 3) == 1
    filters = spark.sparkContext.broadcast(language.train_languages(docs.where(~held_out)))
    named = docs.where(held_out).select("lang", language.language(filters, "text")["lang"].alias("found"))
    assert named.agg(F.avg((F.col("lang") == F.col("found")).cast("int"))).first()[0] >= 0.98
