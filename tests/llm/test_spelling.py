"""Spelling variants against a plain comparison of every pair of words; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from policy_mart.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences: list[str | None], shortest: int) -> set[tuple]:
    n = {word: count for word, count in Counter(occurrences).items() if word and len(word) >= shortest and count >= 2}
    near = {word: sorted((other for other in n if one_apart(word, other)), key=lambda other: (-n[other], other)) for word in n}
    form = {word: near[word][0] if near[word] and n[near[word][0]] >= 10 * n[word] else None for word in n}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n[word], len(near[word]), n.get(form[word])) for word in n}


def found(spark, occurrences: list[str | None], shortest: int) -> set[tuple]:
    words = spark.createDataFrame([(word, 1) for word in occurrences], "word string, n int")
    result = [tuple(row) for row in spelling.spelling_variants(words, shortest).collect()]
    assert len(result) == len(set(result))
    return set(result)


@pytest.mark.parametrize("shortest, longest, letters", [(1, 6, "abé"), (7, 9, "ab")])
def test_equals_comparing_every_pair(spark, shortest, longest, letters):
    dice = random.Random(shortest)
    words = ["".join(dice.choices(letters, k=dice.randint(shortest, longest))) for _ in range(250)]
    occurrences = [word for word in words for _ in range(dice.choice([1, 2, 3, 25, 400]))]
    assert found(spark, occurrences, shortest) == expected(occurrences, shortest)


def test_words_sharing_a_half_are_cut_into_cells(spark):
    words = {"common" + "".join(random.Random(i).choices("xyzß", k=6)) for i in range(300)}
    vocabulary = spark.createDataFrame([(word, i) for i, word in enumerate(sorted(words))], "word string, n bigint")
    whole, cut = spelling.near_words(vocabulary), spelling.near_words(vocabulary, cell=20)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, cut.collect()))
    assert {(row.word, row.n_near) for row in cut.collect()} == {(a, n) for a in words if (n := sum(one_apart(a, b) for b in words))}


def test_odd_words_and_chains(spark):
    chain = ["spelling"] * 300 + ["speling"] * 25 + ["spelin"] * 2 + ["spellings"] * 30 + ["spellxng"] * 30
    odd = [None, "", "once" * 3, *["a" * 3000] * 2, *["a" * 2999] * 20]
    assert found(spark, chain + odd, 5) == expected(chain + odd, 5)
    assert found(spark, [], 7) == set()


def test_words_are_whole_runs_of_letters(spark):
    text = "Überfällig ÉTÉSÉTÉ don't_stopping42stopping × short\n" + "Wordwordword " * 3
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], "doc_id bigint, text string, word string")
    words = sorted(row.word for row in spelling.words_of(docs).collect())
    assert words == sorted(["Überfällig", "ÉtÉsÉtÉ", "stopping", "stopping", *["wordwordword"] * 3])
