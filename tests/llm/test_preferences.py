"""Preference formatting against a plain walk through both conversations; the chat turns are made up for the test."""

from __future__ import annotations

import itertools

from policy_mart.llm.preferences import format_preferences

TURNS = "array<struct<role:string,text:string>>"
SCHEMA = f"pair_id long, prompt {TURNS}, chosen {TURNS}, rejected {TURNS}, left string"


def expected(prompt, chosen, rejected):
    def turns(*parts):
        return [((role or "unknown").lower(), text or "") for part in parts for role, text in part or []]

    def text(turn):
        return f"<|{turn[0]}|>\n{turn[1].replace('<|', '< |')}<|end|>\n"

    left, right = turns(prompt, chosen), turns(prompt, rejected)
    shared = len(list(itertools.takewhile(lambda pair: pair[0] == pair[1], zip(left, right))))
    sides = [[(text(turn), turn[0] == "assistant") for turn in side[shared:]] for side in (left, right)]
    return "".join(map(text, left[:shared])), *sides, all(any(trained for _, trained in side) for side in sides)


def test_equals_walking_both_conversations(spark):
    user, answer, worse = ("user", "hi <|end|>"), ("Assistant", "good"), ("assistant", "bad\n")
    lists = [None, [], [user], [answer], [worse], [answer, user, worse], [answer, user, answer], [(None, None), answer], [("assistant", "x" * 1_000_000)]]
    rows = [(at, prompt, chosen, rejected, "other") for at, (prompt, chosen, rejected) in enumerate(itertools.product([None, [user], [("system", ""), user]], lists, lists))]
    found = format_preferences(spark.createDataFrame(rows + rows[-1:], SCHEMA)).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        given = row.prompt, [tuple(turn) for turn in row.chosen], [tuple(turn) for turn in row.rejected], row.complete
        assert given == expected(*rows[row.pair_id][1:4])


def test_without_pairs(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
