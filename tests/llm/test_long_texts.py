"""Texts searched for benchmark passages in pieces give the matches of the whole text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from policy_mart.llm import decontaminate


def brute_matches(text, items, window):
    """Words that lie in an occurrence of an item's window, for each item with any."""
    words, hit = text.split(), {}
    for name, passage in items:
        wanted = passage.split()
        size = min(window, len(wanted))
        windows = {tuple(wanted[at : at + size]) for at in range(len(wanted) - size + 1)} if wanted else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.setdefault(name, set()).update(range(at, at + size))
    return hit


@pytest.mark.parametrize("window", [1, 3, 5])
def test_pieces_of_any_size_give_the_same_matches(window):
    """Made-up texts of few different words, so that passages of all lengths occur by chance."""
    chance = random.Random(window)
    some = lambda count: " ".join(chance.choice(["oak", "elm", "ash", "fir", "élan"]) for _ in range(count))
    items = [("long", some(9)), ("short", some(2)), ("long", some(4)), ("none", "")]
    texts = [some(400), None, some(3), "", " " * 300, some(90) + " " * 200 + some(90), "x" * 9000 + " " + some(30), items[0][1] * 1]
    table = pa.table({"item_id": [name for name, _ in items], "text": [text for _, text in items]})
    bench = decontaminate._read_benchmark(table, window)
    whole = decontaminate._search(pa.array(texts), bench, window).to_pylist()
    for most in (1, 7, 64, 700):
        assert decontaminate._search(pa.array(texts), bench, window, most).to_pylist() == whole
    for text, found in zip(texts, whole):
        assert found["n_words"] == len((text or "").split())
        hit = {}
        for match in found["matches"]:
            hit.setdefault(match["item_id"], set()).update(range(match["start"], match["start"] + match["length"]))
        assert hit == brute_matches(text or "", items, window)
