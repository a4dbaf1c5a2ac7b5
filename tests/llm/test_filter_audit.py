"""The filter audit against running all 120 orders one after another, on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from policy_mart.llm import filter_audit

DOCS = "doc_id long, text string, source string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """For each row, the letters of the filters that it fails."""
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and smallest[text] < doc_id,
        }
        yield {letter for letter, failed in fails.items() if failed}


def run_every_order(rows, labels):
    known = {doc_id: (quality, toxic) for doc_id, quality, toxic in labels}
    parts = {}
    for row, fails in zip(rows, failures(rows)):
        parts.setdefault(row[2] or "", []).append((fails, *known.get(row[0], (0, 0))))
    expected = {}
    for part, docs in parts.items():
        total, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [doc for doc in left if letter in doc[0]]
                left = [doc for doc in left if letter not in doc[0]]
                failing = [doc for doc in docs if letter in doc[0]]
                total[letter] += len(gone)
                unique = sum(doc[0] == {letter} for doc in failing)
                steps["".join(order), step] = (len(left), len(gone), len(failing) - len(gone), unique, sum(doc[1] == 1 for doc in gone), sum(doc[2] == 1 for doc in gone))
        expected |= {(part, *key): (*found, total[key[0][key[1] - 1]]) for key, found in steps.items()}
    return expected


def test_equals_running_every_order(spark):
    dice = random.Random(11)
    rows = []
    for doc_id in range(150):
        words = dice.choices([f"w{n}" for n in range(dice.choice([20, 400]))] + ["BIG", "é x"], k=dice.choice([0, 10, 49, 50, 51, 90]))
        text = dice.choice([" ", "\n", "\x0b"]).join(words) + dice.choice(["", "", " #", "%", " ABCDEFGHIJK" * 3])
        rows.append((doc_id, dice.choice([text, text, text, None, dice.choice(rows)[1] if rows else ""]), dice.choice(["a", "b", None, ""]), "x"))
    rows += [(None, rows[0][1], "a", "x"), (5, rows[5][1], "b", "x"), (900, "long " * 400_000, "c", "x")]
    labels = [(doc_id, dice.randint(0, 1), dice.randint(0, 1)) for doc_id in range(0, 160, 2)]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == run_every_order(rows, labels)
    assert len(found) == 4 * 120 * 5


def test_without_documents(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([(1, 1, 1)], LABELS)).count() == 0
