"""Cleaned staging against a cleaning of the collected rows in Python, and against being cleaned twice."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import norm, rows
from policy_mart import jobs
from policy_mart.plans import cleaning
from policy_mart.sources.tables import read_figures

CODES = {name.replace(" ", "").upper(): code for name, code in cleaning.STATE_CODES.items()}


def clean_rows(table):
    """Rows as dicts; ``str.split`` also parts words at the white space of Unicode."""
    usual = {}
    names = Counter(" ".join(row["VENDOR"].split()) for row in table if row["VENDOR"] is not None)
    for name, _ in sorted(names.items(), key=lambda item: (-item[1], item[0])):
        usual.setdefault(name.lower(), name)
    for row in table:
        state, product, vendor = ("".join((row["STATE_ABBR"] or "").split()).upper(), (row["PROD_ABBR"] or "").strip().upper(), row["VENDOR"])
        state = CODES.get(state, state)
        yield row | {
            "STATE_ABBR": state if state in CODES.values() else None,
            "PROD_ABBR": product or None,
            "VENDOR": None if vendor is None else usual[" ".join(vendor.split()).lower()] or None,
        }


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cleaned_tables(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    raw = [row.asDict() for row in read_figures(spark, folder).collect()]
    wanted = list(clean_rows(raw))
    found = jobs.staging_standardized(spark, folder, str(tmp_path))
    assert rows(found) == sorted(tuple(norm(value) for value in row.values()) for row in wanted)
    replaced = Counter((column, old[column], new[column]) for old, new in zip(raw, wanted) for column in cleaning.CLEANED if old[column] != new[column])
    listed = spark.read.parquet(str(tmp_path / "changes")).collect()
    assert {(row.column, row.old, row.new): row.n_rows for row in listed} == replaced
    assert len(listed) == len(replaced)
    assert cleaning.changes(cleaning.spellings(found)).isEmpty()


def test_spellings(spark):
    """Made-up spellings, with spaces that are not blanks, ties and text left empty."""
    values = [
        (" o h", " 007a\t", "Acme  Rater"), ("New York", "007A", "ACME Rater"), ("district of columbia", "　", "acme rater "),
        ("PR", None, "acmé rater"), ("", "x y", "  "), (None, "", None), ("Ohio", "x  y", "ACME Rater"),
    ]
    staging = spark.createDataFrame(values, "STATE_ABBR string, PROD_ABBR string, VENDOR string")
    clean = cleaning.standardized(staging, cleaning.changes(cleaning.spellings(staging)))
    acme = "ACME Rater"
    assert rows(clean) == sorted(tuple(norm(value) for value in row) for row in [
        ("OH", "007A", acme), ("NY", "007A", acme), ("DC", None, acme), (None, None, "acmé rater"), (None, "X Y", None), (None, None, None), ("OH", "X  Y", acme),
    ])
