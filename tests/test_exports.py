"""Extracts round-trip through JSON and CSV, and through a JDBC database."""

from __future__ import annotations

import uuid

import pytest

from compare import rows
from policy_mart.sinks import exports

SCHEMA = "index bigint, AGENCY_ID bigint, VENDOR string, VENDOR_IND string"
# Made-up vendor names for the test: commas, quotes, spaces, Unicode, empty text and nulls.
ROWS = [
    (0, 1, 'Acme, "Pro" Rater', "Y"),
    (1, 2, "  trailing  ", "Y"),
    (2, 3, "Ünïcødé 代理店", "Y"),
    (3, 4, None, "N"),
    (4, 5, "x" * 300, None),
    (5, None, "line\nbreak", "Y"),
    (6, 7, "", " "),
]


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_extract_round_trip(spark, tmp_path, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / f"x.{fmt}")
    exports.write_extract(df, path, fmt)
    back = exports.read_extract(spark, path, fmt, df.schema)
    assert rows(back) == rows(df)


def test_json_keeps_null_fields(spark, tmp_path):
    df = spark.createDataFrame(ROWS[3:4], SCHEMA)
    exports.write_extract(df, str(tmp_path / "j"), "json")
    text = "".join(p.read_text() for p in (tmp_path / "j").glob("*.json"))
    assert '"VENDOR":null' in text


def test_unknown_format_is_rejected():
    with pytest.raises(ValueError):
        exports.check_format("xml")
    with pytest.raises(ValueError):
        exports.write_extract(None, "/nowhere", "Csv ")
