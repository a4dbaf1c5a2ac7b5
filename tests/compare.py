"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["agency_figures", "feed_lines", "report_requests", "claims", "claim_movements"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable text form: cents for decimals, 9 significant digits for doubles, UTC-naive times."""
    if v is None or (isinstance(v, float) and v != v):
        return "NULL"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(norm(x) for x in v) + "]"
    return str(v)


def rows(df, ordered: bool = False) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in df.collect()]
    return out if ordered else sorted(out)


def sql_rows(con, sql: str, ordered: bool = False) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    out = [tuple(norm(x) for x in r) for r in result.fetchall()]
    return cols, (out if ordered else sorted(out))
