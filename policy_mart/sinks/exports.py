"""Writing tables, reports and extracts.

Reports (one row per product) are written as a single sorted file; extracts
keep their partitions so that every task writes its own part. CSV keeps
leading and trailing spaces and escapes a quote by doubling it; JSON is one
object per line with every column present, nulls written as null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

FORMATS = ("json", "csv")

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def check_format(fmt: str) -> str:
    """The format name, or ``ValueError`` for one that is not supported (raised before any job)."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return fmt


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Create or replace a Parquet table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_extract(df: DataFrame, path: str, fmt: str, single_file: bool = False) -> str:
    """Write ``df`` as JSON Lines or headed CSV at ``path`` (a folder of part files)."""
    check_format(fmt)
    out = df.coalesce(1) if single_file else df
    if fmt == "json":
        out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    else:
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_extract(spark, path: str, fmt: str, schema) -> DataFrame:
    """Read an extract written by :func:`write_extract` back with the given schema."""
    check_format(fmt)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    # Empty text is written in quotes and null as nothing. With a null mark that no text holds, they stay apart.
    return spark.read.schema(schema).options(multiLine="true", nullValue="\ue000", **CSV_OPTIONS).csv(path)


def dated_name(name: str, run_date: dt.date | None = None) -> str:
    """``{name}_{YYYY-MM-DD}``, today's date unless ``run_date`` is given."""
    day = run_date or dt.date.today()
    return f"{name}_{day.isoformat()}"


def export_report(
    df: DataFrame, out_dir: str, name: str, fmt: str = "csv", run_date: dt.date | None = None
) -> str:
    """Write a small ordered report as one file under ``out_dir/{name}_{date}``; returns the path.

    A second export on the same day replaces the first.
    """
    check_format(fmt)
    path = f"{out_dir.rstrip('/')}/{dated_name(name, run_date)}"
    return write_extract(df, path, fmt, single_file=True)
