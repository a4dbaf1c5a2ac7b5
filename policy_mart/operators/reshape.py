"""Filters, pivots and rankings built from built-in aggregates and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def where_equal(df: DataFrame, **criteria) -> DataFrame:
    """Keep rows equal to every supplied value; a ``None`` value means no criterion.

    Values are bound as literals, never spliced into SQL text. 0 is a real value.
    """
    for column, value in criteria.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(keys))


def last_periods(df: DataFrame, period: str, n: int) -> list:
    """The ``n`` greatest distinct non-null values of ``period``, ascending.

    Runs one small job: a distinct over one column, then the top ``n`` values.
    """
    rows = (
        df.where(F.col(period).isNotNull())
        .select(period)
        .distinct()
        .orderBy(F.desc(period))
        .limit(n)
        .collect()
    )
    return sorted(r[0] for r in rows)


def all_periods(df: DataFrame, period: str) -> list:
    """Every distinct non-null value of ``period``, ascending (a small domain such as years)."""
    rows = df.where(F.col(period).isNotNull()).select(period).distinct().collect()
    return sorted(r[0] for r in rows)


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str | Column,
    periods: Sequence,
    dtype: T.DataType,
) -> DataFrame:
    """One row per key, one column per listed period holding the sum of ``value``.

    A cell with no rows, or with only null values, is 0. Written as conditional
    sums in a single aggregate, so there is one shuffle and no value discovery;
    groups whose rows all fall outside ``periods`` still get a row of zeros.
    """
    v = F.col(value) if isinstance(value, str) else value
    if not periods:
        return df.select(*keys).distinct()
    cells = [
        F.coalesce(F.sum(F.when(F.col(period) == F.lit(p), v)), F.lit(0)).cast(dtype).alias(str(p))
        for p in periods
    ]
    return df.groupBy(*keys).agg(*cells)


def number_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    dense_unique: bool = True,
) -> DataFrame:
    """Number rows 1, 2, ... within each partition (``row_number``), or ``rank`` with gaps."""
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.row_number() if dense_unique else F.rank()
    return df.withColumn(name, fn.over(w).cast("int"))
