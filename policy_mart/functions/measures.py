"""Built-in column expressions for money and ratios.

Amounts are exact decimals. Sums skip missing values and a group whose values
are all missing totals 0, so every money sum here is ``coalesce(sum, 0)`` cast
back to the stored ``decimal(19,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policy_mart.schema import MONEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to the stored money type."""
    return _col(c).cast(MONEY)


def money_sum(c: str | Column, dtype: T.DataType = MONEY) -> Column:
    """Sum of an amount, nulls skipped, 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(dtype)


def count_sum(c: str | Column) -> Column:
    """Sum of a count column as bigint, nulls skipped, 0 when every value is null."""
    return F.coalesce(F.sum(_col(c).cast("bigint")), F.lit(0).cast("bigint"))


def both_present(value: str | Column, other: str | Column) -> Column:
    """``value`` where ``other`` is also present, else null: for paired sums."""
    return F.when(_col(other).isNotNull(), _col(value))


def net_amount(plus: str | Column, minus: str | Column) -> Column:
    """``plus - minus`` per row; null when either side is null."""
    return _col(plus) - _col(minus)


def ratio(numerator: str | Column, denominator: str | Column, positive_only: bool = True) -> Column:
    """Double ratio; null when the denominator is not positive (or zero, if not ``positive_only``)."""
    den = _col(denominator)
    ok = den > 0 if positive_only else den != 0
    return F.when(ok, _col(numerator).cast("double") / den.cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: str | Column) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_date(ts))
