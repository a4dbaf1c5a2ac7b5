"""Reserving: how the losses of each accident year develop, and what they are likely to end at.

Both reports work on one small table, the loss triangle. It is summed from the
claims and their movements in one grouped aggregation; everything after that
has a row per product line, accident year and age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policy_mart.operators.reshape import drop_null_keys
from policy_mart.schema import MONEY, PROD_LINE

VALUATION_DATE = dt.date(2017, 12, 31)
ACCIDENT_YEAR = "accident_year"
COHORT = [PROD_LINE, ACCIDENT_YEAR]


def _age_of(date: str) -> F.Column:
    """The age at whose end a date is first covered; dates before the accident year count from age 1."""
    return F.greatest(F.year(date) - F.col(ACCIDENT_YEAR) + 1, F.lit(1))


def loss_development_triangle(
    claims: DataFrame, movements: DataFrame, valuation_date: dt.date = VALUATION_DATE
) -> DataFrame:
    """Cumulative incurred losses and reported claims per product line, accident year and age in years.

    Age 1 ends with the accident year. Every age that ends by ``valuation_date``
    has a row, also when nothing happened in it. A missing amount counts as 0.
    """
    last_full_year = valuation_date.year if (valuation_date.month, valuation_date.day) == (12, 31) else valuation_date.year - 1
    known = drop_null_keys(claims, [PROD_LINE, "accident_date"]).select(
        "claim_id", PROD_LINE, F.year("accident_date").alias(ACCIDENT_YEAR), "reported_date"
    )
    known = known.where(F.col(ACCIDENT_YEAR) <= last_full_year)
    nothing, none = F.lit(0).cast(MONEY).alias("change"), F.lit(0).alias("reported")
    change = F.coalesce("PAID_AMT", F.lit(0)) + F.coalesce("RESERVE_CHG_AMT", F.lit(0))
    ages = F.explode(F.sequence(F.lit(1), F.lit(last_full_year) - F.col(ACCIDENT_YEAR) + 1)).alias("age")
    events = (
        known.select(*COHORT).distinct().select(*COHORT, ages, nothing, none)
        .unionByName(
            known.where(F.col("reported_date").isNotNull())
            .select(*COHORT, _age_of("reported_date").alias("age"), nothing, F.lit(1).alias("reported"))
        )
        .unionByName(
            known.join(movements.where(F.col("booked_date").isNotNull()), "claim_id")
            .select(*COHORT, _age_of("booked_date").alias("age"), change.alias("change"), none)
        )
    )
    per_age = (
        events.where(F.col(ACCIDENT_YEAR) + F.col("age") - 1 <= last_full_year)
        .groupBy(*COHORT, "age")
        .agg(F.sum("change").alias("change"), F.sum("reported").alias("reported"))
    )
    so_far = Window.partitionBy(*COHORT).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return per_age.select(
        *COHORT,
        "age",
        F.sum("change").over(so_far).cast(MONEY).alias("incurred"),
        F.sum("reported").over(so_far).alias("n_reported"),
    )


def loss_reserve_estimate(triangle: DataFrame) -> DataFrame:
    """Expected final losses and the reserve still needed (``ibnr``), by the chain-ladder method.

    The factor from one age to the next is the ratio of the summed losses of all
    accident years that have reached both; it is 1 where the lower sum isn't positive.
    """
    by_age = Window.partitionBy(*COHORT).orderBy("age")
    steps = triangle.withColumn("_next", F.lead("incurred").over(by_age))
    lower, upper = F.sum("incurred").cast("double"), F.sum("_next").cast("double")
    factors = (
        steps.where(F.col("_next").isNotNull())
        .groupBy(PROD_LINE, "age")
        .agg(F.when(lower > 0, upper / lower).otherwise(F.lit(1.0)).alias("factor"))
        .groupBy(PROD_LINE)
        .agg(F.sort_array(F.collect_list(F.struct("age", "factor"))).alias("_factors"))
    )
    ahead = F.filter("_factors", lambda step: step["age"] >= F.col("age"))
    growth = F.aggregate(ahead, F.lit(1.0), lambda product, step: product * step["factor"])
    ultimate = F.col("incurred").cast("double") * F.coalesce(growth, F.lit(1.0))
    latest = steps.where(F.col("_next").isNull()).join(factors, PROD_LINE, "left")
    return latest.select(*COHORT, "age", "incurred", ultimate.alias("ultimate")).withColumn(
        "ibnr", F.col("ultimate") - F.col("incurred").cast("double")
    )
