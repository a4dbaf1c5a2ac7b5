"""Data-quality checks: duplicates, missing values, late rows, control totals and type checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policy_mart.functions import money_sum, utc_year
from policy_mart.operators.reshape import drop_null_keys
from policy_mart.plans.warehouse import agency_dim
from policy_mart.schema import (
    AGENCY_ATTRIBUTES,
    AGENCY_ID,
    APPOINTED,
    DELIVERED_AT,
    DELIVERY_ID,
    EARNED,
    FACT_KEYS,
    FACT_MEASURES,
    FACT_TEXT_WIDTHS,
    LOSSES,
    MONEY,
    PRIMARY_AGENCY_ID,
    PROD_ABBR,
    PROD_LINE,
    STATE_ABBR,
    VENDOR,
    WIDE_MONEY,
    WRITTEN,
    YEAR,
)

AMOUNT_LIMIT = 10**17


def duplicate_rows(staging: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, equal in every column (nulls equal), with ``copies``."""
    cols = staging.columns
    return staging.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def null_profile(staging: DataFrame) -> DataFrame:
    """Per column: rows, nulls and the null fraction, from one aggregate over the table."""
    cols = staging.columns
    counts = staging.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n_{i}") for i, c in enumerate(cols)],
    )
    long = counts.select(
        "n_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("n_null")) for i, c in enumerate(cols)])
        ).alias("_c"),
    )
    return long.select(
        "_c.column_name",
        "n_rows",
        "_c.n_null",
        F.when(F.col("n_rows") > 0, F.col("_c.n_null") / F.col("n_rows")).alias("null_fraction"),
    )


def late_rows_report(staging: DataFrame) -> DataFrame:
    """Per delivery: rows, rows sent more than a year after their reporting year ended, year span."""
    late = F.col(YEAR).isNotNull() & (F.col(YEAR) < utc_year(DELIVERED_AT) - 1)
    return staging.groupBy(DELIVERY_ID).agg(
        F.max(DELIVERED_AT).alias(DELIVERED_AT),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.min(YEAR).alias("min_year"),
        F.max(YEAR).alias("max_year"),
    )


def delivery_totals(staging: DataFrame) -> DataFrame:
    """Control totals per delivery: rows, agencies and premium and loss sums."""
    return staging.groupBy(DELIVERY_ID).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(AGENCY_ID).alias("n_agencies"),
        money_sum(WRITTEN).alias("written"),
        money_sum(EARNED).alias("earned"),
        money_sum(LOSSES).alias("losses"),
    )


def _measure_rows(df: DataFrame, tag: F.Column) -> DataFrame:
    """One row per input row and measure: measure name, its value as money, and a source tag."""
    return df.select(
        tag.alias("_src"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY).alias("_v")) for m in FACT_MEASURES])
        ).alias("_m"),
    ).select("_src", "_m.measure", "_m._v")


def fact_staging_reconciliation(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Per measure: staging total over complete keys, fact total, dropped total and their difference."""
    complete = F.lit(True)
    for key in FACT_KEYS:
        complete = complete & F.col(key).isNotNull()
    long = _measure_rows(
        staging.select(*FACT_MEASURES, F.when(complete, "staging").otherwise("dropped").alias("_tag")), F.col("_tag")
    ).unionByName(_measure_rows(fact, F.lit("fact")))
    sums = long.groupBy("measure").agg(
        *[money_sum(F.when(F.col("_src") == tag, F.col("_v"))).alias(f"{tag}_total") for tag in ("staging", "fact", "dropped")]
    )
    return sums.select(
        "measure",
        "staging_total",
        "fact_total",
        "dropped_total",
        (F.col("fact_total") - F.col("staging_total")).cast(MONEY).alias("difference"),
    )


def wide_fact(staging: DataFrame) -> DataFrame:
    """The revenue fact with its sums kept wide, so values beyond the declared type can be seen."""
    return drop_null_keys(staging, FACT_KEYS).groupBy(*FACT_KEYS).agg(
        *[money_sum(F.col(m).cast(MONEY), WIDE_MONEY).alias(m) for m in FACT_MEASURES]
    )


def fact_type_violations(fact: DataFrame) -> DataFrame:
    """One row per fact row and broken rule: text too long for its width, or an amount too large."""
    too_big = F.lit(False)
    for m in FACT_MEASURES:
        too_big = too_big | (F.abs(F.col(m)) >= F.lit(AMOUNT_LIMIT))
    rules = F.array(
        F.when(F.char_length(PROD_ABBR) > FACT_TEXT_WIDTHS[PROD_ABBR], F.lit("product_too_long")),
        F.when(F.char_length(STATE_ABBR) > FACT_TEXT_WIDTHS[STATE_ABBR], F.lit("state_too_long")),
        F.when(too_big, F.lit("amount_overflow")),
    )
    return fact.select(*FACT_KEYS, F.explode(F.array_compact(rules)).alias("violation"))


def validation_rules() -> list[tuple[str, F.Column]]:
    """The basic staging checks, by name: a row breaks a rule when its condition holds."""
    state = F.col(STATE_ABBR)
    return [
        ("null_product", F.col(PROD_ABBR).isNull()),
        ("null_state", state.isNull()),
        ("null_year", F.col(YEAR).isNull()),
        ("bad_state", state.isNotNull() & ~state.rlike("^[A-Z]{2}$")),
        ("null_written", F.col(WRITTEN).isNull()),
        ("null_earned", F.col(EARNED).isNull()),
        ("null_losses", F.col(LOSSES).isNull()),
        ("negative_written", F.col(WRITTEN) < 0),
    ]


KEY_RULES = ["null_product", "null_state", "null_year", "bad_state"]


def staging_validation(staging: DataFrame) -> DataFrame:
    """Rows breaking each rule, every rule listed even at 0, from one aggregate over staging."""
    rules = validation_rules()
    counts = staging.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("n_rows")) for n, _ in rules])).alias("_r")
    ).select("_r.rule", "_r.n_rows")


def key_quarantine(staging: DataFrame) -> DataFrame:
    """Rows whose keys make them unusable for the fact, with the names of the rules they break."""
    rules = dict(validation_rules())
    broken = F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in KEY_RULES]))
    return staging.withColumn("rules", broken).where(F.size("rules") > 0)


def agency_attribute_conflicts(staging: DataFrame, position: str | None = None) -> DataFrame:
    """Agencies with more than one attribute tuple in the agency dimension."""
    tuples = (
        agency_dim(staging, position) if position else staging.select(*AGENCY_ATTRIBUTES).distinct()
    )

    def distinct_with_null(c: str) -> F.Column:
        return F.countDistinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))

    return (
        tuples.groupBy(AGENCY_ID)
        .agg(
            F.count(F.lit(1)).alias("n_tuples"),
            distinct_with_null(PRIMARY_AGENCY_ID).cast("bigint").alias("n_primary"),
            distinct_with_null(VENDOR).cast("bigint").alias("n_vendor"),
            distinct_with_null(APPOINTED).cast("bigint").alias("n_appointment_year"),
        )
        .where(F.col("n_tuples") >= 2)
    )


def product_line_conflicts(staging: DataFrame) -> DataFrame:
    """Product codes recorded under two or more product lines."""
    return (
        drop_null_keys(staging, [PROD_ABBR, PROD_LINE])
        .groupBy(PROD_ABBR)
        .agg(F.array_sort(F.collect_set(PROD_LINE)).alias("lines"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("lines") >= 2)
    )
