"""Business analytics over staging: ratios, growth, summaries, ranks, shares and subtotals.

All are grouped aggregates (partial on the map side, so a hot agency costs one
row per key and task in the shuffle), optionally followed by a window over the
already aggregated rows. Windows are partitioned by keys whose groups stay
small after aggregation (an agency's years, a product's agencies per year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policy_mart.functions import both_present, count_sum, money_sum, ratio
from policy_mart.operators.reshape import all_periods, drop_null_keys, pivot_sum
from policy_mart.schema import (
    AGENCY_ID,
    APPOINTED,
    COMMERCIAL_LINE,
    EARNED,
    LOSSES,
    MONEY,
    NEW_BUSINESS,
    PERSONAL_LINE,
    POLICIES,
    PREV_POLICIES,
    PRIMARY_AGENCY_ID,
    PROD_ABBR,
    PROD_LINE,
    PRODUCERS,
    RETAINED,
    STATE_ABBR,
    VENDOR,
    WIDE_MONEY,
    WRITTEN,
    YEAR,
)


def paired_money_sums(a: str, b: str, a_name: str, b_name: str) -> list[Column]:
    """Sums of ``a`` and ``b`` over the rows where both are present (0 when none)."""
    return [
        money_sum(both_present(a, b)).alias(a_name),
        money_sum(both_present(b, a)).alias(b_name),
    ]


def vendor_premium(staging: DataFrame) -> DataFrame:
    """Written premium per vendor name exactly as recorded; rows without a vendor are left out."""
    return drop_null_keys(staging, [VENDOR]).groupBy(VENDOR).agg(money_sum(WRITTEN).alias(WRITTEN))


def loss_ratio_agency_year(staging: DataFrame) -> DataFrame:
    """Incurred losses over earned premium per agency and year, over rows with both amounts."""
    return (
        drop_null_keys(staging, [YEAR])
        .groupBy(AGENCY_ID, YEAR)
        .agg(*paired_money_sums(EARNED, LOSSES, "earned", "losses"))
        .withColumn("loss_ratio", ratio("losses", "earned"))
    )


def loss_ratio_line_state_year(staging: DataFrame) -> DataFrame:
    """Loss ratio and distinct agencies per product line, state and year."""
    return (
        drop_null_keys(staging, [PROD_LINE, STATE_ABBR, YEAR])
        .groupBy(PROD_LINE, STATE_ABBR, YEAR)
        .agg(F.countDistinct(AGENCY_ID).alias("n_agencies"), *paired_money_sums(EARNED, LOSSES, "earned", "losses"))
        .withColumn("loss_ratio", ratio("losses", "earned"))
    )


def previous_year_value(df: DataFrame, partition: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the same partition in the calendar year just before, else null."""
    w = Window.partitionBy(*partition).orderBy(YEAR)
    return df.withColumn(
        name, F.when(F.lag(YEAR).over(w) == F.col(YEAR) - 1, F.lag(value).over(w))
    )


def growth(current: str | Column, previous: str | Column) -> Column:
    """``current / previous - 1`` as a double; null unless the previous value is positive."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.when(prev > 0, cur.cast("double") / prev.cast("double") - 1)


def product_written_by_year(staging: DataFrame) -> DataFrame:
    return (
        drop_null_keys(staging, [PROD_ABBR, YEAR])
        .groupBy(AGENCY_ID, PROD_ABBR, YEAR)
        .agg(money_sum(WRITTEN).alias("written"))
    )


def premium_growth_yoy(staging: DataFrame) -> DataFrame:
    """Written premium per agency, product and year, against the calendar year before."""
    yearly = product_written_by_year(staging)
    return previous_year_value(yearly, [AGENCY_ID, PROD_ABBR], "written", "prev_written").withColumn(
        "growth", growth("written", "prev_written")
    )


def retention_ratio_agency_year(staging: DataFrame) -> DataFrame:
    """Retained policies over prior-year policies in force, per agency and year."""
    return (
        drop_null_keys(staging, [YEAR])
        .groupBy(AGENCY_ID, YEAR)
        .agg(
            count_sum(both_present(RETAINED, PREV_POLICIES)).alias("retained"),
            count_sum(both_present(PREV_POLICIES, RETAINED)).alias("prior"),
        )
        .withColumn("retention_ratio", ratio("retained", "prior", positive_only=False))
    )


def new_business_share(staging: DataFrame) -> DataFrame:
    """Share of written premium that is new business, per agency and year."""
    return (
        drop_null_keys(staging, [YEAR])
        .groupBy(AGENCY_ID, YEAR)
        .agg(*paired_money_sums(NEW_BUSINESS, WRITTEN, "new_business", "written"))
        .withColumn("nb_share", ratio("new_business", "written"))
    )


def producer_productivity(staging: DataFrame) -> DataFrame:
    """Written premium per active producer (the year's greatest producer count)."""
    return (
        drop_null_keys(staging, [YEAR])
        .groupBy(AGENCY_ID, YEAR)
        .agg(money_sum(WRITTEN).alias("written"), F.max(PRODUCERS).cast("int").alias("producers"))
        .withColumn("premium_per_producer", ratio("written", "producers", positive_only=False))
    )


def agency_scorecard(staging: DataFrame) -> DataFrame:
    """One row per agency and year: premium, losses, policies and the main ratios."""
    yearly = (
        drop_null_keys(staging, [YEAR])
        .groupBy(AGENCY_ID, YEAR)
        .agg(
            F.countDistinct(PROD_ABBR).alias("n_products"),
            count_sum(POLICIES).alias("policies"),
            money_sum(WRITTEN).alias("written"),
            money_sum(EARNED).alias("earned"),
            money_sum(LOSSES).alias("losses"),
            F.sum(both_present(RETAINED, PREV_POLICIES).cast("bigint")).alias("_retained"),
            F.sum(both_present(PREV_POLICIES, RETAINED).cast("bigint")).alias("_prior"),
        )
    )
    scored = previous_year_value(yearly, [AGENCY_ID], "written", "_prev_written")
    return scored.select(
        AGENCY_ID,
        YEAR,
        "n_products",
        "policies",
        "written",
        "earned",
        "losses",
        ratio("losses", "earned").alias("loss_ratio"),
        ratio("_retained", "_prior", positive_only=False).alias("retention_ratio"),
        growth("written", "_prev_written").alias("growth"),
    )


def written_premium_year_pivot(staging: DataFrame) -> DataFrame:
    """One row per agency, one column per year present in the data, plus the total."""
    rows = drop_null_keys(staging, [YEAR])
    years = all_periods(rows, YEAR)
    wide = rows.groupBy(AGENCY_ID).agg(
        *[
            F.coalesce(F.sum(F.when(F.col(YEAR) == F.lit(y), F.col(WRITTEN))), F.lit(0)).cast(MONEY).alias(str(y))
            for y in years
        ],
        money_sum(WRITTEN, WIDE_MONEY).alias("total"),
    )
    return wide


def _totals(prefix_counts: list[Column]) -> list[Column]:
    return prefix_counts + [
        count_sum(POLICIES).alias("policies"),
        money_sum(WRITTEN).alias("written"),
        money_sum(EARNED).alias("earned"),
        money_sum(LOSSES).alias("losses"),
    ]


def state_year_summary(staging: DataFrame) -> DataFrame:
    """Rows, agencies, policies, premium and losses per state (exact text) and year."""
    return (
        drop_null_keys(staging, [STATE_ABBR, YEAR])
        .groupBy(STATE_ABBR, YEAR)
        .agg(*_totals([F.count(F.lit(1)).alias("n_rows"), F.countDistinct(AGENCY_ID).alias("n_agencies")]))
    )


def product_line_year_summary(staging: DataFrame) -> DataFrame:
    """Products, agencies, policies, premium and losses per product line and year."""
    return (
        drop_null_keys(staging, [PROD_LINE, YEAR])
        .groupBy(PROD_LINE, YEAR)
        .agg(
            *_totals(
                [F.countDistinct(PROD_ABBR).alias("n_products"), F.countDistinct(AGENCY_ID).alias("n_agencies")]
            )
        )
    )


def vendor_year_summary(staging: DataFrame) -> DataFrame:
    """Agencies and written premium per vendor (null is the no-vendor group) and year."""
    return (
        drop_null_keys(staging, [YEAR])
        .groupBy(VENDOR, YEAR)
        .agg(F.countDistinct(AGENCY_ID).alias("n_agencies"), money_sum(WRITTEN).alias("written"))
    )


def primary_agency_rollup(staging: DataFrame) -> DataFrame:
    """Figures rolled up to each direct primary agency per year."""
    return (
        drop_null_keys(staging, [PRIMARY_AGENCY_ID, YEAR])
        .groupBy(PRIMARY_AGENCY_ID, YEAR)
        .agg(
            F.countDistinct(AGENCY_ID).alias("n_agencies"),
            money_sum(WRITTEN).alias("written"),
            money_sum(EARNED).alias("earned"),
            money_sum(LOSSES).alias("losses"),
        )
    )


def agency_written_by_state_year(staging: DataFrame) -> DataFrame:
    return (
        drop_null_keys(staging, [STATE_ABBR, YEAR])
        .groupBy(STATE_ABBR, YEAR, AGENCY_ID)
        .agg(money_sum(WRITTEN).alias("written"))
    )


def agency_rank_by_state_year(staging: DataFrame) -> DataFrame:
    """Agencies ranked by written premium in each state and year (ties share a rank, with gaps)."""
    per_agency = agency_written_by_state_year(staging)
    ordered = Window.partitionBy(STATE_ABBR, YEAR).orderBy(F.desc("written"))
    whole = Window.partitionBy(STATE_ABBR, YEAR)
    return per_agency.select(
        STATE_ABBR,
        YEAR,
        AGENCY_ID,
        "written",
        F.rank().over(ordered).cast("int").alias("rank"),
        F.count(F.lit(1)).over(whole).alias("n_agencies"),
    )


def agency_share_of_state_year(staging: DataFrame) -> DataFrame:
    """Each agency's share of its state's written premium per year."""
    per_agency = agency_written_by_state_year(staging)
    whole = Window.partitionBy(STATE_ABBR, YEAR)
    with_total = per_agency.withColumn("state_written", F.sum("written").over(whole).cast(MONEY))
    return with_total.withColumn("share", ratio("written", "state_written", positive_only=False))


def market_concentration_hhi(staging: DataFrame) -> DataFrame:
    """Herfindahl index of written premium among agencies with positive premium, per state and year.

    ``sum(share^2) = sum(w^2) / (sum w)^2``, so one aggregate over the
    per-agency sums suffices; no window or join is needed.
    """
    positive = agency_written_by_state_year(staging).where(F.col("written") > 0)
    w = F.col("written").cast("double")
    return (
        positive.groupBy(STATE_ABBR, YEAR)
        .agg(F.count(F.lit(1)).alias("n_agencies"), F.sum(w * w).alias("_sq"), F.sum(w).alias("_total"))
        .select(STATE_ABBR, YEAR, "n_agencies", (F.col("_sq") / (F.col("_total") * F.col("_total"))).alias("hhi"))
    )


def agency_premium_concentration_by_vendor(staging: DataFrame, top_n: int = 5) -> DataFrame:
    """How much of each vendor's written premium its largest agency and its ``top_n`` largest hold.

    Vendor names count as equal if only case and surrounding spaces differ. Agencies
    without positive premium are left out.
    """
    name = F.lower(F.trim(F.col(VENDOR)))
    per_agency = (
        staging.select(name.alias(VENDOR), AGENCY_ID, WRITTEN)
        .where(F.col(VENDOR) != "")
        .groupBy(VENDOR, AGENCY_ID)
        .agg(money_sum(WRITTEN).alias("_w"))
        .where(F.col("_w") > 0)
    )
    totals = per_agency.groupBy(VENDOR).agg(F.count(F.lit(1)).alias("n_agencies"), money_sum("_w").alias("written"))
    # Only the first rows of each vendor are asked for, so every task cuts its part before the shuffle.
    largest_first = Window.partitionBy(VENDOR).orderBy(F.desc("_w"), AGENCY_ID)
    top = (
        per_agency.withColumn("_r", F.row_number().over(largest_first))
        .where(F.col("_r") <= top_n)
        .groupBy(VENDOR)
        .agg(
            F.max(F.when(F.col("_r") == 1, F.col(AGENCY_ID))).alias("largest_agency_id"),
            F.max("_w").alias("_largest"),
            F.sum("_w").alias("_top"),
        )
    )
    return totals.join(top, VENDOR).select(
        VENDOR,
        "n_agencies",
        "written",
        "largest_agency_id",
        ratio("_largest", "written").alias("largest_share"),
        ratio("_top", "written").alias("top_share"),
    )


def state_loss_ratio_outliers(staging: DataFrame, reach: float = 1.5) -> DataFrame:
    """States whose loss ratio for a product line and year lies far outside the other states'.

    Far outside means more than ``reach`` interquartile ranges below the first or above the
    third quartile of all states. Rows without a two-letter state are left out.
    """
    rows = drop_null_keys(staging, [PROD_LINE, YEAR, EARNED, LOSSES]).withColumn(STATE_ABBR, F.upper(F.trim(F.col(STATE_ABBR))))
    ratios = (
        rows.where(F.col(STATE_ABBR).rlike(r"\A[A-Z]{2}\z"))
        .groupBy(PROD_LINE, STATE_ABBR, YEAR)
        .agg(money_sum(EARNED).alias("earned"), money_sum(LOSSES).alias("losses"))
        .where(F.col("earned") > 0)
        .withColumn("loss_ratio", ratio("losses", "earned"))
    )
    states = Window.partitionBy(PROD_LINE, YEAR)
    spread = ratios.select(
        "*",
        F.percentile("loss_ratio", F.lit(0.25)).over(states).alias("q1"),
        F.percentile("loss_ratio", F.lit(0.75)).over(states).alias("q3"),
    )
    margin = reach * (F.col("q3") - F.col("q1"))
    return spread.where((F.col("loss_ratio") < F.col("q1") - margin) | (F.col("loss_ratio") > F.col("q3") + margin))


def premium_rollup_state_product_year(staging: DataFrame) -> DataFrame:
    """Written premium by state, product and year, with state-year, state and grand subtotals."""
    rows = drop_null_keys(staging, [STATE_ABBR, PROD_ABBR, YEAR])
    sets = [[STATE_ABBR, PROD_ABBR, YEAR], [STATE_ABBR, YEAR], [STATE_ABBR], []]
    grouped = rows.groupingSets(sets, STATE_ABBR, PROD_ABBR, YEAR).agg(
        money_sum(WRITTEN).alias("written"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 2, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return grouped.select(level.cast("int").alias("level"), STATE_ABBR, PROD_ABBR, YEAR, "written")


def premium_cube_line_state(staging: DataFrame) -> DataFrame:
    """Written premium and losses for every product line and state, with all subtotals."""
    rows = drop_null_keys(staging, [PROD_LINE, STATE_ABBR])
    return rows.cube(PROD_LINE, STATE_ABBR).agg(
        (F.grouping(PROD_LINE) == 0).alias("by_line"),
        (F.grouping(STATE_ABBR) == 0).alias("by_state"),
        money_sum(WRITTEN).alias("written"),
        money_sum(LOSSES).alias("losses"),
    )


def agency_written_by_year(staging: DataFrame) -> DataFrame:
    return drop_null_keys(staging, [YEAR]).groupBy(AGENCY_ID, YEAR).agg(money_sum(WRITTEN).alias("written"))


def cumulative_written_premium(staging: DataFrame) -> DataFrame:
    """Running total of each agency's written premium over its years."""
    running = Window.partitionBy(AGENCY_ID).orderBy(YEAR).rowsBetween(Window.unboundedPreceding, 0)
    return agency_written_by_year(staging).withColumn(
        "cumulative", F.sum("written").over(running).cast(WIDE_MONEY)
    )


def loss_ratio_3yr_rolling(staging: DataFrame) -> DataFrame:
    """Losses over earned premium over a year and the two calendar years before it, per agency."""
    yearly = (
        drop_null_keys(staging, [YEAR])
        .groupBy(AGENCY_ID, YEAR)
        .agg(*paired_money_sums(EARNED, LOSSES, "earned", "losses"))
    )
    span = Window.partitionBy(AGENCY_ID).orderBy(YEAR).rangeBetween(-2, 0)
    return yearly.select(
        AGENCY_ID,
        YEAR,
        F.count(F.lit(1)).over(span).cast("int").alias("years_present"),
        F.sum("earned").over(span).cast(WIDE_MONEY).alias("earned_3yr"),
        F.sum("losses").over(span).cast(WIDE_MONEY).alias("losses_3yr"),
    ).withColumn("loss_ratio_3yr", ratio("losses_3yr", "earned_3yr"))


def tenure_band(tenure: Column) -> Column:
    """'negative', '0-4', '5-9', '10-19' or '20+' years since appointment."""
    return (
        F.when(tenure < 0, "negative")
        .when(tenure < 5, "0-4")
        .when(tenure < 10, "5-9")
        .when(tenure < 20, "10-19")
        .otherwise("20+")
    )


def tenure_band_summary(staging: DataFrame) -> DataFrame:
    """Agencies, written premium and loss ratio per tenure band and year."""
    rows = drop_null_keys(staging, [YEAR, APPOINTED]).withColumn(
        "band", tenure_band(F.col(YEAR) - F.col(APPOINTED))
    )
    return (
        rows.groupBy("band", YEAR)
        .agg(
            F.countDistinct(AGENCY_ID).alias("n_agencies"),
            money_sum(WRITTEN).alias("written"),
            F.sum(both_present(LOSSES, EARNED)).alias("_losses"),
            F.sum(both_present(EARNED, LOSSES)).alias("_earned"),
        )
        .select("band", YEAR, "n_agencies", "written", ratio("_losses", "_earned").alias("loss_ratio"))
    )


def agency_product_mix(staging: DataFrame) -> DataFrame:
    """Commercial, personal and other written premium per agency and year, with the commercial share."""
    line = F.col(PROD_LINE)
    is_cl = line == F.lit(COMMERCIAL_LINE)
    is_pl = line == F.lit(PERSONAL_LINE)
    other = line.isNull() | ~(is_cl | is_pl)
    mix = (
        drop_null_keys(staging, [YEAR])
        .groupBy(AGENCY_ID, YEAR)
        .agg(
            money_sum(F.when(is_cl, F.col(WRITTEN))).alias("cl_written"),
            money_sum(F.when(is_pl, F.col(WRITTEN))).alias("pl_written"),
            money_sum(F.when(other, F.col(WRITTEN))).alias("other_written"),
        )
    )
    total = (F.col("cl_written") + F.col("pl_written") + F.col("other_written")).cast(MONEY)
    return mix.withColumn("total", total).withColumn(
        "cl_share", ratio("cl_written", "total", positive_only=False)
    )


def product_lifecycle(staging: DataFrame) -> DataFrame:
    """Per product code: first and last year, agencies selling it, and its peak year by premium."""
    rows = drop_null_keys(staging, [PROD_ABBR, YEAR])
    span = rows.groupBy(PROD_ABBR).agg(
        F.min(YEAR).alias("first_year"), F.max(YEAR).alias("last_year"), F.countDistinct(AGENCY_ID).alias("n_agencies")
    )
    yearly = rows.groupBy(PROD_ABBR, YEAR).agg(money_sum(WRITTEN).alias("written"))
    # Greatest premium first; among equal premiums the earliest year wins.
    peak = yearly.groupBy(PROD_ABBR).agg(
        F.max_by(F.struct(F.col(YEAR), F.col("written")), F.struct(F.col("written"), -F.col(YEAR))).alias("_peak")
    )
    return span.join(peak, PROD_ABBR).select(
        PROD_ABBR,
        "first_year",
        "last_year",
        "n_agencies",
        F.col(f"_peak.{YEAR}").alias("peak_year"),
        F.col("_peak.written").alias("peak_written"),
    )


def premium_anomalies(staging: DataFrame, min_growths: int = 10, threshold: float = 3.0) -> DataFrame:
    """Agency-product years whose premium growth lies over ``threshold`` deviations from the product's mean.

    The per-product mean and sample deviation come from a grouped aggregate
    (one row per product) joined back to the growths, so a product sold by many
    agencies never has to sit in one window task.
    """
    growths = premium_growth_yoy(staging).where(F.col("growth").isNotNull())
    stats = (
        growths.groupBy(PROD_ABBR)
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("growth").alias("_mean"), F.stddev_samp("growth").alias("_sd"))
        .where((F.col("_n") >= min_growths) & (F.col("_sd") > 0))
    )
    scored = growths.join(stats, PROD_ABBR).withColumn("z", (F.col("growth") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.abs("z") > threshold).select(AGENCY_ID, PROD_ABBR, YEAR, "growth", "z")


def agencies_without_recent_data(staging: DataFrame) -> DataFrame:
    """Agencies whose last year with figures is before the data's latest two years.

    The latest year of the data is one scalar, read by one small aggregate job.
    """
    rows = drop_null_keys(staging, [YEAR])
    latest = rows.agg(F.max(YEAR)).first()[0]
    if latest is None:
        return rows.select(
            AGENCY_ID,
            F.col(YEAR).alias("last_year"),
            F.lit(None).cast(MONEY).alias("last_written"),
            F.lit(None).cast("bigint").alias("n_products"),
        ).where(F.lit(False))
    last = rows.groupBy(AGENCY_ID).agg(F.max(YEAR).alias("last_year")).where(F.col("last_year") < latest - 1)
    yearly = rows.groupBy(AGENCY_ID, F.col(YEAR).alias("last_year")).agg(
        money_sum(WRITTEN).alias("last_written"), F.countDistinct(PROD_ABBR).alias("n_products")
    )
    return last.join(yearly, [AGENCY_ID, "last_year"])


def agency_product_year_gaps(staging: DataFrame) -> DataFrame:
    """Years missing strictly inside each agency-product's span of data years."""
    years = (
        drop_null_keys(staging, [PROD_ABBR, YEAR])
        .groupBy(AGENCY_ID, PROD_ABBR)
        .agg(F.min(YEAR).alias("_lo"), F.max(YEAR).alias("_hi"), F.collect_set(YEAR).alias("_seen"))
        .where(F.col("_hi") - F.col("_lo") > 1)
    )
    inside = years.select(
        AGENCY_ID,
        PROD_ABBR,
        "_seen",
        F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("missing_year"),
    )
    return inside.where(~F.array_contains("_seen", F.col("missing_year"))).select(
        AGENCY_ID, PROD_ABBR, F.col("missing_year").cast(T.IntegerType()).alias("missing_year")
    )


