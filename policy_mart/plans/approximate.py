"""Approximate aggregates: distinct counts by HyperLogLog++ and quantiles by Greenwald-Khanna sketches.

Both run as ordinary partial aggregates, merging fixed-size sketches in the
shuffle, so memory per group does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policy_mart.functions import both_present, ratio
from policy_mart.operators.reshape import drop_null_keys
from policy_mart.schema import AGENCY_ID, EARNED, LOSSES, PROD_LINE, STATE_ABBR, YEAR

# Relative standard deviation of the distinct-count sketch: well inside a 10% error bound.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_agencies_state_year(staging: DataFrame) -> DataFrame:
    """Estimated distinct agencies per state and year."""
    return (
        drop_null_keys(staging, [STATE_ABBR, YEAR])
        .groupBy(STATE_ABBR, YEAR)
        .agg(F.approx_count_distinct(AGENCY_ID, rsd=DISTINCT_RSD).alias("n_agencies"))
    )


def approx_loss_ratio_quantiles(staging: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of agency loss ratios per product line."""
    ratios = (
        drop_null_keys(staging, [PROD_LINE, YEAR])
        .groupBy(AGENCY_ID, PROD_LINE, YEAR)
        .agg(F.sum(both_present(EARNED, LOSSES)).alias("_e"), F.sum(both_present(LOSSES, EARNED)).alias("_l"))
        .select(PROD_LINE, ratio("_l", "_e").alias("_ratio"))
        .where(F.col("_ratio").isNotNull())
    )
    q = F.percentile_approx("_ratio", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return ratios.groupBy(PROD_LINE).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        PROD_LINE, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
