"""Cross-selling: which products an agency could add, judged by what similar agencies sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policy_mart.functions import money_sum
from policy_mart.operators.reshape import drop_null_keys
from policy_mart.schema import AGENCY_ID, PROD_ABBR, WRITTEN


def agency_cross_sell(staging: DataFrame) -> DataFrame:
    """A score from 0 to 1 for every product that an agency doesn't sell but others do.

    It is the mean, over the agency's products, of the share of their sellers that
    also sell the product in question. Agencies with the same range of products
    have the same scores, so ranges are counted and scored, not agencies.
    """
    sold = (
        drop_null_keys(staging, [PROD_ABBR])
        .groupBy(AGENCY_ID, PROD_ABBR)
        .agg(money_sum(WRITTEN).alias("_written"))
        .where(F.col("_written") > 0)
    )
    agencies = sold.groupBy(AGENCY_ID).agg(F.sort_array(F.collect_list(PROD_ABBR)).alias("range"))
    ranges = agencies.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    held = ranges.select("range", "n", F.explode("range").alias("held"))
    together = held.select("held", "n", F.explode("range").alias("other")).groupBy("held", "other").agg(F.sum("n").alias("both"))
    sellers = together.where(F.col("held") == F.col("other")).select("held", F.col("both").alias("sellers"))
    follow = together.where(F.col("held") != F.col("other")).join(sellers, "held").select("held", "other", (F.col("both") / F.col("sellers")).alias("follow"))
    scored = (
        held.join(follow, "held")
        .where(~F.array_contains("range", F.col("other")))
        .groupBy("range", "other")
        .agg((F.sum("follow") / F.first(F.size("range"))).alias("score"))
    )
    # One row: the codes of all products on sale.
    catalogue = ranges.select(F.explode("range").alias("code")).agg(F.collect_set("code").alias("codes"))
    open_ = ranges.join(F.broadcast(catalogue)).select("range", F.explode(F.array_except("codes", "range")).alias("other"))
    scores = open_.join(scored, ["range", "other"], "left").select("range", "other", F.coalesce("score", F.lit(0.0)).alias("score"))
    return agencies.join(scores, "range").select(AGENCY_ID, F.col("other").alias(PROD_ABBR), "score")
