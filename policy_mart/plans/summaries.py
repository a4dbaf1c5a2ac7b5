"""Small stored summaries that answer questions about any span of years.

Sums of several years add up, but distinct counts and medians don't. Each delivery therefore adds, for
every state and year it sends, two sketches of fixed size: one of its agencies, one of its written
premiums. Sketches can be merged in any combination, so a span of years is answered from a few
kilobytes, and a new delivery never reads earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policy_mart.operators.reshape import drop_null_keys
from policy_mart.plans.deliveries import deliveries_in_order
from policy_mart.schema import AGENCY_ID, DELIVERY_ID, STATE_ABBR, WRITTEN, YEAR
from policy_mart.sinks.changes import VERSION, ChangeTable

#: A standard error of 1.6 % for distinct counts, in 4 KB at most.
DISTINCT_BITS = 12
#: A rank error under 0.5 % for medians.
QUANTILE_SIZE = 800

SUMMARIES = T.StructType([
    T.StructField(STATE_ABBR, T.StringType()),
    T.StructField(YEAR, T.IntegerType()),
    T.StructField("agencies", T.BinaryType()),
    T.StructField("premiums", T.BinaryType()),
    T.StructField(DELIVERY_ID, T.LongType()),
])


def activity_summaries(spark: SparkSession, root: str) -> ChangeTable:
    """The summaries kept in ``root``, to which each delivery adds its own."""
    return ChangeTable(spark, root, SUMMARIES)


def summarize_deliveries(table: ChangeTable, staging: DataFrame) -> None:
    """Adds the summaries of each delivery in ``staging`` that the table lacks; rows without a state or year don't count."""
    placed = drop_null_keys(staging, [STATE_ABBR, YEAR])
    summaries = placed.groupBy(STATE_ABBR, YEAR, DELIVERY_ID).agg(
        F.hll_sketch_agg(AGENCY_ID, DISTINCT_BITS).alias("agencies"),
        F.kll_sketch_agg_double(F.col(WRITTEN).cast("double"), QUANTILE_SIZE).alias("premiums"),
    )
    table.append_each(summaries, DELIVERY_ID, deliveries_in_order(placed))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.hll_union_agg("agencies").alias("agencies"), F.kll_merge_agg_double("premiums", QUANTILE_SIZE).alias("premiums"))


def compact(table: ChangeTable) -> None:
    """Merges the summaries of all deliveries into one for each state and year."""
    table.merge(lambda rows: _merged(rows.drop(VERSION), STATE_ABBR, YEAR).withColumns({DELIVERY_ID: F.lit(None).cast("bigint"), VERSION: F.lit(0).cast("bigint")}))


def activity_any_span(table: ChangeTable) -> DataFrame:
    """For each state and any two of its years: about how many agencies were active from one to the other, and their median premium."""
    yearly = _merged(table.rows(), STATE_ABBR, YEAR)
    years = F.collect_set(YEAR).over(Window.partitionBy(STATE_ABBR))
    within = yearly.withColumn("_years", years).withColumn("from_year", F.explode(F.filter("_years", lambda year: year <= F.col(YEAR))))
    within = within.withColumn("to_year", F.explode(F.filter("_years", lambda year: year >= F.col(YEAR))))
    spans = _merged(within, STATE_ABBR, "from_year", "to_year")
    some = F.kll_sketch_get_n_double("premiums") > 0
    return spans.select(
        STATE_ABBR, "from_year", "to_year",
        F.hll_sketch_estimate("agencies").alias("n_agencies"),
        F.when(some, F.kll_sketch_get_quantile_double("premiums", F.lit(0.5))).alias("median_written"),
    )
