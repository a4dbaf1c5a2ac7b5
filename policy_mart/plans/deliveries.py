"""Deliveries: which figures are current, how they looked at a past moment, and what restatements changed.

Every row belongs to a delivery (``delivery_id``, ``delivered_at``). For each
natural key (agency, product, state, year; nulls equal, text exact) the current
figures are all rows of the latest delivery that sent the key. That is one
window over the key, which shuffles once and keeps only the key's own rows in
a group.

Staging and the revenue fact can also be kept as tables of changes
(:mod:`policy_mart.sinks.changes`): a delivery adds its own rows, and the sums of the
keys it sends, and reads nothing stored before. Which delivery counts for a key is
settled when the tables are read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policy_mart.functions import money_sum
from policy_mart.operators.reshape import drop_null_keys
from policy_mart.plans.warehouse import revenue_fact
from policy_mart.schema import DELIVERED_AT, DELIVERY_ID, FACT_COLUMNS, FACT_KEYS, FACT_MEASURES, FIGURE_TYPES, LOSSES, MONEY, WRITTEN
from policy_mart.sinks.changes import VERSION, ChangeTable
from policy_mart.sinks.exports import write_table

_DELIVERY = [T.StructField(DELIVERY_ID, T.LongType()), T.StructField(DELIVERED_AT, T.TimestampType())]
STAGING_SCHEMA = T.StructType([*(T.StructField(name, kind) for name, kind in FIGURE_TYPES), *_DELIVERY])
#: The sums of the keys that a delivery sends, and the delivery.
FACT_CHANGES = T.StructType([*(T.StructField(k, dict(FIGURE_TYPES)[k]) for k in FACT_KEYS), *(T.StructField(m, MONEY) for m in FACT_MEASURES), *_DELIVERY])


def _delivery_order(*more: str) -> Column:
    """Deliveries compare by delivery time, then id."""
    return F.struct(DELIVERED_AT, DELIVERY_ID, *more)


def deliveries_in_order(staging: DataFrame) -> list[int]:
    """The ids of the deliveries, earliest first."""
    sent = staging.groupBy(DELIVERY_ID).agg(F.max(DELIVERED_AT).alias(DELIVERED_AT)).orderBy(DELIVERED_AT, DELIVERY_ID)
    return [row[0] for row in sent.collect()]


def latest_delivery_rows(staging: DataFrame, *more: str) -> DataFrame:
    """Every row of the latest delivery of its key (by delivered_at, delivery_id, then ``more`` columns), unchanged."""
    per_key = Window.partitionBy(*FACT_KEYS)
    return (
        staging.withColumn("_latest", F.max(_delivery_order(*more)).over(per_key))
        .where(_delivery_order(*more) == F.col("_latest"))
        .drop("_latest")
    )


def staging_as_of(staging: DataFrame, as_of) -> DataFrame:
    """Staging as it stood at ``as_of``: latest delivered figures per key among deliveries up to then."""
    return latest_delivery_rows(staging.where(F.col(DELIVERED_AT) <= F.lit(as_of).cast("timestamp")))


def revenue_fact_current(staging: DataFrame) -> DataFrame:
    """The revenue fact over only the latest delivered figures of each key."""
    return revenue_fact(latest_delivery_rows(staging))


def restatement_changes(staging: DataFrame) -> DataFrame:
    """Keys sent in two or more deliveries, with first and last written premium and losses."""
    per_delivery = (
        drop_null_keys(staging, FACT_KEYS)
        .groupBy(*FACT_KEYS, DELIVERY_ID, DELIVERED_AT)
        .agg(money_sum(WRITTEN).alias("_w"), money_sum(LOSSES).alias("_l"))
    )
    order = _delivery_order()
    changes = per_delivery.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min_by(F.struct("_w", "_l"), order).alias("_first"),
        F.max_by(F.struct("_w", "_l"), order).alias("_last"),
    )
    return changes.where(F.col("n_deliveries") >= 2).select(
        *FACT_KEYS,
        "n_deliveries",
        F.col("_first._w").alias("first_written"),
        F.col("_last._w").alias("last_written"),
        F.col("_first._l").alias("first_losses"),
        F.col("_last._l").alias("last_losses"),
        (F.col("_last._w") - F.col("_first._w")).cast(MONEY).alias("written_change"),
    )


def staging_changes(spark: SparkSession, root: str) -> ChangeTable:
    """The staging table kept in ``root``, to which each delivery adds its rows."""
    return ChangeTable(spark, root, STAGING_SCHEMA)


def fact_changes(spark: SparkSession, root: str) -> ChangeTable:
    """The revenue fact kept in ``root``, to which each delivery adds the sums of the keys it sends."""
    return ChangeTable(spark, root, FACT_CHANGES)


def _counting(rows: DataFrame) -> DataFrame:
    """The rows of each key's latest delivery; of one sent twice, those sent last."""
    return latest_delivery_rows(rows, VERSION)


def current_staging(table: ChangeTable, version: int | None = None) -> DataFrame:
    """Staging after the deliveries up to ``version``: each key's rows from the latest one that sent it."""
    return _counting(table.rows(version)).drop(VERSION)


def current_fact(table: ChangeTable, version: int | None = None) -> DataFrame:
    """The revenue fact after the deliveries up to ``version``."""
    return _counting(table.rows(version)).select(*FACT_COLUMNS)


def apply_to_staging(table: ChangeTable, staging: DataFrame) -> None:
    """Adds the deliveries in ``staging`` that the table lacks, earliest first."""
    table.append_each(staging, DELIVERY_ID, deliveries_in_order(staging))


def apply_to_fact(table: ChangeTable, staging: DataFrame) -> None:
    """Adds the sums of each delivery in ``staging`` that the table lacks, earliest first."""
    sent = drop_null_keys(staging, FACT_KEYS).groupBy(*FACT_KEYS, DELIVERY_ID, DELIVERED_AT)
    sums = sent.agg(*[money_sum(F.col(m).cast(MONEY)).alias(m) for m in FACT_MEASURES])
    table.append_each(sums, DELIVERY_ID, deliveries_in_order(drop_null_keys(staging, FACT_KEYS)))


def compact(table: ChangeTable) -> None:
    """Merges what still counts of a staging or fact table, so that readers need no older change."""
    table.merge(_counting)


def load_by_several_writers(table: ChangeTable, staging: DataFrame, arrivals: str, writers: int = 4) -> DataFrame:
    """Adds each delivery as one change, by so many ``writers`` at the same time; ``delivery_id`` and ``version`` of all.

    The deliveries are first dealt to the writers in the new folder ``arrivals``, so that each reads only its
    own. A writer stores its deliveries in one job, however many there are, and waits for no other writer.
    """
    ids = deliveries_in_order(staging)
    shares = [ids[len(ids) * k // writers : len(ids) * (k + 1) // writers] for k in range(writers)]
    dealt = table.spark.createDataFrame([(delivery, k) for k, share in enumerate(shares) for delivery in share], "_delivery bigint, writer int")
    apart = staging.join(F.broadcast(dealt), F.col(DELIVERY_ID).eqNullSafe(F.col("_delivery"))).drop("_delivery")
    write_table(apart, arrivals, partition_by=["writer"])

    def load(writer: int) -> list[tuple[int, int]]:
        own = table.spark.read.schema(staging.schema).parquet(f"{arrivals}/writer={writer}")
        versions = table.append_each(own, DELIVERY_ID, shares[writer])
        return [(delivery, versions[str(delivery)]) for delivery in shares[writer]]

    with ThreadPoolExecutor(writers) as pool:
        loaded = pool.map(load, [k for k, share in enumerate(shares) if share])
        return table.spark.createDataFrame([pair for pairs in loaded for pair in pairs], f"{DELIVERY_ID} bigint, {VERSION} bigint")


def delivery_versions(table: ChangeTable, versions: DataFrame) -> DataFrame:
    """Per delivery: the version that added it, and its rows and written premium in the table."""
    stored = table.rows().groupBy(DELIVERY_ID).agg(F.count("*").alias("n_rows"), money_sum(WRITTEN).alias("written"))
    return versions.join(stored, DELIVERY_ID).select(DELIVERY_ID, VERSION, "n_rows", "written")
