"""Streams of agency figures: the live revenue fact, deduplicated staging and upserted staging.

* The revenue fact is a stateful streaming aggregate by the fact keys in update
  mode: each micro-batch emits the keys it changed with their new totals, which
  replace the old ones in the fact table. Late rows for old years simply
  update their key; there is no watermark because no key ever closes.
* Deduplicated staging drops rows equal in every column to one already
  landed. Copies share their delivery time, so a batch is compared only with
  the landed rows that were delivered within the last hour, and not before its
  own oldest row. Rows that come later than that hour go to a table of their
  own, where nothing is lost.
* Upserted staging applies each batch of deliveries by natural key.

Both kept tables are tables of changes: a batch adds its own rows and a replayed
batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from policy_mart.operators.reshape import drop_null_keys
from policy_mart.plans.deliveries import staging_changes
from policy_mart.schema import DELIVERED_AT, FACT_KEYS, FACT_MEASURES, FIGURE_TYPES, MONEY
from policy_mart.sinks.changes import VERSION, ChangeTable
from policy_mart.streaming.batches import BATCH, batch_path, read_batches, write_batch

DEDUP_DELAY = "1 hour"
NEWEST = T.StructType([T.StructField("newest", T.TimestampType())])
FACT_SCHEMA = T.StructType(
    [*(T.StructField(k, dict(FIGURE_TYPES)[k]) for k in FACT_KEYS), *(T.StructField(m, MONEY) for m in FACT_MEASURES)]
)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


# Revenue fact -----------------------------------------------------------------------------


def start_fact(figures: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the revenue fact from the streaming DataFrame ``figures`` under ``root``."""
    totals = drop_null_keys(figures, FACT_KEYS).groupBy(*FACT_KEYS).agg(
        *[F.sum(F.col(m).cast(MONEY)).alias(m) for m in FACT_MEASURES]
    )

    table = ChangeTable(figures.sparkSession, root, FACT_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        stored = [F.coalesce(F.col(m), F.lit(0)).cast(MONEY).alias(m) for m in FACT_MEASURES]
        table.append(f"batch {batch_id}", batch.select(*FACT_KEYS, *stored))

    writer = totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as of the last completed batch: the newest totals of each key."""
    rows = ChangeTable(spark, root, FACT_SCHEMA).rows()
    totals = rows.groupBy(*FACT_KEYS).agg(F.max_by(F.struct(*FACT_MEASURES), VERSION).alias("newest"))
    return totals.select(*FACT_KEYS, "newest.*")


# Deduplicated staging ---------------------------------------------------------------------


def _before(micros: int) -> Column:
    """Whether a row was delivered before a moment; one without a delivery time never was."""
    return F.coalesce(F.unix_micros(DELIVERED_AT) < micros, F.lit(False))


def landed_since(spark: SparkSession, root: str, schema: T.StructType, batches: list[int], micros: int) -> DataFrame:
    """The rows landed by some batches that a row can equal which was not delivered before the given moment."""
    return spark.read.schema(schema).parquet(*[batch_path(f"{root}/staging", number) for number in batches]).where(~_before(micros))


def start_dedup(figures: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land each distinct figures row once under ``root``; see :func:`distinct_staging` and :func:`late_rows`.

    A row is late if it was delivered more than an hour before the newest row of all earlier batches.
    """
    schema = figures.schema

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = f"{root}/arrived"
        times = F.unix_micros(F.min(DELIVERED_AT)), F.unix_micros(F.max(DELIVERED_AT)), F.count_if(F.col(DELIVERED_AT).isNull())
        oldest, newest, untimed = batch.agg(*times).first()
        # Each batch's newest delivery time; a repeated batch looks at the batches before it only.
        earlier = read_batches(spark, arrived, NEWEST).where(F.col(BATCH) < batch_id) if batch_id else spark.createDataFrame([], f"newest timestamp, {BATCH} bigint")
        bound = earlier.agg(F.unix_micros(F.max("newest") - F.expr(f"INTERVAL {DEDUP_DELAY}"))).first()[0]
        late = F.lit(False) if bound is None or oldest is None or oldest >= bound else _before(bound)
        # Copies share their delivery time, so a batch can't repeat what was delivered before its oldest row.
        since = bound if bound is None or oldest is None or untimed else max(bound, oldest)
        recent = [] if since is None else [row[BATCH] for row in earlier.where(F.unix_micros("newest") >= since).select(BATCH).collect()]
        prompt = batch.where(~late).dropDuplicates()
        if recent:
            # Structs are equal if all their fields are, missing ones included.
            known = landed_since(spark, root, schema, recent, since).select(F.struct(*schema.names).alias("_known"))
            prompt = prompt.join(known, F.struct(*schema.names) == F.col("_known"), "left_anti")
        write_batch(prompt, f"{root}/staging", batch_id)
        write_batch(batch.where(late), f"{root}/late", batch_id)
        write_batch(spark.range(1).coalesce(1).select(F.timestamp_micros(F.lit(newest).cast("bigint")).alias("newest")), arrived, batch_id)

    writer = figures.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def distinct_staging(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The distinct rows landed so far."""
    return read_batches(spark, f"{root}/staging", schema).drop(BATCH)


def late_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that came too late to be compared with those landed, repeats included."""
    return read_batches(spark, f"{root}/late", schema).drop(BATCH)


# Upserted staging -------------------------------------------------------------------------


def start_upsert(figures: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each micro-batch of whole deliveries to staging under ``root``; read it with ``deliveries.current_staging``."""
    table = staging_changes(figures.sparkSession, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(f"batch {batch_id}", batch)

    writer = figures.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
