"""Ingest delivered CSV lines as a stream into staging.

Lines arrive in ``received_at`` order and a file's header arrives before its
data lines, possibly in an earlier batch. Each micro-batch first stores the
headers it carries, then parses its data lines against all headers stored so
far, and writes the parsed lines (loaded and rejected) under its batch id.
Staging is the loaded lines, the quarantine the rejected ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from policy_mart.sources import feed
from policy_mart.streaming.batches import read_batches, write_batch


def _paths(root: str) -> tuple[str, str]:
    return f"{root}/headers", f"{root}/parsed"


def start(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting the streaming DataFrame ``lines`` (the feed-lines columns) into ``root``."""
    headers_root, parsed_root = _paths(root)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(feed.headers(batch), headers_root, batch_id)
        known = read_batches(spark, headers_root, feed.headers(batch).schema).drop("batch")
        # A header replayed by a repeated batch id appears once per batch folder; keep one.
        known = known.dropDuplicates(["file_name"])
        write_batch(feed.parse_lines(batch, header_rows=known), parsed_root, batch_id)

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def parsed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_paths(root)[1]).drop("batch")


def staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging rows ingested so far."""
    return feed.loaded_rows(parsed(spark, root))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected lines ingested so far."""
    return feed.quarantine(parsed(spark, root))


