"""Requests per endpoint in ten-minute windows of request time, from a stream of the request log.

The log arrives in ``logged_at`` order; an entry may reach it up to an hour
after it was made. A one-hour watermark on ``requested_at`` keeps every entry
logged within the hour. A window is written once, when the watermark has passed
it and its count can no longer change; its state is dropped then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

WINDOW = "10 minutes"
LATENESS = "1 hour"


def start(requests: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the counts of closed windows to the Parquet table at ``root``."""
    counts = (
        requests.withWatermark("requested_at", LATENESS)
        .groupBy(F.window("requested_at", WINDOW), "endpoint")
        .agg(F.count(F.lit(1)).alias("n_requests"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "endpoint",
            "n_requests",
        )
    )

    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", root)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
