"""Intermediate tables in the folder that the driver and every executor share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policy_mart.session import new_work_dir

PART_BYTES = 24 << 20


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame, written once as Parquet and read back: later steps start from the files, not from its plan."""
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def parts_for(texts: DataFrame, column: str = "text", part_bytes: int = PART_BYTES) -> int:
    """How many parts keep each part's text near ``part_bytes``; odd, so that regular ids spread evenly."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    wanted = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // part_bytes))
    return wanted | 1


def dealt(frame: DataFrame, parts: int, per_task: int = 4) -> DataFrame:
    """The frame ready for grouping by ``part``, with so many tasks that each gets about ``per_task`` parts at most.

    Spark's usual number of shuffle partitions stays where it is enough; otherwise a task's share would grow with the data.
    """
    wanted = -(-parts // per_task)
    return frame.repartition(wanted, "part") if wanted > int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")) else frame
