"""Dense 0-based numbering of rows in a sort order, without a global sort into one task.

Rows are cut into blocks of at most ``block_size`` consecutive ``minor`` values
within each ``major`` value. Running sums in two levels give each block its first
number: over the ``major`` values, and over the blocks within each of them. Rows are
numbered inside their own block only. No task ever holds more than one block, nor the
counts of all of them, and the result does not depend on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def number_in_order(
    df: DataFrame,
    major: str,
    minor: str,
    name: str = "ordinal",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: the row's 0-based position when ordered by ``major``, then ``minor``.

    ``minor`` must be an integral column. Rows tied on both columns get distinct,
    arbitrary consecutive numbers.
    """
    keyed = df.withColumn("_block", F.floor(F.col(minor) / F.lit(block_size)))
    counts = keyed.groupBy(major, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(major).rowsBetween(Window.unboundedPreceding, -1)
    majors = counts.groupBy(major).agg(F.sum("_n").alias("_all")).select(major, F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_first"))
    before = Window.partitionBy(major).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.join(majors, major).select(
        major, "_block", (F.col("_first") + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_offset")
    )
    inside = Window.partitionBy(major, "_block").orderBy(minor)
    return (
        keyed.join(offsets, [major, "_block"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside) - 1).cast("bigint"))
        .drop("_block", "_offset")
    )
