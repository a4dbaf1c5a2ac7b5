"""Mixing sources to target weights: which documents to take once, twice or not at all.

Every source gets a share of the budget by its weight, but no more than ``most`` times its own size;
the excess is shared again among the others. Within a source each document has a fixed pseudo-random
draw. Full copies of the source are taken first, and the rest of its target from the documents with
the smallest draws: a histogram of words by draw finds the bucket in which the budget ends, and only
that bucket is divided further. Nothing is sorted by document, reruns agree, and a source that holds
most rows is a few thousand histogram rows like any other.

Null texts have size zero. Documents without a source are a source of their own. Rows that are equal
in id and text share their draw; if the budget ends among them, a second draw by row decides which of
them are taken, so as many are as the target has room for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policy_mart.llm.stored import stored

#: Each refinement divides a bucket into 2 ** 12; three of them tell 2 ** 36 draws apart.
LEVEL_BITS, LEVELS = 12, 3


def size_of(text: Column | str) -> Column:
    """The number of words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def draw_of(*columns: Column | str) -> Column:
    """A pseudo-random number below 2 ** 36 that depends on the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - LEVEL_BITS * LEVELS)


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` per source of a table with ``source`` and ``size``.

    Weights repeat over the sources in code-point order, null last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place))
    sources = sources.withColumn("limit", most * F.col("source_size"))
    #: Sources that reach their limit first come first; ``level`` is what a weight of 1 gets if all before reached theirs.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sources = sources.withColumn("level", level).withColumn("open", F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level")))
    shared = F.first("open", ignorenulls=True).over(every) * F.col("weight")
    return sources.select("source", "source_size", F.coalesce(F.least("limit", shared), "limit").alias("target"))


def _drawn(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs`` with ``source``, ``size``, ``draw`` and ``row_draw``, which differs between equal rows.

    Row numbers hold for one reading only, so the rows are stored with their draws.
    """
    row_draw = draw_of(F.monotonically_increasing_id())
    return stored(docs.select(*columns, "source", size_of("text").alias("size"), draw_of("doc_id", "text").alias("draw"), row_draw.alias("row_draw")), "drawn-rows")


def thresholds(drawn: DataFrame, goals: DataFrame) -> DataFrame:
    """``goals`` with ``copies`` of every document of the source, and ``below`` and ``row_below``.

    Smaller draws than ``below`` are taken once more; of the rows that draw ``below`` itself, those
    with a smaller ``row_draw`` than ``row_below``. ``drawn`` has ``source``, ``size`` and both draws per row.
    """
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    need, zero = F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0).cast("bigint")
    plan = stored(goals.withColumn("copies", full).withColumn("need", need).withColumn("below", zero).withColumn("row_below", zero), "mixture-plan")
    for draw, inside, level in [("draw", "below", level) for level in range(LEVELS)] + [("row_draw", "row_below", level) for level in range(LEVELS)]:
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        goal = plan.select(F.col("source").alias("goal_source"), "below", "row_below", "need")
        here = drawn.join(goal, F.col("source").eqNullSafe(F.col("goal_source")))
        if draw == "row_draw":
            here = here.where("draw = below")
        if level:
            here = here.where(F.shiftright(draw, shift + LEVEL_BITS) == F.shiftright(inside, shift + LEVEL_BITS))
        histogram = here.groupBy("source", F.shiftright(draw, shift).alias("bucket")).agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ends = histogram.withColumn("upto", upto).where((F.col("upto") - F.col("words") <= F.col("need")) & (F.col("need") < F.col("upto")))
        rest = F.col("need") - (F.col("upto") - F.col("words"))
        bucket = F.col("bucket")
        if draw == "row_draw" and level == LEVELS - 1:
            bucket = bucket + F.when(2 * rest >= F.col("words"), 1).otherwise(0)
        ends = ends.select(F.col("source").alias("goal_source"), rest.alias("rest"), F.shiftleft(bucket, shift).alias("border"))
        joined = plan.join(ends, F.col("source").eqNullSafe(F.col("goal_source")), "left").drop("goal_source")
        plan = stored(joined.withColumn("need", F.coalesce("rest", F.lit(0.0))).withColumn(inside, F.coalesce("border", inside)).drop("rest", "border"), "mixture-plan")
    return plan.select(F.col("source").alias("goal_source"), "source_size", "target", "copies", "below", "row_below")


def _taken() -> Column:
    once_more = (F.col("draw") < F.col("below")) | ((F.col("draw") == F.col("below")) & (F.col("row_draw") < F.col("row_below")))
    return (F.col("copies") + F.when(once_more, 1).otherwise(0)).cast("int")


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``times`` (how often it is taken) per row of ``docs``.

    ``share`` is the budget as a multiple of all words.
    """
    drawn = _drawn(docs, "doc_id")
    plan = thresholds(drawn, targets(drawn, weights, share, most))
    joined = drawn.join(plan, F.col("source").eqNullSafe(F.col("goal_source")))
    return joined.select("doc_id", "source", "size", "source_size", "target", _taken().alias("times"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture takes it, with all their columns."""
    drawn = _drawn(docs, F.struct("*").alias("doc"))
    plan = thresholds(drawn, targets(drawn, weights, share, most))
    joined = drawn.join(plan, F.col("source").eqNullSafe(F.col("goal_source")))
    return joined.select("doc", F.explode(F.array_repeat(F.lit(True), _taken())).alias("copy")).select("doc.*")
