"""Connected components of a graph given as an edge table, by alternating star contractions.

Each step links neighbours to the smallest node among them, first the larger neighbours of every
node, then the smaller ones. The number of steps grows with the logarithm of the longest chain, no
step gathers a component in one place, and every step starts from files in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.stored import stored


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("other")).select("high", F.least("high", "other").alias("root"))
    linked = both.where("low > high").join(smallest, "high")
    return linked.select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("root").alias("low"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node but the smallest ones.

    ``edges`` has two integer columns; direction, repeats, loops and nulls don't matter.
    """
    one, other = edges.columns[:2]
    links = edges.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).where("low < high").distinct()
    links = stored(links, "links")
    before = _signature(links)
    while before[0]:
        links = stored(_smaller_to_smallest(_larger_to_smallest(links)), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
