"""Bounded samples of labelled documents, for models that train in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column | str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed way to hold documents out."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(divisor))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, float]:
    """``text`` and ``label`` of at most ``per_class`` documents labelled 1 and as many labelled 0, and the share of 1 among all labels.

    The choice depends on ids only, so reruns agree. Null labels are left out; an id labelled twice
    counts with its larger label. Rows that share an id count as one document, with one of their texts.
    Without any label the share is one half.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    ordered = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ordered.where("label = 1").limit(per_class).unionByName(ordered.where("label = 0").limit(per_class))
    # At most 2 * per_class rows, so every task can hold them.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    once = found.groupBy("doc_id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("doc_id", "text", "label")
    return once, 0.5 if share is None else share
