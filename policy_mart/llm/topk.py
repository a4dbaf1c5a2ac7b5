"""Exact nearest vectors by inner product, from sorted lists that are only read in sequence.

Vectors are dealt into shards. A shard has one list per component, sorted by value. For a query, each
list is read from the end that adds most to the score. What was read gives every vector two bounds:
its known parts, plus the next offer of each list it has not come up in yet, or plus the last of that
list. A vector whose upper bound is less than ``k`` lower bounds can't be among the best. The reading
stops when nearly all are ruled out this way, and only the few left get their full score. The best
of every shard are merged per query.

Scores are whole numbers, exact up to 2 ** 53. Vectors that are null or hold a null or non-finite
component take no part; a missing component at the end of a shorter vector counts as zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS, BLOCK_QUERIES = 8192, 512
#: The lists are read on until at most this share of a shard's vectors can still be among the best.
RESOLVED = 0.05


def usable(vector: Column | str) -> Column:
    """Whether a vector takes part."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < infinite)), F.lit(False))


def _matrix(vectors: pa.ChunkedArray, scale: float, size: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), max([size, *lengths.tolist()])))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    return out


def _packed(key: str, scale: float, with_lists: bool) -> Callable[[pa.Table], pa.Table]:
    """All vectors of a group as one row: ids, components and, for shards, the sorted list of each component."""

    def run(table: pa.Table) -> pa.Table:
        matrix = _matrix(table.column("vector"), scale)
        columns = {key: table.column(key)[:1], "ids": [table.column("vec_id").to_numpy()], "width": pa.array([matrix.shape[1]], pa.int32()), "parts": [matrix.ravel()]}
        if with_lists:
            columns["lists"] = pa.array([np.argsort(-matrix, axis=0, kind="stable").T.astype(np.int32).ravel()], pa.list_(pa.int32()))
        else:
            columns["asked"] = [table.column("asked").to_numpy()]
        return pa.table(columns)

    return run


def still_qualifying(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which vectors (rows) may be among the ``k`` best of each query (columns), judged from the lists alone; ``own`` ones never are.

    Each step reads half of what is left of every list, for all queries that need it.
    """
    count = len(vectors)
    ordered = np.take_along_axis(vectors, lists, axis=0)
    places = np.empty_like(lists)
    np.put_along_axis(places, lists, np.arange(count)[:, None], axis=0)
    left, waiting, unread = ~own, np.arange(len(queries)), count
    while len(waiting) and count > k:
        unread //= 2
        depth = count - unread
        # Positive weights read a list from its greatest value, negative ones from its least.
        weights = np.maximum(queries[waiting], 0), np.minimum(queries[waiting], 0)
        read = places < depth, places >= count - depth
        offers, last = (ordered[depth - 1], ordered[count - depth]), (ordered[-1], ordered[0])
        known = sum((vectors * seen) @ weight.T for seen, weight in zip(read, weights))
        unseen = [(~seen).astype(np.float64) for seen in read]
        upper = known + sum(missing @ (weight * offer).T for missing, weight, offer in zip(unseen, weights, offers))
        lower = known + sum(missing @ (weight * worst).T for missing, weight, worst in zip(unseen, weights, last))
        lower[own[:, waiting]] = -np.inf
        left[:, waiting] &= upper >= np.partition(lower, count - k, axis=0)[count - k]
        waiting = waiting[left[:, waiting].mean(axis=0) > RESOLVED] if unread else waiting[:0]
    return left


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, parts, lists, query_ids, asked, queries = (batch.column(name)[row].values.to_numpy() for name in ("ids", "parts", "lists", "query_ids", "asked", "queries"))
                width, query_width = batch.column("width")[row].as_py(), batch.column("query_width")[row].as_py()
                vectors, queries = parts.reshape(len(ids), width), queries.reshape(len(query_ids), query_width)
                shared = min(width, query_width)
                vectors, queries = np.ascontiguousarray(vectors[:, :shared]), queries[:, :shared]
                left = still_qualifying(vectors, lists.reshape(width, len(ids))[:shared].astype(np.intp).T, queries, ids[:, None] == query_ids, k)
                found = []
                for at, query in enumerate(queries):
                    few = np.flatnonzero(left[:, at])
                    scores = vectors[few] @ query
                    best = np.lexsort((ids[few], -scores))[:k]
                    found.append((np.full(len(best), asked[at]), np.full(len(best), query_ids[at]), ids[few][best], scores[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["asked", "query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` best vectors but itself.

    Both tables have ``vec_id`` (an integer, not null) and ``embedding``. Components are multiplied
    by ``scale`` and rounded down. Ties go to the smaller id. Rows of ``vectors`` that share an id each count, unless
    it is the query's own. A query row that is repeated is answered once; different ones of one id each have their own ranks.
    """
    ready = [table.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")) for table in (vectors, queries)]
    ready[1] = ready[1].withColumn("asked", F.xxhash64("vec_id", "vector")).dropDuplicates(["asked"])
    shards, blocks = (max(1, -(-table.count() // most)) for table, most in zip(ready, (SHARD_VECTORS, BLOCK_QUERIES)))
    sharded = ready[0].withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("shard")
    sharded = sharded.applyInArrow(_packed("shard", scale, True), "shard int, ids array<bigint>, width int, parts array<double>, lists array<int>")
    blocked = ready[1].withColumn("block", F.pmod("asked", F.lit(blocks)).cast("int")).groupBy("block")
    blocked = blocked.applyInArrow(_packed("block", scale, False), "block int, ids array<bigint>, width int, parts array<double>, asked array<bigint>")
    everywhere = blocked.select(F.col("ids").alias("query_ids"), "asked", F.col("width").alias("query_width"), F.col("parts").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = sharded.join(everywhere, "shard").drop("shard").mapInArrow(_search(k), "asked bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
