"""Token counts of documents, with a lasting cache of what has been counted before.

Texts are looked up by the digest of their content and of the tokenizer. Only distinct contents that
the cache lacks are encoded, once each, and appended to it. Null and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.pieces import digest, encoded, read_tokenizer
from policy_mart.llm.stored import stored
from policy_mart.session import new_work_dir

CACHE = "content binary, n_tokens bigint"


def count_tokens(definition, text: Column | str) -> Column:
    """Tokens of a text column; ``definition`` is a broadcast tokenizer definition."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((len(ids) // dtype.itemsize for ids, dtype in encoded(definition.value, texts.to_pylist())), pa.int64())

    return count(text)


def token_counts(docs: DataFrame, tokenizer: str, cache: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row of ``docs``.

    ``tokenizer`` is a tokenizer's JSON file, read where this is called. ``cache`` is a folder that
    all executors reach; without it this run has a cache of its own. Runs may share one at the same time.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer)
    folder = f"{cache or new_work_dir(spark, 'token-counts')}/tokenizer={digest(definition)}"
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(folder)

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias("content"), F.xxhash64("doc_id").alias("id_hash"))
    known = spark.read.schema(CACHE).parquet(folder)
    missing = keyed.groupBy("content").agg(F.min("id_hash").alias("id_hash")).join(known, "content", "left_anti")
    texts = keyed.join(missing, ["content", "id_hash"], "left_semi").select("content", "text")
    counted = texts.select("content", count_tokens(spark.sparkContext.broadcast(definition), "text").alias("n_tokens"))
    counted.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")).write.mode("append").parquet(folder)
    counts = spark.read.schema(CACHE).parquet(folder)
    if cache:
        # Runs at the same time may both have counted a text.
        counts = stored(counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    return keyed.select("doc_id", "n_bytes", "content").join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
