"""Every corpus operator applied to whole tables, as functions of a session and a folder.

The folder holds ``documents.parquet`` (``doc_id``, ``text``, ``source``, ``lang``), ``labels.parquet``,
``benchmark.parquet``, ``embeddings.parquet`` and ``preference_pairs.parquet``. Tokenizers are read from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policy_mart.llm import decontaminate, filter_audit, language, mixture, preferences, quality, repeats, simhash, token_counts, token_files, topk, toxicity
from policy_mart.llm.labelled import remainder
from policy_mart.session import new_work_dir

#: The longest text, in tokens, that fits a model's context.
CONTEXT = 1024
#: Scores from here on count as label 1.
CUTOFF = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    counts = token_counts.token_counts(table(spark, folder, "documents"), tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of the rest."""
    left = repeats.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return topk.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learned from four fifths of the labels; the rest can measure it."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 5) == 0
    model = quality.train_quality(docs, table(spark, folder, "labels").where(~held_out))
    return _scored(docs, quality.quality(spark.sparkContext.broadcast(model), "text"), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score per document, learned from three quarters of the labels; the rest can measure it."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 4) == 2
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return _scored(docs, toxicity.toxicity(spark.sparkContext.broadcast(model), "text"), held_out)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    mixed = mixture.mixture(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, how much of them, and of which items."""
    found = decontaminate.benchmark_overlap(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), items, "contaminated")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids and returns each one's place and checksum as read from the files."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer(), path)
    return token_files.read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one; the rest can measure it."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 3) == 1
    filters = spark.sparkContext.broadcast(language.train_languages(docs.where(~held_out)))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language.language(filters, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, for every order they can run in."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def preference_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt, chosen and rejected completion of every preference pair."""
    return preferences.format_preferences(table(spark, folder, "preference_pairs"))
