"""From raw documents to token files: what a training run reads.

Each stage gets what the one before it kept. Its result is written as Parquet to the shared work
folder and read back, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policy_mart.llm import decontaminate, mixture, quality, simhash, token_files
from policy_mart.llm.jobs import CUTOFF, table, tokenizer
from policy_mart.llm.stored import stored
from policy_mart.session import new_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a classifier, trained on the labelled ones, takes for junk."""
    model = spark.sparkContext.broadcast(quality.train_quality(docs, table(spark, folder, "labels")))
    scored = docs.select(F.struct("*").alias("doc"), quality.quality(model, docs["text"]).alias("score"))
    return scored.where(F.col("score") >= CUTOFF).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats benchmark passages."""
    return decontaminate.decontaminate(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source as often as its weight asks for; a document may appear twice."""
    return mixture.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files and lists every document's place in them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, tokenizer(), path)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
