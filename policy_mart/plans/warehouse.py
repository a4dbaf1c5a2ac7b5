"""The warehouse: staging, the revenue fact and the agency and product dimensions.

A load writes all four tables of a run into a folder of their own and only then
publishes the run by adding one entry to the warehouse's manifest. Readers take
the latest published run, so they always see a complete set of tables: a
failed or stopped load leaves nothing published, and a rerun simply builds a
fresh run. Earlier runs stay readable until :func:`discard_old_runs` frees their space.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policy_mart.functions import money_sum
from policy_mart.operators.clustering import clustered
from policy_mart.operators.reshape import drop_null_keys
from policy_mart.schema import (
    AGENCY_ATTRIBUTES,
    AGENCY_ID,
    DIM_INDEX,
    FACT_KEYS,
    FACT_MEASURES,
    MONEY,
    PROD_ABBR,
    PRODUCT_ATTRIBUTES,
    STATE_ABBR,
    YEAR,
)
from policy_mart.sinks.exports import write_table
from policy_mart.sinks.shared_files import file_names, remove_folder
from policy_mart.sources.tables import PlacedRows

STAGING = "staging"
REVENUE_FACT = "revenue_fact"
AGENCY_DIM = "agency_dim"
PRODUCT_DIM = "product_dim"
QUARANTINE = "quarantine"
TABLES = [STAGING, REVENUE_FACT, AGENCY_DIM, PRODUCT_DIM]
MANIFEST = "_manifest"
#: What both dimensions are made from.
FIRST_ROWS = "_first_rows"
#: What extracts of the fact filter on.
FACT_CRITERIA = [AGENCY_ID, STATE_ABBR, PROD_ABBR]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("run_path", T.StringType()),
    ]
)


def revenue_fact(staging: DataFrame) -> DataFrame:
    """Policies, earned and written premium summed by agency, product, state and year.

    Rows with a null key are left out; sums skip nulls and are 0 when a group has
    no values; every measure is stored as ``decimal(19,2)``. The aggregate is
    partial on the map side, so even a hot agency shuffles one row per key and task.
    """
    return drop_null_keys(staging, FACT_KEYS).groupBy(*FACT_KEYS).agg(
        *[money_sum(F.col(m).cast(MONEY)).alias(m) for m in FACT_MEASURES]
    )


def agency_dim(staging: PlacedRows) -> DataFrame:
    """Distinct agency attribute tuples, each with the input position of its first row."""
    return staging.distinct_first(AGENCY_ATTRIBUTES, DIM_INDEX)


def product_dim(staging: PlacedRows) -> DataFrame:
    """Distinct product code and line pairs, each with the input position of its first row."""
    return staging.distinct_first(PRODUCT_ATTRIBUTES, DIM_INDEX)


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per stored table: ``table_name`` and ``n_rows``, counted by Spark from the files."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _publish(spark: SparkSession, root: str, run_id: str, run_path: str) -> None:
    entry = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), run_path)], MANIFEST_SCHEMA
    )
    entry.coalesce(1).write.mode("append").json(f"{root}/{MANIFEST}")


def published_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published run under ``root``, or ``None`` when nothing is published."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/{MANIFEST}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = manifest.orderBy(F.desc("published_at"), F.desc("run_id")).select("run_path").limit(1).collect()
    return latest[0][0] if latest else None


def table_paths(run_path: str, names: list[str] = TABLES) -> dict[str, str]:
    return {name: f"{run_path}/{name}" for name in names}


def read_staging(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Staging read back in its column order (partitioning moves the year to the end)."""
    return spark.read.parquet(path).select(*columns)


#: The folders of the runs that this process wrote, and of those it is still writing.
_written: set[str] = set()
_being_written: set[str] = set()


def build(spark: SparkSession, staging: PlacedRows, root: str, extra: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Write staging, fact and dimensions (and any ``extra`` tables) as a new run; publish it.

    Staging is partitioned by reporting year and sorted by agency inside each file, so
    year filters prune folders and agency filters skip row groups. The fact is clustered
    by agency, state and product at once, as extracts filter on any of them. Any failure
    propagates before publication, leaving the previous run current.
    """
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    run_path = f"{root.rstrip('/')}/runs/{run_id}"
    paths = table_paths(run_path, TABLES + list(extra or {}))
    rows = staging.table()
    _being_written.add(run_path)
    _written.add(run_path)
    try:
        by_year = rows.hint("rebalance", YEAR).sortWithinPartitions(YEAR, AGENCY_ID)
        write_table(by_year, paths[STAGING], partition_by=[YEAR])
        stored = read_staging(spark, paths[STAGING], rows.columns)
        write_table(clustered(revenue_fact(stored), FACT_CRITERIA, like=stored), paths[REVENUE_FACT])
        agencies, products = staging.first_rows(f"{run_path}/{FIRST_ROWS}", AGENCY_ATTRIBUTES, PRODUCT_ATTRIBUTES)
        write_table(agency_dim(agencies), paths[AGENCY_DIM])
        write_table(product_dim(products), paths[PRODUCT_DIM])
        for name, df in (extra or {}).items():
            write_table(df, paths[name])
        _publish(spark, root.rstrip("/"), run_id, run_path)
    finally:
        _being_written.discard(run_path)
    return paths


def discard_old_runs(spark: SparkSession, root: str) -> list[str]:
    """Remove the runs under ``root`` that this process wrote, finished or not, except the current one; their folders.

    Runs still being written stay, and so does everything that this process did not write itself.
    """
    current = published_run(spark, root)
    old = sorted(run for run in _written - _being_written if run.startswith(f"{root.rstrip('/')}/runs/") and run != current)
    for run in old:
        remove_folder(spark, run)
        _written.discard(run)
    return old


def stored_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per table: how many copies lie under ``root``, whole or partial, and the rows of the current one."""
    runs = f"{root.rstrip('/')}/runs"
    copies = Counter(table for run in file_names(spark, runs) for table in file_names(spark, f"{runs}/{run}") if table in TABLES)
    found = spark.createDataFrame(list(copies.items()), "table_name string, n_copies bigint")
    current = published_run(spark, root)
    if current is None:
        return found.withColumn("n_rows", F.lit(None).cast("bigint"))
    return found.join(table_counts(spark, table_paths(current)), "table_name", "left")


def register_views(spark: SparkSession, paths: dict[str, str], staging_columns: list[str]) -> None:
    """Expose a run's tables as temporary views under their table names."""
    for name, path in paths.items():
        df = read_staging(spark, path, staging_columns) if name == STAGING else spark.read.parquet(path)
        df.createOrReplaceTempView(name)


def open_warehouse(spark: SparkSession, root: str, staging_columns: list[str]) -> dict[str, str]:
    """Register the views of the latest published run under ``root`` and return its table paths."""
    run = published_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    paths = table_paths(run)
    register_views(spark, paths, staging_columns)
    return paths
