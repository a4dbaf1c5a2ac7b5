"""Warehouse loads publish complete runs only, and a rerun gives the same tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import rows
from policy_mart.plans import warehouse
from policy_mart.schema import AGENCY_ATTRIBUTES, FIGURE_TYPES, PRODUCT_ATTRIBUTES, STAGING_COLUMNS
from policy_mart.sinks import exports
from policy_mart.sources.tables import POSITION, PlacedRows, read_placed, table_path


def _staging(spark, data_dir):
    return read_placed(spark, table_path(data_dir, "agency_figures"))


def test_failed_load_leaves_published_run(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    first = warehouse.build(spark, _staging(spark, odd), root)
    assert warehouse.published_run(spark, root) + "/staging" == first["staging"]
    broken = {"boom": spark.range(1).select(F.raise_error(F.lit("write failed")).alias("x"))}
    with pytest.raises(Exception):
        warehouse.build(spark, _staging(spark, odd), root, extra=broken)
    assert warehouse.published_run(spark, root) + "/staging" == first["staging"]
    paths = warehouse.open_warehouse(spark, root, STAGING_COLUMNS)
    assert paths == first
    assert spark.table("staging").count() == spark.read.parquet(table_path(odd, "agency_figures")).count()


def test_rerun_gives_identical_tables(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    a = warehouse.build(spark, _staging(spark, odd), root)
    b = warehouse.build(spark, _staging(spark, odd), root)
    assert warehouse.published_run(spark, root) + "/staging" == b["staging"]
    for name in warehouse.TABLES:
        left = warehouse.read_staging(spark, a[name], STAGING_COLUMNS) if name == "staging" else spark.read.parquet(a[name])
        right = warehouse.read_staging(spark, b[name], STAGING_COLUMNS) if name == "staging" else spark.read.parquet(b[name])
        assert rows(left) == rows(right)


def test_staging_keeps_every_column_and_row(spark, odd, tmp_path):
    paths = warehouse.build(spark, _staging(spark, odd), str(tmp_path / "wh"))
    stored = warehouse.read_staging(spark, paths["staging"], STAGING_COLUMNS)
    source = spark.read.parquet(table_path(odd, "agency_figures"))
    assert stored.columns == source.columns
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


def test_fact_totals_equal_staging_totals_over_complete_keys(spark, odd):
    staging = spark.read.parquet(table_path(odd, "agency_figures"))
    fact = warehouse.revenue_fact(staging)
    complete = staging.dropna(subset=["AGENCY_ID", "PROD_ABBR", "STATE_ABBR", "STAT_PROFILE_DATE_YEAR"])
    for m in ["POLY_INFORCE_QTY", "PRD_ERND_PREM_AMT", "WRTN_PREM_AMT"]:
        assert fact.agg(F.sum(m)).first()[0] == complete.agg(F.sum(F.col(m).cast("decimal(19,2)"))).first()[0]


def test_dimensions_name_the_first_row_of_each_tuple(spark, odd, tmp_path):
    """Over several files, in path order."""
    path = str(tmp_path / "figures")
    spark.read.parquet(table_path(odd, "agency_figures")).repartition(5).write.parquet(path)
    first = {}
    delivered = [row for file in sorted((tmp_path / "figures").glob("*.parquet")) for row in pq.read_table(file).to_pylist()]
    for position, row in enumerate(delivered):
        first.setdefault(tuple(row[name] for name in AGENCY_ATTRIBUTES), position)
    found = warehouse.agency_dim(read_placed(spark, path)).collect()
    assert {tuple(row)[1:]: row[0] for row in found} == first and len(found) == len(first)


def test_one_pass_serves_both_dimensions(spark, tmp_path):
    """Made-up rows, with tuples that are missing in full or in part, come twice or hold no more than a number."""
    passed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(position):
        passed.add(1)
        return position

    attributes = [(7, 7, "A", 1, 2000, "Y"), (7, 7, "A", 1, 2000, "Y"), (None,) * 6, (7, 7, None, 1, 2000, "Y"), (None,) * 6, (8, 7, "", 0, None, None)]
    products = [(None, None), ("AUTO", "PL"), ("AUTO", "PL"), (None, "PL"), (None, None), ("auto", None)]
    figures = [T.StructField(name, kind) for name, kind in FIGURE_TYPES]
    lines = [dict(zip([*AGENCY_ATTRIBUTES, *PRODUCT_ATTRIBUTES, POSITION], [*agency, *product, at])) for at, (agency, product) in enumerate(zip(attributes, products))]
    table = spark.createDataFrame(lines, T.StructType([*figures, T.StructField(POSITION, T.LongType())]))
    paths = warehouse.build(spark, PlacedRows(table.withColumn(POSITION, counted(POSITION))), str(tmp_path))
    for name, tuples in (("agency_dim", attributes), ("product_dim", products)):
        assert {tuple(row)[1:]: row[0] for row in spark.read.parquet(paths[name]).collect()} == {each: tuples.index(each) for each in tuples}
    assert passed.value == len(lines)


def test_stored_dimensions_are_those_of_all_rows(spark, odd, tmp_path):
    path = str(tmp_path / "figures")
    spark.read.parquet(table_path(odd, "agency_figures")).repartition(5).write.parquet(path)
    placed = read_placed(spark, path)
    paths = warehouse.build(spark, placed, str(tmp_path / "wh"))
    assert rows(spark.read.parquet(paths["agency_dim"])) == rows(warehouse.agency_dim(placed))
    assert rows(spark.read.parquet(paths["product_dim"])) == rows(warehouse.product_dim(placed))
    nothing = PlacedRows(placed.rows.where("AGENCY_ID < AGENCY_ID"), placed.offsets).first_rows(str(tmp_path / "none"), AGENCY_ATTRIBUTES, PRODUCT_ATTRIBUTES)
    assert warehouse.agency_dim(nothing[0]).isEmpty() and warehouse.product_dim(nothing[1]).isEmpty()


def test_no_full_row_is_shuffled_for_a_dimension(spark, sf001):
    for threshold in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        plan = warehouse.product_dim(read_placed(spark, table_path(sf001, "agency_figures")))._jdf.queryExecution().executedPlan().toString()
        # Every exchange of the scan's rows comes after a partial aggregate.
        steps = [line.strip(" +-:*()0123456789") for line in plan.splitlines()]
        assert all("HashAggregate" in steps[at + 1] or "Sort" in steps[at + 1] or "Project" in steps[at + 1] for at, step in enumerate(steps) if step.startswith("Exchange hash"))
        assert "AGENCY_ID" not in plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleanup_keeps_only_the_current_warehouse(spark, odd, tmp_path):
    root, staging = str(tmp_path / "wh"), _staging(spark, odd)
    with pytest.raises(Exception):
        warehouse.build(spark, PlacedRows(staging.table().withColumn(POSITION, F.raise_error(F.lit("stopped")))), root)
    assert {row.table_name for row in warehouse.stored_copies(spark, root).collect()} == {"staging", "revenue_fact"}
    warehouse.discard_old_runs(spark, root)
    assert warehouse.stored_copies(spark, root).count() == 0
    old, current = warehouse.build(spark, staging, root), warehouse.build(spark, staging, root)
    (tmp_path / "wh/notes.txt").write_text("kept")
    # A run that another process wrote.
    (tmp_path / "wh/runs/other/staging").mkdir(parents=True)
    assert warehouse.discard_old_runs(spark, root) == [old["staging"].removesuffix("/staging")]
    assert warehouse.discard_old_runs(spark, root) == []
    assert sorted(path.name for path in (tmp_path / "wh/runs").iterdir()) == sorted([current["staging"].split("/")[-2], "other"])
    assert (tmp_path / "wh/notes.txt").exists()
    assert {row.n_copies for row in warehouse.stored_copies(spark, root).where("table_name <> 'staging'").collect()} == {1}
