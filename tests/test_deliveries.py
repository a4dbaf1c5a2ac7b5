"""Applying deliveries one at a time, or several at once, equals keeping the latest delivery of every key."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from compare import rows
from policy_mart import jobs
from policy_mart.plans import deliveries
from policy_mart.schema import FACT_KEYS
from policy_mart.sinks import shared_files
from policy_mart.sources.tables import read_figures


@pytest.fixture
def sent(spark, odd):
    """Some deliveries, of which later ones send keys of earlier ones again."""
    return read_figures(spark, odd).where("delivery_id IN (1000014, 1000020, 1000024, 1000026)").persist()


def test_every_version_equals_one_pass_over_its_deliveries(spark, sent, tmp_path):
    staging, fact = deliveries.staging_changes(spark, str(tmp_path / "staging")), deliveries.fact_changes(spark, str(tmp_path / "fact"))
    order = deliveries.deliveries_in_order(sent)
    for count, delivery in enumerate(order, 1):
        for _ in range(2):
            deliveries.apply_to_staging(staging, sent.where(sent.delivery_id == delivery))
            deliveries.apply_to_fact(fact, sent.where(sent.delivery_id == delivery))
        if count == 2:
            deliveries.compact(staging)
            deliveries.compact(fact)
    for count in range(1, len(order) + 1):
        so_far = sent.where(sent.delivery_id.isin(order[:count]))
        assert rows(deliveries.current_staging(staging, count)) == rows(deliveries.latest_delivery_rows(so_far))
        assert rows(deliveries.current_fact(fact, count)) == rows(deliveries.revenue_fact_current(so_far))
    assert staging.log().version == fact.log().version == len(order)
    deliveries.compact(fact)
    assert list(fact.log().folders.values()) == [None]
    assert rows(deliveries.current_fact(fact)) == rows(deliveries.revenue_fact_current(sent))


def test_a_delivery_writes_only_its_own_keys(spark, sent, tmp_path):
    fact = deliveries.fact_changes(spark, str(tmp_path))
    deliveries.apply_to_fact(fact, sent)
    changed = {(row.version, row.delivery_id): row["count"] for row in fact.rows().groupBy("version", "delivery_id").count().collect()}
    keys = {row.delivery_id: row["count"] for row in sent.dropna(subset=FACT_KEYS).select("delivery_id", *FACT_KEYS).distinct().groupBy("delivery_id").count().collect()}
    assert {delivery: count for (_, delivery), count in changed.items()} == keys and len(changed) == len(keys)


def test_rows_sent_again_replace_those_sent_before(spark, sent, tmp_path):
    table = deliveries.staging_changes(spark, str(tmp_path))
    once = sent.where("delivery_id = 1000014")
    table.append("first", once)
    table.append("second", once.withColumn("MONTHS", F.lit(7)))
    assert rows(deliveries.current_staging(table)) == rows(once.withColumn("MONTHS", F.lit(7)))


def test_writers_at_the_same_time_lose_and_repeat_nothing(spark, sent, tmp_path):
    first = deliveries.staging_changes(spark, str(tmp_path / "table"))
    # A writer that stopped after writing its rows left no entry in the log.
    sent.where("delivery_id = 1000020").write.parquet(str(tmp_path / "table/changes/stopped"))
    for attempt in range(2):
        made = deliveries.load_by_several_writers(first, sent, str(tmp_path / f"arrivals{attempt}"), writers=4)
        result = deliveries.delivery_versions(first, made).collect()
        assert sorted(row.version for row in result) == [1, 2, 3, 4]
    assert rows(first.rows().drop("version")) == rows(sent)
    by_version = {row.version: row.delivery_id for row in result}
    for version in range(5):
        seen = [by_version[number] for number in range(1, version + 1)]
        assert rows(first.rows(version).drop("version")) == rows(sent.where(sent.delivery_id.isin(seen)))


def test_many_deliveries_take_few_jobs_and_log_entries(spark, tmp_path):
    sent = spark.range(400).select((F.col("id") % 100).alias("delivery_id"), F.col("id").alias("AGENCY_ID"), F.timestamp_seconds("id").alias("delivered_at"))
    sent = spark.createDataFrame([], deliveries.STAGING_SCHEMA).unionByName(sent, allowMissingColumns=True)
    loads = {
        1: lambda table: deliveries.apply_to_staging(table, sent),
        4: lambda table: deliveries.load_by_several_writers(table, sent, str(tmp_path / "arrivals"), writers=4),
    }
    for writers, load in loads.items():
        root = str(tmp_path / f"table{writers}")
        load(deliveries.staging_changes(spark, root))
        table = deliveries.staging_changes(spark, root)
        assert len(shared_files.file_names(spark, f"{root}/log")) == len(shared_files.file_names(spark, f"{root}/changes")) == writers
        assert sorted(table.log().changes.values()) == list(range(1, 101))
        versions = {row.version: row["count"] for row in table.rows(37).groupBy("version", "delivery_id").count().collect()}
        assert versions == dict.fromkeys(range(1, 38), 4)


def test_tables_with_an_entry_for_each_change_stay_readable(spark, sent, tmp_path):
    table, once = deliveries.staging_changes(spark, str(tmp_path)), sent.where("delivery_id = 1000014")
    once.write.parquet(str(tmp_path / "changes/stored"))
    shared_files.create_once(spark, str(tmp_path / "log/000000000001.json"), '{"name": "1000014", "folder": "changes/stored"}')
    deliveries.apply_to_staging(table, sent)
    assert table.log().version == 4 and table.log().changes["1000014"] == 1
    assert rows(table.rows(1).drop("version")) == rows(once)
    assert rows(table.rows().drop("version")) == rows(sent)


def test_one_of_many_creates_a_file(spark, tmp_path):
    path = str(tmp_path / "log" / "entry")
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda writer: shared_files.create_once(spark, path, str(writer)), range(24)))
    assert won.count(True) == 1
    assert shared_files.read_file(spark, path) == str(won.index(True))
    assert shared_files.file_names(spark, str(tmp_path / "log")) == ["entry"]


def test_as_of_after_last_delivery_is_current_staging(spark, odd):
    staging = read_figures(spark, odd)
    assert rows(deliveries.staging_as_of(staging, "2100-01-01 00:00:00")) == rows(deliveries.latest_delivery_rows(staging))


def test_warehouse_folder_outlives_the_application(spark, tmp_path):
    spark.conf.set("spark.policyMart.warehouse", str(tmp_path))
    try:
        assert jobs._warehouse_root(spark) == str(tmp_path)
    finally:
        spark.conf.unset("spark.policyMart.warehouse")
    assert spark.sparkContext.getCheckpointDir().rpartition("/")[2] not in jobs._warehouse_root(spark)


def test_jobs_keep_what_was_loaded_before(spark, sent, tmp_path):
    for part in ("delivery_id < 1000024", "delivery_id >= 1000020"):
        sent.where(part).write.mode("overwrite").parquet(str(tmp_path / "agency_figures.parquet"))
        staging = jobs.staging_upsert_latest_delivery(spark, str(tmp_path), str(tmp_path / "kept"))
        fact = jobs.revenue_fact_incremental(spark, str(tmp_path), str(tmp_path / "fact"))
    assert rows(staging) == rows(deliveries.latest_delivery_rows(sent))
    assert rows(fact) == rows(deliveries.revenue_fact_current(sent))
