"""Streams that are stopped and restarted midway end with what one batch job returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows
from policy_mart.plans import deliveries, warehouse
from policy_mart.sources.tables import read_figures, read_requests, read_table
from policy_mart.streaming import batches, figures, large_losses, requests


@pytest.fixture
def run(spark, tmp_path):
    def in_parts(table, time, start, parts=3):
        moments = sorted(r[0] for r in table.select(time).distinct().collect())
        cuts = [moments[len(moments) * part // parts] for part in range(parts)] + [None]
        for low, high in zip(cuts, cuts[1:]):
            part = table.where(F.col(time) >= low)
            part = part if high is None else part.where(F.col(time) < high)
            part.write.mode("append").parquet(str(tmp_path / "arrived"))
            start(spark.readStream.schema(table.schema).parquet(str(tmp_path / "arrived")), str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
        return str(tmp_path / "out")

    return in_parts


def test_fact(spark, odd, run):
    table = read_figures(spark, odd)
    out = run(table, "delivered_at", figures.start_fact)
    assert rows(figures.current_fact(spark, out)) == rows(warehouse.revenue_fact(table))


def test_distinct_staging(spark, odd, run):
    table = read_figures(spark, odd)
    out = run(table, "delivered_at", figures.start_dedup)
    assert rows(figures.distinct_staging(spark, out, table.schema)) == rows(table.distinct())
    assert figures.late_rows(spark, out, table.schema).isEmpty()


def test_late_and_repeated_figures(spark, tmp_path):
    """Made-up rows: repeats within a batch and across batches, one within the hour and two after it."""
    schema = "AGENCY_ID bigint, VENDOR string, delivered_at timestamp"
    batches = [
        [(1, None, "10:00"), (1, None, "10:00"), (2, "a", "10:00")],
        [(1, None, "10:00"), (3, "b", "12:00"), (4, "c", "09:30")],
        [(2, "a", "10:00"), (5, "d", "10:59"), (6, "e", "11:00"), (3, "b", "12:00"), (3, "B", "12:00")],
    ]
    at = F.to_timestamp(F.concat(F.lit("2020-01-01 "), "delivered_at"))
    for batch in batches:
        arrived = spark.createDataFrame(batch, "AGENCY_ID bigint, VENDOR string, delivered_at string").withColumn("delivered_at", at)
        arrived.write.mode("append").parquet(str(tmp_path / "arrived"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "arrived"))
        figures.start_dedup(stream, str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
    schema = stream.schema
    assert sorted(row[0] for row in figures.distinct_staging(spark, str(tmp_path / "out"), schema).collect()) == [1, 2, 3, 3, 4, 6]
    assert sorted(row[0] for row in figures.late_rows(spark, str(tmp_path / "out"), schema).collect()) == [2, 5]


def test_landed_rows_are_read_only_for_batches_that_can_repeat_them(spark, tmp_path, monkeypatch):
    """Made-up rows: two batches later than all before, one that repeats the last, and rows without a delivery time."""
    compared = []
    landed_since = figures.landed_since
    monkeypatch.setattr(figures, "landed_since", lambda spark, root, schema, batches, micros: compared.append(batches) or landed_since(spark, root, schema, batches, micros))
    batches = [
        [(1, "10:00"), (1, "10:00")],
        [(1, "10:20"), (2, "10:20"), (9, None)],
        [(3, "10:40")],
        [(3, "10:40"), (3, "10:50")],
        [(9, None), (8, None)],
    ]
    at = F.to_timestamp(F.concat(F.lit("2020-01-01 "), "delivered_at"))
    calls = []
    for batch in batches:
        arrived = spark.createDataFrame(batch, "AGENCY_ID bigint, delivered_at string").withColumn("delivered_at", at)
        arrived.coalesce(1).write.mode("append").parquet(str(tmp_path / "arrived"))
        stream = spark.readStream.schema(arrived.schema).parquet(str(tmp_path / "arrived"))
        figures.start_dedup(stream, str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
        calls.append([sorted(found) for found in compared])
        compared.clear()
    assert calls == [[], [[0]], [], [[2]], [[0, 1, 2, 3]]]
    found = figures.distinct_staging(spark, str(tmp_path / "out"), arrived.schema).collect()
    assert sorted((row.AGENCY_ID, f"{row.delivered_at:%H:%M}") for row in found if row.delivered_at) == [(1, "10:00"), (1, "10:20"), (2, "10:20"), (3, "10:40"), (3, "10:50")]
    assert sorted(row.AGENCY_ID for row in found if not row.delivered_at) == [8, 9]


def test_upserted_staging(spark, odd, run):
    table = read_figures(spark, odd)
    out = run(table, "delivered_at", figures.start_upsert)
    assert rows(deliveries.current_staging(deliveries.staging_changes(spark, out))) == rows(deliveries.latest_delivery_rows(table))


def test_closed_windows(spark, odd, run):
    log = read_requests(spark, odd).where(F.col("logged_at").isNotNull() & F.col("requested_at").isNotNull())
    # A made-up last entry, so late that all windows before it close.
    later = F.max("logged_at") + F.expr("INTERVAL 2 DAYS")
    last = log.agg(later.alias("logged_at"), later.alias("requested_at"), F.lit("end").alias("endpoint"))
    found = spark.read.parquet(run(log.unionByName(last, allowMissingColumns=True), "logged_at", requests.start)).collect()
    prompt = F.col("logged_at") <= F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
    counts = log.groupBy(F.window("requested_at", "10 minutes")["start"].alias("start"), "endpoint").agg(F.count_if(prompt).alias("least"), F.count("*").alias("most"))
    bounds = {(r.start, r.endpoint): (r.least, r.most) for r in counts.collect()}
    given = {(r.window_start, r.endpoint): r.n_requests for r in found}
    assert len(given) == len(found)
    assert given.keys() <= bounds.keys()
    assert all(least <= given.get(window, 0) <= most for window, (least, most) in bounds.items())


def first_crossings(bookings, threshold):
    """For each claim its first booking, by date and id, at which its losses reach the threshold, and those losses."""
    losses, found = {}, {}
    for row in sorted(bookings, key=lambda row: (row.booked_date, row.movement_id)):
        losses[row.claim_id] = losses.get(row.claim_id, 0) + (row.PAID_AMT or 0) + (row.RESERVE_CHG_AMT or 0)
        if losses[row.claim_id] >= threshold:
            found.setdefault(row.claim_id, (row.movement_id, row.booked_date, losses[row.claim_id]))
    return found


@pytest.mark.parametrize("threshold", [100_000, 5_000])
def test_large_losses(spark, odd, run, threshold):
    claims, bookings = read_table(spark, odd, "claims").where("claim_id % 7 > 0"), read_table(spark, odd, "claim_movements")
    out = run(bookings, "booked_date", lambda *stream: large_losses.start(stream[0], claims, *stream[1:], threshold=threshold))
    found = large_losses.alerts(spark, out).collect()
    wanted = first_crossings(bookings.collect(), threshold)
    owners = {row.claim_id: (row.AGENCY_ID, row.PROD_ABBR, row.STATE_ABBR) for row in claims.collect()}
    assert {row.claim_id: tuple(row)[1:4] for row in found} == wanted
    assert len(found) == len(wanted) > 0
    assert all(tuple(row)[4:] == owners.get(row.claim_id, (None, None, None)) for row in found)


def test_large_losses_call_python_for_groups_of_claims(spark, run):
    """More claims than groups, some without an id; the bookings are made up for the test."""
    claim = F.when(F.col("id") % 20_000 > 0, F.col("id") % 20_000)
    amount = (F.col("id") % 977).cast("decimal(19,2)").alias("PAID_AMT")
    day = F.date_add(F.lit("2020-01-01"), (F.col("id") / 8_000).cast("int")).alias("booked_date")
    bookings = spark.range(60_000).select(F.col("id").alias("movement_id"), claim.alias("claim_id"), day, amount, F.lit(None).cast("decimal(19,2)").alias("RESERVE_CHG_AMT"))
    claims = spark.range(1).select(F.col("id").alias("claim_id"), F.lit(1).cast("bigint").alias("AGENCY_ID"), F.lit("A").alias("PROD_ABBR"), F.lit("OH").alias("STATE_ABBR"))
    groups = []

    def start(*stream):
        query = large_losses.start(stream[0], claims, *stream[1:], threshold=900)
        query.awaitTermination()
        groups.append(query.lastProgress.stateOperators[0].numRowsTotal)
        return query

    found = large_losses.alerts(spark, run(bookings.localCheckpoint(), "booked_date", start)).collect()
    assert {row.claim_id: tuple(row)[1:4] for row in found} == first_crossings(bookings.collect(), 900)
    assert len(found) == len({row.claim_id for row in found})
    assert max(groups) <= large_losses.GROUPS + 1


def test_new_rows_are_compared_only_with_those_delivered_lately(spark, tmp_path):
    landed = spark.sql("SELECT id, timestamp_micros(id) AS delivered_at FROM VALUES (1), (5), (9) AS t(id) UNION ALL SELECT 0, NULL")
    for batch in (3, 4):
        batches.write_batch(landed, f"{tmp_path}/staging", batch)
    found = figures.landed_since(spark, str(tmp_path), landed.schema, [4], 5)
    assert sorted(row.id for row in found.collect()) == [0, 5, 9]
