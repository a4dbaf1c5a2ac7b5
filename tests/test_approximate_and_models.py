"""Approximate answers stay inside their error bounds; forecasts beat the mean, and segments hold similar agencies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from policy_mart.plans import analytics, approximate, models
from policy_mart.plans import requests as request_jobs
from policy_mart.sources.tables import read_figures, read_requests


def test_distinct_agencies_within_bound(spark, sf001):
    staging = read_figures(spark, sf001)
    approx = {(r[0], r[1]): r[2] for r in approximate.approx_distinct_agencies_state_year(staging).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in staging.dropna(subset=["STATE_ABBR", "STAT_PROFILE_DATE_YEAR"])
        .groupBy("STATE_ABBR", "STAT_PROFILE_DATE_YEAR")
        .agg(F.countDistinct("AGENCY_ID"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 20 else 0.1 * n)


def test_quantiles_within_rank_bound(spark, sf001):
    staging = read_figures(spark, sf001)
    got = {r.PROD_LINE: r for r in approximate.approx_loss_ratio_quantiles(staging).collect()}
    ratios = (
        models.yearly_loss_ratios(staging).groupBy("PROD_LINE").agg(F.sort_array(F.collect_list("loss_ratio")).alias("v"))
    )
    for r in ratios.collect():
        values, n = r.v, len(r.v)
        assert got[r.PROD_LINE].n == n
        for q, est in ((0.5, got[r.PROD_LINE].p50), (0.9, got[r.PROD_LINE].p90), (0.99, got[r.PROD_LINE].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_requested_agencies_exact(spark, sf001):
    req = read_requests(spark, sf001)
    got = [(r.position, r.agency_id, r.n_requests) for r in request_jobs.top_requested_agencies(req).collect()]
    counts = sorted(
        ((r[1], r[0]) for r in req.dropna(subset=["agency_id"]).groupBy("agency_id").count().collect()),
        key=lambda t: (-t[0], t[1]),
    )[:10]
    assert got == [(i + 1, a, n) for i, (n, a) in enumerate(counts)]


def test_forecast_lies_between_agency_and_line(spark, sf001):
    staging = read_figures(spark, sf001)
    series = {}
    for r in models.yearly_loss_ratios(staging).collect():
        series.setdefault((r.AGENCY_ID, r.PROD_LINE), []).append(r.loss_ratio)
    found = models.loss_ratio_forecast(staging).collect()
    assert {(r.AGENCY_ID, r.PROD_LINE) for r in found} == series.keys()
    for r in found:
        own = series[r.AGENCY_ID, r.PROD_LINE]
        assert abs(r.agency_median - np.median(own)) < 1e-9
        expected = (len(own) * np.median(own) + 3 * r.line_median) / (len(own) + 3)
        assert abs(r.predicted_loss_ratio - expected) < 1e-9


@pytest.mark.parametrize("year", [2014, 2015, 2016, 2017])
def test_forecast_beats_the_mean_of_past_years(spark, sf001, year):
    score = models.forecast_error(read_figures(spark, sf001), holdout_year=year).first()
    assert score.n_pairs > 100 and score.forecast_mae < 0.95 * score.mean_mae


def test_segments_are_tighter_than_random_groups(spark, sf001):
    found = models.agency_segments(read_figures(spark, sf001)).toPandas()
    features = found[models.FEATURES].rank(pct=True)
    spread = lambda groups: sum(((group - group.mean()) ** 2).to_numpy().sum() for _, group in features.groupby(groups))
    shuffled = np.random.default_rng(0).permutation(found["segment"])
    assert found["segment"].value_counts().min() > 1
    assert spread(found["segment"].to_numpy()) < 0.8 * spread(shuffled)


def test_segments_cover_every_agency_once(spark, odd):
    staging = read_figures(spark, odd)
    seg = models.agency_segments(staging)
    assert seg.count() == staging.select("AGENCY_ID").distinct().count()
    assert seg.select("AGENCY_ID").distinct().count() == seg.count()
    assert set(r[0] for r in seg.select("segment").distinct().collect()) <= {0, 1, 2, 3}


def test_anomalies_are_outliers_of_their_product(spark, sf001):
    staging = read_figures(spark, sf001)
    growth = analytics.premium_growth_yoy(staging).where("growth IS NOT NULL").toPandas()
    stats = growth.groupby("PROD_ABBR")["growth"].agg(["count", "mean", "std"])
    flagged = analytics.premium_anomalies(staging).toPandas()
    expected = 0
    for prod, g in growth.groupby("PROD_ABBR"):
        n, mean, sd = stats.loc[prod]
        if n >= 10 and sd > 0:
            expected += int(((g["growth"] - mean).abs() / sd > 3).sum())
    assert len(flagged) == expected
