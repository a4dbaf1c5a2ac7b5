"""Summaries answer every span of years within their error bounds, however the rows were delivered."""

from __future__ import annotations

import pytest

from policy_mart import jobs
from policy_mart.plans import summaries
from policy_mart.sources.tables import read_figures


def within_bounds(found, staging) -> None:
    by_state = {}
    for row in staging.select("STATE_ABBR", "STAT_PROFILE_DATE_YEAR", "AGENCY_ID", "WRTN_PREM_AMT").dropna(subset=["STATE_ABBR", "STAT_PROFILE_DATE_YEAR"]).collect():
        by_state.setdefault(row[0], {}).setdefault(row[1], []).append((row[2], row[3]))
    given = {(row.STATE_ABBR, row.from_year, row.to_year): row for row in found.collect()}
    assert given.keys() == {(state, low, high) for state, years in by_state.items() for low in years for high in years if low <= high}
    for (state, low, high), row in given.items():
        rows = [pair for year, pairs in by_state[state].items() if low <= year <= high for pair in pairs]
        exact, amounts = len({agency for agency, _ in rows}), [float(amount) for _, amount in rows if amount is not None]
        assert abs(row.n_agencies - exact) <= max(2, 0.1 * exact)
        assert (row.median_written is None) == (not amounts)
        if amounts:
            most = max(0.52 * len(amounts), len(amounts) / 2 + 1)
            assert sum(amount < row.median_written for amount in amounts) <= most
            assert sum(amount > row.median_written for amount in amounts) <= most


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_span(spark, request, which):
    folder = request.getfixturevalue(which)
    within_bounds(jobs.agency_activity_any_span(spark, folder), read_figures(spark, folder))


def test_new_deliveries_add_to_merged_summaries(spark, odd, tmp_path):
    staging = read_figures(spark, odd)
    table = summaries.activity_summaries(spark, str(tmp_path))
    summaries.summarize_deliveries(table, staging.where("delivery_id < 1000020"))
    summaries.compact(table)
    assert len(table.log().folders) == 1
    summaries.summarize_deliveries(table, staging)
    within_bounds(summaries.activity_any_span(table), staging)
