"""Catastrophe periods against picking the costliest one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from policy_mart import jobs
from policy_mart.sources.tables import read_table


def pick(losses: dict[dt.date, list[Decimal]]) -> list[tuple]:
    periods = []
    for first in losses:
        inside = [first + dt.timedelta(later) for later in range(3) if (first + dt.timedelta(later)).year == first.year]
        claims = [loss for day in inside for loss in losses.get(day, [])]
        periods.append((-sum(claims), first, len(claims)))
    chosen = []
    while len(chosen) < 5 and (free := [period for period in periods if period[0] < 0 and all(abs((period[1] - other[1]).days) >= 3 for other in chosen)]):
        chosen.append(min(free))
    return [(rank, first, count, -less) for rank, (less, first, count) in enumerate(chosen, 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catastrophe_periods(spark, request, which):
    folder = request.getfixturevalue(which)
    booked = defaultdict(Decimal)
    for row in read_table(spark, folder, "claim_movements").collect():
        booked[row.claim_id] += (row.PAID_AMT or 0) + (row.RESERVE_CHG_AMT or 0)
    losses = defaultdict(lambda: defaultdict(list))
    for row in read_table(spark, folder, "claims").dropna(subset=["PROD_LINE", "accident_date"]).collect():
        losses[row.PROD_LINE, row.accident_date.year][row.accident_date].append(booked.get(row.claim_id, Decimal(0)))
    expected = sorted((*cohort, *period) for cohort, days in losses.items() for period in pick(days))
    assert sorted(map(tuple, jobs.catastrophe_periods(spark, folder).collect())) == expected
