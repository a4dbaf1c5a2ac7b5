"""Expected losses of the rating model: sums that agree, and factors found by scaling each key in turn."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from policy_mart import jobs
from policy_mart.plans import rating

FIGURES = "PROD_ABBR string, STATE_ABBR string, STAT_PROFILE_DATE_YEAR int, PRD_ERND_PREM_AMT decimal(19,2), PRD_INCRD_LOSSES_AMT decimal(19,2)"


def scaled_in_turn(cells, rounds):
    """Expected losses of (product, state, year, earned, losses) rows, by scaling to the sums of one key after another."""
    keys = [np.unique([cell[k] for cell in cells], return_inverse=True)[1] for k in range(3)]
    expected, losses = (np.array([float(cell[k]) for cell in cells]) for k in (3, 4))
    for _ in range(rounds):
        for key in keys:
            have, want = np.bincount(key, expected), np.bincount(key, losses)
            expected = expected * np.divide(want, have, out=np.zeros_like(want), where=have > 0)[key]
    return expected


def close(found, wanted):
    return np.abs(found - wanted) <= np.maximum(1, 0.001 * wanted)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_on_tables(spark, request, which):
    cells = jobs.loss_rating_model(spark, request.getfixturevalue(which)).collect()
    assert len({cell[:3] for cell in cells}) == len(cells) > 1000
    assert close(np.array([cell.expected for cell in cells]), scaled_in_turn(cells, 2000)).all()


def test_sums_met_only_in_the_limit_and_keys_without_losses(spark, tmp_path):
    rows = [
        # The sums leave nothing for product A in OH, though A and OH both have losses: factors above 0 only come close.
        ("A", "OH", 2010, 100, 0), ("A", "KY", 2010, 100, 50), ("B", "OH", 2010, 100, 30),
        # A product, a state and a year without losses; one product that occurs once.
        ("C", " oh", 2010, 100, 0), ("A", "PA", 2010, 10, 0), ("A", "OH", 2011, 10, 0), ("D", "TN", 2012, 5, 7),
        # Not covered: no state, no premium, negative losses, missing values.
        ("A", "OHIO", 2010, 9, 9), ("E", "OH", 2010, 0, 9), ("F", "OH", 2010, 9, -9), (None, "OH", 2010, 9, 9), ("A", "OH", 2010, None, 9),
    ]
    made_up = [(*row[:3], *[None if amount is None else Decimal(amount) * 1000 for amount in row[3:]]) for row in rows]
    found = {tuple(row[:3]): row.expected for row in rating.loss_rating_model(spark, spark.createDataFrame(made_up, FIGURES), str(tmp_path)).collect()}
    wanted = {("A", "OH", 2010): 0, ("A", "KY", 2010): 50_000, ("B", "OH", 2010): 30_000, ("C", "OH", 2010): 0, ("A", "PA", 2010): 0, ("A", "OH", 2011): 0, ("D", "TN", 2012): 7_000}
    assert found.keys() == wanted.keys()
    assert all(abs(found[cell] - wanted[cell]) < 1 for cell in wanted)


def test_no_figures(spark, tmp_path):
    assert rating.loss_rating_model(spark, spark.createDataFrame([], FIGURES), str(tmp_path)).collect() == []
