"""Chain-ladder estimates on a small triangle worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from policy_mart.plans import claims

#: Made up for the test: claim, product line, accident date, reported date.
CLAIMS = [
    (1, "CL", dt.date(2015, 3, 1), dt.date(2015, 4, 1)),
    (2, "CL", dt.date(2016, 5, 1), None),
    (3, "CL", dt.date(2017, 6, 1), dt.date(2017, 7, 1)),
    (4, "PL", dt.date(2017, 6, 1), dt.date(2018, 1, 1)),
    (5, None, dt.date(2015, 6, 1), dt.date(2015, 7, 1)),
    (6, "CL", dt.date(2018, 1, 1), dt.date(2018, 1, 2)),
]
MOVEMENTS = [
    (1, dt.date(2014, 12, 31), 100, None),
    (1, dt.date(2016, 1, 1), 50, 50),
    (1, dt.date(2017, 1, 1), None, -50),
    (2, dt.date(2016, 6, 1), 100, 0),
    (2, dt.date(2017, 6, 1), 0, 100),
    (3, dt.date(2017, 6, 2), 10, 0),
    (5, dt.date(2015, 6, 2), 999, 0),
    (7, dt.date(2015, 6, 2), 999, 0),
]


@pytest.fixture(scope="module")
def triangle(spark):
    booked = spark.createDataFrame(MOVEMENTS, "claim_id long, booked_date date, PAID_AMT long, RESERVE_CHG_AMT long")
    known = spark.createDataFrame(CLAIMS, "claim_id long, PROD_LINE string, accident_date date, reported_date date")
    money = {name: booked[name].cast("decimal(19,2)") for name in ("PAID_AMT", "RESERVE_CHG_AMT")}
    return claims.loss_development_triangle(known, booked.withColumns(money))


def test_triangle(triangle):
    found = {(r.PROD_LINE, r.accident_year, r.age): (float(r.incurred), r.n_reported) for r in triangle.collect()}
    assert found == {
        ("CL", 2015, 1): (100, 1), ("CL", 2015, 2): (200, 1), ("CL", 2015, 3): (150, 1),
        ("CL", 2016, 1): (100, 0), ("CL", 2016, 2): (200, 0),
        ("CL", 2017, 1): (10, 1),
        ("PL", 2017, 1): (0, 0),
    }


def test_reserve(triangle):
    found = {(r.PROD_LINE, r.accident_year): (r.age, r.ultimate, r.ibnr) for r in claims.loss_reserve_estimate(triangle).collect()}
    assert found == {
        ("CL", 2015): (3, 150.0, 0.0),
        ("CL", 2016): (2, 150.0, -50.0),
        ("CL", 2017): (1, 15.0, 5.0),
        ("PL", 2017): (1, 0.0, 0.0),
    }
