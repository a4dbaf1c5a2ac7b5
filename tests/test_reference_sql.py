"""Every job that has reference SQL returns exactly what the SQL returns, on clean and on odd tables."""

from __future__ import annotations

import pytest

from compare import duck, rows, sql_rows
from policy_mart import jobs
from policy_mart.plans.sql import available, reference_sql

ORDERED = {"cash_flows", "profitability"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = sql_rows(duck(data_dir), reference_sql(name), ordered=name in ORDERED)
    assert df.columns == cols
    assert rows(df, ordered=name in ORDERED) == expected
