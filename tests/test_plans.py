"""Physical plans: filters reach the scan, scans read only the columns used, no Python runs per row."""

from __future__ import annotations

from policy_mart import jobs
from policy_mart.plans import warehouse
from policy_mart.sources.tables import read_figures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_agency_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.profitability(spark, sf001))
    assert "PushedFilters: [IsNotNull(AGENCY_ID), IsNotNull(STAT_PROFILE_DATE_YEAR), EqualTo(AGENCY_ID,4242)" in plan


def test_fact_scan_reads_only_its_columns(spark, sf001):
    plan = _plan(warehouse.revenue_fact(read_figures(spark, sf001)))
    scan = plan[plan.index("FileScan parquet"):].split("\n")[0]
    read = {c.split("#")[0] for c in scan[scan.index("[") + 1 : scan.index("]")].split(",")}
    assert read == {
        "AGENCY_ID",
        "PROD_ABBR",
        "STATE_ABBR",
        "STAT_PROFILE_DATE_YEAR",
        "POLY_INFORCE_QTY",
        "WRTN_PREM_AMT",
        "PRD_ERND_PREM_AMT",
    }


def test_no_python_evaluation_in_batch_jobs(spark, sf001):
    for name in ["cash_flows_all_agencies", "profitability_all", "agency_scorecard", "request_extract_sizes", "feed_quarantine"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
