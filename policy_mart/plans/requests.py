"""The request log of the extracts and reports service, answered and checked in bulk.

Instead of serving logged requests one at a time, each job answers all of them
with joins: the requests are joined to the per-agency report tables on the
agency (and year), so the work is one distributed plan whatever the number of
requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policy_mart.functions import money_sum, utc_date
from policy_mart.plans.reports import NET, cash_flows_all_agencies, profitability_all
from policy_mart.schema import AGENCY_ID, ENDPOINTS, MONEY, PROD_ABBR, REQUEST_FORMATS, STATE_ABBR, WRITTEN, YEAR

REQUEST_ID = "request_id"
ENDPOINT = "endpoint"

# Request parameters of an accounts-receivable extract and the fact columns they filter.
_CRITERIA = [("agency_id", AGENCY_ID), ("state", STATE_ABBR), ("product", PROD_ABBR)]


def requests_for(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.where(F.col(ENDPOINT) == F.lit(endpoint))


def request_extract_sizes(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and written premium each accounts-receivable request would return.

    One cube of the fact holds the answer to every combination of criteria, with
    null where a criterion isn't given; the fact's own keys are never null. Requests
    join it on all three. Requests matching nothing get 0 rows and 0 premium.
    """
    asked = requests_for(requests, "accounts-receivable").select(REQUEST_ID, *[F.col(param).alias(f"_{param}") for param, _ in _CRITERIA])
    columns = [column for _, column in _CRITERIA]
    sizes = fact.cube(*columns).agg(F.count(F.lit(1)).alias("n_rows"), money_sum(WRITTEN).alias("written"))
    same = [F.col(f"_{param}").eqNullSafe(F.col(column)) for param, column in _CRITERIA]
    return asked.join(sizes, same, "left").select(
        REQUEST_ID,
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        F.coalesce("written", F.lit(0).cast(MONEY)).alias("written"),
    )


def request_batch_cash_flows(requests: DataFrame, staging: DataFrame) -> DataFrame:
    """The cash-flow report of every logged cash-flow request, as one long table.

    Grids are built only for agencies someone asked for (a semi join on the
    distinct requested ids), then joined to the requests on the agency.
    """
    asked = requests_for(requests, "cashflows").where(F.col("agency_id").isNotNull()).select(
        REQUEST_ID, F.col("agency_id").alias(AGENCY_ID)
    )
    wanted = asked.select(AGENCY_ID).distinct()
    grid = cash_flows_all_agencies(staging.join(wanted, AGENCY_ID, "left_semi"))
    return asked.join(grid, AGENCY_ID).select(REQUEST_ID, AGENCY_ID, PROD_ABBR, "year", NET)


def request_batch_profitability(requests: DataFrame, staging: DataFrame) -> DataFrame:
    """The profitability ranking of every logged profitability request."""
    asked = (
        requests_for(requests, "profitability")
        .where(F.col("agency_id").isNotNull() & F.col("year").isNotNull())
        .select(REQUEST_ID, F.col("agency_id").alias(AGENCY_ID), F.col("year").alias(YEAR))
    )
    wanted = asked.select(AGENCY_ID, YEAR).distinct()
    ranked = profitability_all(staging.join(wanted, [AGENCY_ID, YEAR], "left_semi"))
    return asked.join(ranked, [AGENCY_ID, YEAR]).select(REQUEST_ID, PROD_ABBR, WRITTEN, "position")


def request_validation(requests: DataFrame, staging: DataFrame) -> DataFrame:
    """Every problem of every request that cannot be served as asked."""
    known = staging.select(F.col(AGENCY_ID).alias("_known")).distinct()
    flagged = requests.join(known, F.col("agency_id") == F.col("_known"), "left")
    fmt = F.lower(F.trim(F.col("format")))
    endpoint = F.col(ENDPOINT)
    problems = F.array(
        F.when(F.col("format").isNotNull() & ~fmt.isin(REQUEST_FORMATS), F.lit("bad_format")),
        F.when(endpoint.isin("cashflows", "profitability") & F.col("agency_id").isNull(), F.lit("missing_agency")),
        F.when((endpoint == "profitability") & F.col("year").isNull(), F.lit("missing_year")),
        F.when(F.col("agency_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_agency")),
        F.when(~endpoint.isin(ENDPOINTS), F.lit("unknown_endpoint")),
    )
    return flagged.select(REQUEST_ID, F.explode(F.array_compact(problems)).alias("problem"))


def request_daily_summary(requests: DataFrame) -> DataFrame:
    """Requests, distinct clients and distinct agencies per UTC day and endpoint."""
    return requests.groupBy(utc_date("requested_at").alias("day"), ENDPOINT).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("client").alias("n_clients"),
        F.countDistinct("agency_id").alias("n_agencies"),
    )


def top_requested_agencies(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` agencies named most often in the log, with their request counts.

    Counts are exact: a grouped count is partial on the map side, so even the
    most requested agency shuffles one row per task. The limit is the report.
    """
    counts = requests.where(F.col("agency_id").isNotNull()).groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    top = counts.orderBy(F.desc("n_requests"), F.asc("agency_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_requests"), F.asc("agency_id"))).cast("int").alias("position"),
        "agency_id",
        "n_requests",
    )
