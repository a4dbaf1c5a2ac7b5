"""Entry points: every job as a function of a Spark session and a folder of input tables.

The folder holds ``agency_figures.parquet`` (the delivered figures, i.e.
staging), ``feed_lines.parquet`` (raw CSV lines as delivered) and
``report_requests.parquet`` (the service's request log); the reserving jobs read
``claims.parquet`` and ``claim_movements.parquet``. Jobs that write tables
put them under the session's shared work folder (``spark.checkpoint.dir``).
Report parameters default to an example agency and year and can be passed
explicitly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policy_mart.operators.reshape import all_periods
from policy_mart.plans import analytics, approximate, claims, cleaning, deliveries, experience, history, hierarchy, models, quality, rating, reports, sales, summaries
from policy_mart.plans import requests as request_jobs
from policy_mart.plans import warehouse
from policy_mart.schema import (
    AGENCY_ATTRIBUTES,
    AGENCY_ID,
    DIM_INDEX,
    FACT_COLUMNS,
    FIGURE_COLUMNS,
    PROD_ABBR,
    PRODUCT_ATTRIBUTES,
    STAGING_COLUMNS,
    YEAR,
)
from policy_mart.session import new_work_dir, shared_root
from policy_mart.sinks import exports, jdbc
from policy_mart.sources import csv_files, feed
from policy_mart.sources.tables import (
    FIGURES,
    POSITION,
    PlacedRows,
    read_feed_lines,
    read_figures,
    read_placed,
    read_requests,
    read_table,
    table_path,
)

EXAMPLE_AGENCY = 4242
EXAMPLE_YEAR = 2015
EXAMPLE_AS_OF = dt.datetime(2012, 6, 30, 0, 0, 0)
EXAMPLE_STATE = "OH"

RECEIVABLE = "accounts-receivable"
#: The extracts served from the stored warehouse, and the table each reads.
EXTRACTS = {"agencies": warehouse.AGENCY_DIM, "products": warehouse.PRODUCT_DIM, RECEIVABLE: warehouse.REVENUE_FACT}


def _figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_figures(spark, data_dir)


def _placed(spark: SparkSession, data_dir: str) -> PlacedRows:
    return read_placed(spark, table_path(data_dir, FIGURES))


def _warehouse_root(spark: SparkSession) -> str:
    """Where warehouses are published: the same folder for every application with the same settings."""
    lasting = spark.conf.get("spark.policyMart.warehouse", None)
    return lasting or f"{spark.conf.get('spark.checkpoint.dir', None) or shared_root(spark)}/warehouse"


# Warehouse ---------------------------------------------------------------------------------


def revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue fact, written as table ``revenue_fact`` and read back."""
    path = f"{new_work_dir(spark, 'revenue_fact')}/revenue_fact"
    exports.write_table(warehouse.revenue_fact(_figures(spark, data_dir)), path)
    return spark.read.parquet(path)


def agency_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agency dimension, written as table ``agency_dim`` and read back."""
    path = f"{new_work_dir(spark, 'agency_dim')}/agency_dim"
    exports.write_table(warehouse.agency_dim(_placed(spark, data_dir)), path)
    return spark.read.parquet(path)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension, written as table ``product_dim`` and read back."""
    path = f"{new_work_dir(spark, 'product_dim')}/product_dim"
    exports.write_table(warehouse.product_dim(_placed(spark, data_dir)), path)
    return spark.read.parquet(path)


def warehouse_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full load of the four tables as a new published run; row counts per table."""
    paths = warehouse.build(spark, _placed(spark, data_dir), root or _warehouse_root(spark))
    warehouse.register_views(spark, paths, STAGING_COLUMNS)
    return warehouse.table_counts(spark, paths)


def warehouse_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild and atomically publish the warehouse; readers see the old or the new run, never a mix."""
    return warehouse_load(spark, data_dir, root)


def feed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging parsed from the delivered CSV lines (file, line number and the 19 typed columns)."""
    return feed.load_staging(read_feed_lines(spark, data_dir))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered CSV files into staging, partitioned by year, with rejected lines quarantined."""
    parsed = feed.parse_lines(read_feed_lines(spark, data_dir)).checkpoint()
    work = new_work_dir(spark, "load_staging")
    exports.write_table(feed.quarantine(parsed), f"{work}/quarantine")
    exports.write_table(feed.loaded_rows(parsed), f"{work}/staging", partition_by=["STAT_PROFILE_DATE_YEAR"])
    return spark.read.parquet(f"{work}/staging").select("file_name", "line_no", *FIGURE_COLUMNS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine(feed.parse_lines(read_feed_lines(spark, data_dir)))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.file_summary(read_feed_lines(spark, data_dir))


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.duplicate_lines(read_feed_lines(spark, data_dir))


def csv_row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded feed lines numbered 0, 1, 2, ... by file name, then line number."""
    return feed.number_loaded(feed_staging(spark, data_dir)).select("ordinal", "file_name", "line_no")


def feed_warehouse_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse the feed, then build and publish staging, quarantine, fact and dimensions together."""
    parsed = feed.parse_lines(read_feed_lines(spark, data_dir)).checkpoint()
    staging = feed.number_loaded(feed.loaded_rows(parsed), POSITION)
    paths = warehouse.build(
        spark,
        PlacedRows(staging),
        root or f"{_warehouse_root(spark)}/feed",
        extra={warehouse.QUARANTINE: feed.quarantine(parsed)},
    )
    order = ["staging", "quarantine", "revenue_fact", "agency_dim", "product_dim"]
    return warehouse.table_counts(spark, {name: paths[name] for name in order})


def load_csv(spark: SparkSession, path: str, root: str | None = None) -> dict[str, str]:
    """Load the CSV files at ``path`` (a file, a folder or a pattern) as a new published warehouse; its table paths.

    Records that can't be loaded go to its table ``quarantine``, with the reason. If
    anything fails, also for want of files, the warehouse published before stays current.
    """
    landed = f"{new_work_dir(spark, 'csv')}/records"
    # Only the quarantine needs a record's text, which takes more room than its columns.
    rejected = F.when(F.col(feed.REASON) != feed.LOADED, F.col(feed.LINE))
    exports.write_table(csv_files.read_csv_files(spark, path).withColumn(feed.LINE, rejected), landed)
    placed = read_placed(spark, landed)
    records = placed.rows
    return warehouse.build(
        spark,
        PlacedRows(records.where(F.col(feed.REASON) == feed.LOADED).select(*FIGURE_COLUMNS, POSITION), placed.offsets),
        root or _warehouse_root(spark),
        extra={warehouse.QUARANTINE: records.where(F.col(feed.REASON) != feed.LOADED).select(feed.FILE, feed.LINE, feed.REASON)},
    )


def stored_staging(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The staging table of the warehouse published last."""
    paths = warehouse.open_warehouse(spark, root or _warehouse_root(spark), FIGURE_COLUMNS)
    return warehouse.read_staging(spark, paths[warehouse.STAGING], FIGURE_COLUMNS)


def stored_extract(spark: SparkSession, extract: str, root: str | None = None, agencyid=None, state=None, product=None) -> DataFrame:
    """``agencies``, ``products`` or ``accounts-receivable`` from the warehouse published last.

    The criteria apply to accounts receivable. Raises ``FileNotFoundError`` if no warehouse was published.
    """
    if extract not in EXTRACTS:
        raise ValueError(f"unknown extract {extract!r}; expected one of {', '.join(EXTRACTS)}")
    run = warehouse.published_run(spark, root or _warehouse_root(spark))
    if run is None:
        raise FileNotFoundError("no warehouse was loaded yet")
    table = spark.read.parquet(warehouse.table_paths(run)[EXTRACTS[extract]])
    return reports.accounts_receivable(table, agencyid, state, product) if extract == RECEIVABLE else table


def export_extract(
    spark: SparkSession, extract: str, fmt: str, out_dir: str, root: str | None = None, agencyid=None, state=None, product=None
) -> str:
    """Write an extract of the stored warehouse as JSON lines or CSV under ``out_dir``; its path."""
    exports.check_format(fmt)
    found = stored_extract(spark, extract, root, agencyid, state, product)
    return exports.write_extract(found, f"{out_dir.rstrip('/')}/{exports.dated_name(extract)}.{fmt}", fmt)


def warehouse_extracts(spark: SparkSession, data_dir: str, state: str = EXAMPLE_STATE) -> DataFrame:
    """Load a warehouse, export its three extracts as CSV from the stored tables, and list what the files hold."""
    root, out = new_work_dir(spark, "extracts-warehouse"), new_work_dir(spark, "extracts")
    warehouse.build(spark, _placed(spark, data_dir), root)
    found = None
    for extract in EXTRACTS:
        path = export_extract(spark, extract, "csv", out, root, state=state)
        rows = exports.read_extract(spark, path, "csv", stored_extract(spark, extract, root).schema).withColumn("extract", F.lit(extract))
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found.select("extract", *AGENCY_ATTRIBUTES, *PRODUCT_ATTRIBUTES, *[column for column in FACT_COLUMNS if column not in (AGENCY_ID, PROD_ABBR)])


def jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Replace table AGENCY_DIM in a SQL database with the agency dimension and read it back.

    Without ``url`` an in-memory embedded database private to this process is used, which
    only a session in local mode can do.
    """
    if not url and not spark.sparkContext.master.startswith("local"):
        raise ValueError("name a database by its url; only in local mode do all tasks share this process's own")
    target = url or f"jdbc:derby:memory:policy_mart_{uuid.uuid4().hex[:8]};create=true"
    dim = warehouse.agency_dim(_placed(spark, data_dir))
    jdbc.write_jdbc(dim, target, "AGENCY_DIM")
    return jdbc.read_jdbc(spark, target, "AGENCY_DIM", DIM_INDEX).select(DIM_INDEX, *AGENCY_ATTRIBUTES)


# Reports and extracts ----------------------------------------------------------------------


def cash_flows(spark: SparkSession, data_dir: str, agency_id=EXAMPLE_AGENCY, dest: str = "frame") -> DataFrame:
    out = new_work_dir(spark, "out") if dest != "frame" else None
    return reports.cash_flows(_figures(spark, data_dir), agency_id, dest=dest, out_dir=out)


def profitability(
    spark: SparkSession, data_dir: str, agency_id=EXAMPLE_AGENCY, year=EXAMPLE_YEAR, dest: str = "frame"
) -> DataFrame:
    out = new_work_dir(spark, "out") if dest != "frame" else None
    return reports.profitability(_figures(spark, data_dir), agency_id, year, dest=dest, out_dir=out)


def _extract_roundtrip(spark: SparkSession, df: DataFrame, name: str, fmt: str) -> DataFrame:
    exports.check_format(fmt)
    path = f"{new_work_dir(spark, 'extracts')}/{name}.{fmt}"
    exports.write_extract(df, path, fmt)
    return exports.read_extract(spark, path, fmt, df.schema)


def list_agencies(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    """The agency dimension as a JSON or CSV extract, read back from the written file."""
    exports.check_format(fmt)
    dim = warehouse.agency_dim(_placed(spark, data_dir))
    return _extract_roundtrip(spark, dim, "agencies", fmt)


def list_products(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    """The product dimension as a JSON or CSV extract, read back from the written file."""
    exports.check_format(fmt)
    dim = warehouse.product_dim(_placed(spark, data_dir))
    return _extract_roundtrip(spark, dim, "products", fmt)


def accounts_receivable(
    spark: SparkSession, data_dir: str, agencyid=None, state=EXAMPLE_STATE, product=None, fmt: str = "json"
) -> DataFrame:
    """Fact rows matching the optional criteria, delivered as a JSON or CSV extract."""
    exports.check_format(fmt)
    fact = warehouse.revenue_fact(_figures(spark, data_dir))
    return _extract_roundtrip(spark, reports.accounts_receivable(fact, agencyid, state, product), "accounts_receivable", fmt)


def cash_flows_all_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cash_flows_all_agencies(_figures(spark, data_dir))


def profitability_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profitability_all(_figures(spark, data_dir))


def top_products_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_per_agency(_figures(spark, data_dir))


# Analytics ---------------------------------------------------------------------------------


def _staging_job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_figures(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


vendor_premium = _staging_job(analytics.vendor_premium)
loss_ratio_agency_year = _staging_job(analytics.loss_ratio_agency_year)
loss_ratio_line_state_year = _staging_job(analytics.loss_ratio_line_state_year)
premium_growth_yoy = _staging_job(analytics.premium_growth_yoy)
retention_ratio_agency_year = _staging_job(analytics.retention_ratio_agency_year)
new_business_share = _staging_job(analytics.new_business_share)
producer_productivity = _staging_job(analytics.producer_productivity)
agency_scorecard = _staging_job(analytics.agency_scorecard)
written_premium_year_pivot = _staging_job(analytics.written_premium_year_pivot)
state_year_summary = _staging_job(analytics.state_year_summary)
product_line_year_summary = _staging_job(analytics.product_line_year_summary)
vendor_year_summary = _staging_job(analytics.vendor_year_summary)
primary_agency_rollup = _staging_job(analytics.primary_agency_rollup)
agency_rank_by_state_year = _staging_job(analytics.agency_rank_by_state_year)
agency_share_of_state_year = _staging_job(analytics.agency_share_of_state_year)
market_concentration_hhi = _staging_job(analytics.market_concentration_hhi)
premium_rollup_state_product_year = _staging_job(analytics.premium_rollup_state_product_year)
premium_cube_line_state = _staging_job(analytics.premium_cube_line_state)
cumulative_written_premium = _staging_job(analytics.cumulative_written_premium)
loss_ratio_3yr_rolling = _staging_job(analytics.loss_ratio_3yr_rolling)
tenure_band_summary = _staging_job(analytics.tenure_band_summary)
agency_product_mix = _staging_job(analytics.agency_product_mix)
product_lifecycle = _staging_job(analytics.product_lifecycle)
premium_anomalies = _staging_job(analytics.premium_anomalies)
agencies_without_recent_data = _staging_job(analytics.agencies_without_recent_data)
agency_product_year_gaps = _staging_job(analytics.agency_product_year_gaps)
agency_premium_concentration_by_vendor = _staging_job(analytics.agency_premium_concentration_by_vendor)
state_loss_ratio_outliers = _staging_job(analytics.state_loss_ratio_outliers)
agency_cross_sell = _staging_job(sales.agency_cross_sell)
approx_distinct_agencies_state_year = _staging_job(approximate.approx_distinct_agencies_state_year)
approx_loss_ratio_quantiles = _staging_job(approximate.approx_loss_ratio_quantiles)
agency_hierarchy_roots = _staging_job(hierarchy.hierarchy_roots)
agency_loss_ratio_forecast = _staging_job(models.loss_ratio_forecast)
agency_segments = _staging_job(models.agency_segments)


def agency_dim_history(spark: SparkSession, data_dir: str, root: str | None = None, one_by_one: int = 2) -> DataFrame:
    """Merge the years into the attribute history kept in ``root`` (a new folder without it).

    The last ``one_by_one`` years are merged one after another, as they arrive; all before them at once.
    """
    work = new_work_dir(spark, "history")
    yearly = spark.read.parquet(exports.write_table(history.yearly_attributes(_figures(spark, data_dir)), f"{work}/yearly"))
    table = history.history_changes(spark, root or f"{work}/runs")
    recent = all_periods(yearly, YEAR)[-one_by_one:]
    history.merge_years(table, yearly.where(~F.col(YEAR).isin(recent)))
    for year in recent:
        history.merge_years(table, yearly.where(F.col(YEAR) == year))
    return history.current_history(table)


def agency_activity_any_span(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Summarize the deliveries that ``root`` lacks (a new folder without it), then answer every span of years from the summaries."""
    table = summaries.activity_summaries(spark, root or new_work_dir(spark, "summaries"))
    summaries.summarize_deliveries(table, _figures(spark, data_dir))
    return summaries.activity_any_span(table)


# Reserving ---------------------------------------------------------------------------------


def _claims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The claims and their bookings."""
    return read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "claim_movements")


def loss_development_triangle(
    spark: SparkSession, data_dir: str, valuation_date: dt.date = claims.VALUATION_DATE
) -> DataFrame:
    """Incurred losses and reported claims of each accident year at the end of every year since."""
    booked = read_table(spark, data_dir, "claim_movements")
    return claims.loss_development_triangle(read_table(spark, data_dir, "claims"), booked, valuation_date)


def loss_reserve_estimate(spark: SparkSession, data_dir: str, valuation_date: dt.date = claims.VALUATION_DATE) -> DataFrame:
    """Expected final losses and open reserve of each accident year and product line."""
    return claims.loss_reserve_estimate(loss_development_triangle(spark, data_dir, valuation_date))


def agency_claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per policy and cost per claim of each agency and accident year."""
    return experience.agency_claim_frequency(_figures(spark, data_dir), *_claims(spark, data_dir))


def catastrophe_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five costliest three-day periods of each accident year and product line."""
    return experience.catastrophe_periods(*_claims(spark, data_dir))


agency_credibility = _staging_job(experience.agency_credibility)


def loss_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses to expect of each product, state and year, from factors fitted to the figures of all agencies."""
    return rating.loss_rating_model(spark, _figures(spark, data_dir), new_work_dir(spark, "rating"))


# Data quality ------------------------------------------------------------------------------

duplicate_rows_report = _staging_job(quality.duplicate_rows)
null_profile = _staging_job(quality.null_profile)
late_rows_report = _staging_job(quality.late_rows_report)
delivery_totals = _staging_job(quality.delivery_totals)


def fact_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _figures(spark, data_dir)
    return quality.fact_staging_reconciliation(staging, warehouse.revenue_fact(staging))


def fact_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_type_violations(quality.wide_fact(_figures(spark, data_dir)))


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts over staging; rows with unusable keys are written to a quarantine table."""
    staging = _figures(spark, data_dir)
    exports.write_table(quality.key_quarantine(staging), f"{new_work_dir(spark, 'validation')}/quarantine")
    return quality.staging_validation(staging)


def staging_standardized(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staging with one spelling per state, product and vendor, written beside a table of the changes under ``root``."""
    work, figures = root or new_work_dir(spark, "standardized"), _figures(spark, data_dir)
    changed = spark.read.parquet(exports.write_table(cleaning.changes(cleaning.spellings(figures)), f"{work}/changes"))
    return spark.read.parquet(exports.write_table(cleaning.standardized(figures, changed), f"{work}/staging"))


def agency_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.agency_attribute_conflicts(_figures(spark, data_dir))


product_line_conflicts = _staging_job(quality.product_line_conflicts)

# Deliveries --------------------------------------------------------------------------------


def staging_upsert_latest_delivery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add each delivery to the staging table kept in ``root`` (a new folder without it) and read what is current."""
    table = deliveries.staging_changes(spark, root or new_work_dir(spark, "staging"))
    deliveries.apply_to_staging(table, _figures(spark, data_dir))
    return deliveries.current_staging(table)


def parallel_delivery_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all deliveries into one staging table by several writers at once; the version each of them made."""
    table = deliveries.staging_changes(spark, root or new_work_dir(spark, "staging"))
    versions = deliveries.load_by_several_writers(table, _figures(spark, data_dir), new_work_dir(spark, "arrivals"))
    return deliveries.delivery_versions(table, versions)


restatement_changes = _staging_job(deliveries.restatement_changes)


def revenue_fact_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the sums of each delivery to the fact table kept in ``root`` (a new folder without it) and read what is current."""
    table = deliveries.fact_changes(spark, root or new_work_dir(spark, "fact"))
    deliveries.apply_to_fact(table, _figures(spark, data_dir))
    return deliveries.current_fact(table)


def staging_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXAMPLE_AS_OF) -> DataFrame:
    return deliveries.staging_as_of(_figures(spark, data_dir), F.lit(as_of).cast("timestamp"))


# Request log -------------------------------------------------------------------------------


def request_extract_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = warehouse.revenue_fact(_figures(spark, data_dir))
    return request_jobs.request_extract_sizes(read_requests(spark, data_dir), fact)


def request_batch_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_jobs.request_batch_cash_flows(read_requests(spark, data_dir), _figures(spark, data_dir))


def request_batch_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_jobs.request_batch_profitability(read_requests(spark, data_dir), _figures(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_jobs.request_validation(read_requests(spark, data_dir), _figures(spark, data_dir))


def request_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_jobs.request_daily_summary(read_requests(spark, data_dir))


def approx_top_requested_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_jobs.top_requested_agencies(read_requests(spark, data_dir))
