"""Agency attribute history: runs of consecutive years with the same attributes.

For each agency and year the attribute tuple (primary agency, vendor flag,
vendor) is the one on most rows, ties to the tuple that sorts first with nulls
first. Years are then walked in order per agency and a new run starts when the
tuple changes or a year is skipped (gaps and islands with ``lag`` and a running
sum). Windows are partitioned by agency over at most one row per year.

The history can be kept as a table of changes, to which merging a year adds only the
runs that it opens, ends or replaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policy_mart.operators.reshape import drop_null_keys
from policy_mart.schema import AGENCY_ID, PRIMARY_AGENCY_ID, VENDOR, VENDOR_IND, YEAR
from policy_mart.sinks.changes import VERSION, ChangeTable

ATTRIBUTES = [PRIMARY_AGENCY_ID, VENDOR_IND, VENDOR]
RUN_COLUMNS = [AGENCY_ID, "valid_from", "valid_to", *ATTRIBUTES]
HISTORY_COLUMNS = [*RUN_COLUMNS, "is_current"]


def yearly_attributes(staging: DataFrame) -> DataFrame:
    """The prevailing attribute tuple of every agency and year."""
    counted = (
        drop_null_keys(staging, [YEAR]).groupBy(AGENCY_ID, YEAR, *ATTRIBUTES).agg(F.count(F.lit(1)).alias("_n"))
    )
    best = Window.partitionBy(AGENCY_ID, YEAR).orderBy(
        F.desc("_n"), *[F.asc_nulls_first(c) for c in ATTRIBUTES]
    )
    return counted.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(
        AGENCY_ID, YEAR, *ATTRIBUTES
    )


def _same_tuple(prefix: str = "_prev_") -> F.Column:
    same = F.lit(True)
    for c in ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.col(prefix + c))
    return same


def runs(yearly: DataFrame) -> DataFrame:
    """Collapse yearly tuples into runs of consecutive years with equal tuples."""
    by_year = Window.partitionBy(AGENCY_ID).orderBy(YEAR)
    marked = yearly.select(
        "*",
        F.lag(YEAR).over(by_year).alias("_prev_year"),
        *[F.lag(c).over(by_year).alias("_prev_" + c) for c in ATTRIBUTES],
    )
    starts = ~(F.col("_prev_year").isNotNull() & (F.col("_prev_year") == F.col(YEAR) - 1) & _same_tuple())
    numbered = marked.withColumn(
        "_run", F.sum(starts.cast("int")).over(by_year.rowsBetween(Window.unboundedPreceding, 0))
    )
    grouped = numbered.groupBy(AGENCY_ID, "_run", *ATTRIBUTES).agg(
        F.min(YEAR).alias("valid_from"), F.max(YEAR).alias("valid_to")
    )
    return mark_current(grouped)


def mark_current(history: DataFrame) -> DataFrame:
    """Set ``is_current`` on the run that ends at each agency's greatest year."""
    whole = Window.partitionBy(AGENCY_ID)
    return history.withColumn("is_current", F.col("valid_to") == F.max("valid_to").over(whole)).select(
        *HISTORY_COLUMNS
    )


def agency_dim_history(staging: DataFrame) -> DataFrame:
    """The full attribute history of every agency."""
    return runs(yearly_attributes(staging))


def history_changes(spark: SparkSession, root: str) -> ChangeTable:
    """The stored history in ``root``: runs by agency and first year, as they were changed. Without ``valid_to`` a run is gone."""
    text, whole = T.StringType(), T.LongType()
    kinds = [whole, T.IntegerType(), T.IntegerType(), whole, text, text]
    return ChangeTable(spark, root, T.StructType([T.StructField(name, kind) for name, kind in zip(RUN_COLUMNS, kinds)]))


def current_history(table: ChangeTable, version: int | None = None) -> DataFrame:
    """The history after the merges up to ``version``."""
    newest = F.max_by(F.struct("valid_to", *ATTRIBUTES), VERSION).alias("newest")
    found = table.rows(version).groupBy(AGENCY_ID, "valid_from").agg(newest).select(AGENCY_ID, "valid_from", "newest.*")
    return mark_current(found.where(F.col("valid_to").isNotNull()))


def changed_runs(history: DataFrame, yearly: DataFrame) -> DataFrame:
    """The runs that open, end elsewhere or go (no ``valid_to``) when ``yearly`` tuples replace those of their years.

    The runs of the agencies concerned are turned back into one row per year and walked again, so
    late and restated years take their place. Other agencies' runs are not looked at.
    """
    concerned = history.join(yearly.select(AGENCY_ID).distinct(), AGENCY_ID, "left_semi").select(*RUN_COLUMNS)
    covered = concerned.select(AGENCY_ID, F.explode(F.sequence("valid_from", "valid_to")).alias(YEAR), *ATTRIBUTES)
    kept = covered.join(yearly.select(AGENCY_ID, YEAR), [AGENCY_ID, YEAR], "left_anti").select(*yearly.columns)
    after = runs(kept.unionByName(yearly)).select(*RUN_COLUMNS)
    gone = concerned.join(after.select(AGENCY_ID, "valid_from"), [AGENCY_ID, "valid_from"], "left_anti")
    return after.exceptAll(concerned).unionByName(gone.select(AGENCY_ID, "valid_from"), allowMissingColumns=True)


def merge_years(table: ChangeTable, yearly: DataFrame) -> None:
    """Merges the ``yearly`` tuples of some years into the stored history, writing only the runs that change.

    What is in the history already changes nothing and adds no version. If another merge comes in
    between, this one starts again from its result.
    """
    while True:
        version = table.log().version
        changed = changed_runs(current_history(table, version), yearly).persist()
        try:
            if changed.isEmpty() or table.append(uuid.uuid4().hex, changed, after=version):
                return
        finally:
            changed.unpersist()
