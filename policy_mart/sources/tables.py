"""Reading the stored tables, and telling which row of the input came first."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policy_mart.sinks.exports import write_table

FIGURES = "agency_figures"
FEED_LINES = "feed_lines"
REQUESTS = "report_requests"

POSITION = "_input_position"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A whole stored table by name, from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered agency figures, i.e. the staging rows."""
    return read_table(spark, data_dir, FIGURES)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


@dataclass(frozen=True)
class PlacedRows:
    """A table's rows with a column ``_input_position`` that orders them as they were delivered.

    Without ``offsets`` the column is the row's 0-based number. With them it is the row's file and its
    number in that file, and ``offsets`` has the number of rows in the files before each.
    """

    rows: DataFrame
    offsets: DataFrame | None = None

    def table(self) -> DataFrame:
        return self.rows.drop(POSITION)

    def distinct_first(self, columns: list[str], name: str) -> DataFrame:
        """Distinct tuples of ``columns`` (nulls equal), each with the 0-based input position of its first row.

        Rows never leave their task: it reports the first row of each tuple in its files, and only these meet the offsets.
        """
        if self.offsets is None:
            return self.rows.groupBy(*columns).agg(F.min(POSITION).cast("bigint").alias(name)).select(name, *columns)
        in_file = self.rows.groupBy(*columns, F.col(POSITION)["file"].alias("_file")).agg(F.min(F.col(POSITION)["row"]).alias("_row"))
        placed = in_file.join(self.offsets, "_file")
        return placed.groupBy(*columns).agg(F.min(F.col("_offset") + F.col("_row")).alias(name)).select(name, *columns)

    def first_rows(self, path: str, *tuples: list[str]) -> list[PlacedRows]:
        """For each list of columns, a few numbered rows that ``distinct_first`` returns the same for as for all rows.

        They are the first rows of the list's tuples in each file, found for all lists in one pass and stored at ``path``.
        """
        columns = list(dict.fromkeys(column for each in tuples for column in each))
        if self.offsets is None:
            file, place = [], {"_row": F.col(POSITION)}
        else:
            file, place = ["_file"], {"_file": F.col(POSITION)["file"], "_row": F.col(POSITION)["row"]}
        grouped = self.rows.withColumns(place).groupingSets([[*file, *each] for each in tuples], *file, *columns)
        found = grouped.agg(F.min("_row").cast("bigint").alias("_row"), F.grouping_id().alias("_left_out"))
        if self.offsets is not None:
            # One row for each file, less than the driver keeps to list them.
            found = found.join(F.broadcast(self.offsets), "_file").withColumn("_row", F.col("_offset") + F.col("_row"))
        found = found.select(*columns, F.col("_row").alias(POSITION), "_left_out")
        write_table(found, path, partition_by=["_left_out"])
        stored = found.sparkSession.read.schema(found.schema).parquet(path)
        # The bits of a grouping id tell which columns its rows were not grouped by.
        numbers = [int("".join("0" if column in each else "1" for column in columns), 2) for each in tuples]
        return [PlacedRows(stored.where(F.col("_left_out") == number).select(*each, POSITION)) for each, number in zip(tuples, numbers)]


def read_placed(spark: SparkSession, path: str) -> PlacedRows:
    """A Parquet table with the place of every row: files in path order, rows in file order."""
    table = spark.read.parquet(path)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    # One row per file. Counting reads no column, and the running sum has as many rows as there are files.
    per_file = table.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return PlacedRows(table.withColumn(POSITION, place), offsets)
