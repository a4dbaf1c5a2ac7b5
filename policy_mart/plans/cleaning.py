"""One spelling for every state, product and vendor in staging, with a record of what was changed.

The distinct spellings and their row counts come from one aggregate, far smaller than staging. The
vendor names to replace and the list of changes are both derived from it, so staging itself is read
once more only, to write its cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policy_mart.schema import PROD_ABBR, STATE_ABBR, VENDOR

#: Postal codes of the states and the capital district by English name.
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA", "Colorado": "CO",
    "Connecticut": "CT", "Delaware": "DE", "District of Columbia": "DC", "Florida": "FL", "Georgia": "GA",
    "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA", "Kansas": "KS",
    "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD", "Massachusetts": "MA",
    "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS", "Missouri": "MO", "Montana": "MT",
    "Nebraska": "NE", "Nevada": "NV", "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM",
    "New York": "NY", "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH", "Oklahoma": "OK",
    "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC", "South Dakota": "SD",
    "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT", "Virginia": "VA", "Washington": "WA",
    "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
}
#: Any character that Unicode counts as white space.
SPACE = r"\p{IsWhite_Space}"
CLEANED = [STATE_ABBR, PROD_ABBR, VENDOR]


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, rf"\A{SPACE}+|{SPACE}+\z", "")


def _or_null(text: Column) -> Column:
    return F.when(text != "", text)


def state_code(state: Column) -> Column:
    """The postal code that ``state`` spells or names, else null."""
    packed = F.upper(F.regexp_replace(state, SPACE, ""))
    codes = F.create_map(*[F.lit(part) for name, code in STATE_CODES.items() for part in (name.upper().replace(" ", ""), code)])
    return F.when(packed.isin(*STATE_CODES.values()), packed).otherwise(codes[packed])


def product_code(product: Column) -> Column:
    """``product`` in upper case without spaces around it; leading zeros stay."""
    return _or_null(_trimmed(F.upper(product)))


def _vendor_spelling(vendor: Column) -> Column:
    return _or_null(F.regexp_replace(_trimmed(vendor), f"{SPACE}+", " "))


def spellings(staging: DataFrame) -> DataFrame:
    """``column``, ``old``, ``new`` and ``n_rows`` for each distinct state, product and vendor in staging.

    Vendors that differ only in case and spaces take the spelling of the most rows, on a tie the
    smallest one by code point. Missing values stay missing and aren't listed.
    """
    values = F.explode(F.array(*[F.struct(F.lit(column).alias("column"), F.col(column).alias("old")) for column in CLEANED]))
    counts = staging.select(values.alias("value")).select("value.*").where(F.col("old").isNotNull()).groupBy("column", "old").agg(F.count("*").alias("n_rows"))
    old = F.col("old")
    spelled = F.when(F.col("column") == STATE_ABBR, state_code(old)).when(F.col("column") == PROD_ABBR, product_code(old)).otherwise(_vendor_spelling(old))
    by_spelling = counts.withColumn("new", spelled)
    same_spelling = Window.partitionBy("column", "new")
    # Spellings that become equal count together before the most frequent one is chosen.
    counted = by_spelling.withColumn("_rows", F.sum("n_rows").over(same_spelling))
    same_name = Window.partitionBy("column", F.lower("new"))
    usual = F.min(F.struct(-F.col("_rows"), F.col("new"))).over(same_name)["new"]
    return counted.select("column", "old", F.when(F.col("column") == VENDOR, usual).otherwise(F.col("new")).alias("new"), "n_rows")


def changes(found: DataFrame) -> DataFrame:
    """The spellings that cleaning replaces: column, old value, new value (null if dropped) and number of rows."""
    return found.where(~F.col("old").eqNullSafe(F.col("new")))


def standardized(staging: DataFrame, changed: DataFrame) -> DataFrame:
    """Staging with one spelling for each state, product and vendor; ``changed`` is the result of :func:`changes`.

    Only vendors need to be looked up, and only those that change are in the table, which Spark
    broadcasts as long as its measured size allows it.
    """
    vendors = changed.where(F.col("column") == VENDOR).select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    vendor = F.when(F.col("_old").isNull(), F.col(VENDOR)).otherwise(F.col("_new"))
    clean = {STATE_ABBR: state_code(F.col(STATE_ABBR)), PROD_ABBR: product_code(F.col(PROD_ABBR)), VENDOR: vendor}
    joined = staging.join(vendors, F.col(VENDOR) == F.col("_old"), "left")
    return joined.select(*[clean[column].alias(column) if column in clean else column for column in staging.columns])
