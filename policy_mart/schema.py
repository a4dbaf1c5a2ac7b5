"""Column names and types of the agency-figures warehouse.

Staging holds one row per delivered figure line. The revenue fact and the two
dimensions are derived from it; their column orders here are the stored orders.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 2)
WIDE_MONEY = T.DecimalType(29, 2)

AGENCY_ID = "AGENCY_ID"
PRIMARY_AGENCY_ID = "PRIMARY_AGENCY_ID"
PROD_ABBR = "PROD_ABBR"
PROD_LINE = "PROD_LINE"
STATE_ABBR = "STATE_ABBR"
YEAR = "STAT_PROFILE_DATE_YEAR"
WRITTEN = "WRTN_PREM_AMT"
EARNED = "PRD_ERND_PREM_AMT"
LOSSES = "PRD_INCRD_LOSSES_AMT"
NEW_BUSINESS = "NB_WRTN_PREM_AMT"
POLICIES = "POLY_INFORCE_QTY"
PREV_POLICIES = "PREV_POLY_INFORCE_QTY"
RETAINED = "RETENTION_POLY_QTY"
PRODUCERS = "ACTIVE_PRODUCERS"
APPOINTED = "AGENCY_APPOINTMENT_YEAR"
VENDOR = "VENDOR"
VENDOR_IND = "VENDOR_IND"
DELIVERY_ID = "delivery_id"
DELIVERED_AT = "delivered_at"

# The 19 figure columns an agency-management system delivers, in their usual
# order, with the types staging stores them as.
FIGURE_TYPES: list[tuple[str, T.DataType]] = [
    (AGENCY_ID, T.LongType()),
    (PRIMARY_AGENCY_ID, T.LongType()),
    (PROD_ABBR, T.StringType()),
    (PROD_LINE, T.StringType()),
    (STATE_ABBR, T.StringType()),
    (YEAR, T.IntegerType()),
    ("MONTHS", T.IntegerType()),
    (RETAINED, T.IntegerType()),
    (POLICIES, T.IntegerType()),
    (PREV_POLICIES, T.IntegerType()),
    (NEW_BUSINESS, MONEY),
    (WRITTEN, MONEY),
    ("PREV_WRTN_PREM_AMT", MONEY),
    (EARNED, MONEY),
    (LOSSES, MONEY),
    (PRODUCERS, T.IntegerType()),
    (APPOINTED, T.IntegerType()),
    (VENDOR_IND, T.StringType()),
    (VENDOR, T.StringType()),
]
FIGURE_COLUMNS = [name for name, _ in FIGURE_TYPES]

# Staging as delivered: the figures plus the delivery they came in.
STAGING_COLUMNS = FIGURE_COLUMNS + [DELIVERY_ID, DELIVERED_AT]

# Natural key of a figure line, and the grain of the revenue fact.
FACT_KEYS = [AGENCY_ID, PROD_ABBR, STATE_ABBR, YEAR]
FACT_MEASURES = [POLICIES, EARNED, WRITTEN]
FACT_COLUMNS = FACT_KEYS + FACT_MEASURES

# Attribute tuples stored in the two dimensions.
AGENCY_ATTRIBUTES = [AGENCY_ID, PRIMARY_AGENCY_ID, VENDOR, PRODUCERS, APPOINTED, VENDOR_IND]
PRODUCT_ATTRIBUTES = [PROD_ABBR, PROD_LINE]
DIM_INDEX = "index"

# Declared widths of the fact's text keys.
FACT_TEXT_WIDTHS = {PROD_ABBR: 40, STATE_ABBR: 2}

# Values of a delivered CSV field that mean "missing".
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan"]

# Product lines the business reports on.
COMMERCIAL_LINE = "CL"
PERSONAL_LINE = "PL"

# Endpoints of the extracts and reports service, and the output formats it accepts.
ENDPOINTS = ["agencies", "products", "accounts-receivable", "cashflows", "profitability"]
REQUEST_FORMATS = ["json", "csv", "stdout"]
