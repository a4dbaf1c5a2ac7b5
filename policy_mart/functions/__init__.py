"""Column expressions shared by the jobs: money sums, ratios and UTC calendar parts."""

from policy_mart.functions.measures import (
    both_present,
    count_sum,
    money,
    money_sum,
    net_amount,
    ratio,
    utc_date,
    utc_year,
)

__all__ = [
    "both_present",
    "count_sum",
    "money",
    "money_sum",
    "net_amount",
    "ratio",
    "utc_date",
    "utc_year",
]
