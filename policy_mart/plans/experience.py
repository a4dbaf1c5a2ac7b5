"""Loss experience of agencies, and the storms behind it.

Claims are summed per claim and then per agency or day before they meet other tables, so that
bookings and figure rows never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policy_mart.functions import money_sum
from policy_mart.operators.reshape import drop_null_keys
from policy_mart.schema import AGENCY_ID, EARNED, LOSSES, MONEY, POLICIES, PROD_LINE, YEAR

ACCIDENT_YEAR = "accident_year"


def claim_losses(claims: DataFrame, movements: DataFrame) -> DataFrame:
    """Every claim with ``incurred``, all it was booked with so far; a missing amount and a claim without bookings count as 0."""
    booked = F.coalesce("PAID_AMT", F.lit(0)) + F.coalesce("RESERVE_CHG_AMT", F.lit(0))
    sums = movements.groupBy("claim_id").agg(F.sum(booked).alias("_booked"))
    return claims.join(sums, "claim_id", "left").withColumn("incurred", F.coalesce("_booked", F.lit(0)).cast(MONEY)).drop("_booked")


def agency_claim_frequency(staging: DataFrame, claims: DataFrame, movements: DataFrame) -> DataFrame:
    """Claims per policy in force and mean cost of a claim, for each agency and year with policies."""
    policies = drop_null_keys(staging, [YEAR]).groupBy(AGENCY_ID, F.col(YEAR).alias(ACCIDENT_YEAR)).agg(F.sum(F.col(POLICIES).cast("bigint")).alias("policies"))
    known = drop_null_keys(claims, [AGENCY_ID, "accident_date"]).withColumn(ACCIDENT_YEAR, F.year("accident_date"))
    suffered = claim_losses(known, movements).groupBy(AGENCY_ID, ACCIDENT_YEAR).agg(F.count("*").alias("_claims"), money_sum("incurred").alias("_incurred"))
    n_claims, incurred = F.coalesce("_claims", F.lit(0)), F.coalesce("_incurred", F.lit(0)).cast(MONEY)
    return policies.where("policies > 0").join(suffered, [AGENCY_ID, ACCIDENT_YEAR], "left").select(
        AGENCY_ID, ACCIDENT_YEAR, "policies", n_claims.alias("n_claims"), incurred.alias("incurred"),
        (n_claims / F.col("policies")).alias("frequency"),
        F.when(n_claims > 0, incurred.cast("double") / n_claims).alias("severity"),
    )


def _divided(one: Column, other: Column) -> Column:
    return F.when(other != 0, one / other).otherwise(0.0)


def agency_credibility(staging: DataFrame) -> DataFrame:
    """The loss ratio to expect of each agency: its own, drawn to the mean the more, the less experience it has.

    Bühlmann-Straub credibility. The noise within agencies is measured by how much their years differ,
    the spread between agencies by how much their means do; years weigh by earned premium.
    """
    both = drop_null_keys(staging, [YEAR, EARNED, LOSSES])
    yearly = both.groupBy(AGENCY_ID, YEAR).agg(F.sum(EARNED).alias("_earned"), F.sum(LOSSES).cast("double").alias("_losses")).where("_earned > 0")
    weight, ratio, whole = F.col("_earned").cast("double"), F.col("_losses") / F.col("_earned").cast("double"), Window.partitionBy(AGENCY_ID)
    own = F.sum("_losses").over(whole) / F.sum(weight).over(whole)
    agencies = yearly.withColumn("_noise", weight * F.pow(ratio - own, 2)).groupBy(AGENCY_ID).agg(
        F.count("*").alias("n_years"), F.sum("_earned").cast(MONEY).alias("earned"), (F.sum("_losses") / F.sum(weight)).alias("loss_ratio"), F.sum("_noise").alias("_noise")
    )
    w = F.col("earned").cast("double")
    # Each of these tables has one row.
    mean = agencies.agg((F.sum(w * F.col("loss_ratio")) / F.sum(w)).alias("_mean"))
    sums = agencies.crossJoin(F.broadcast(mean)).agg(
        F.sum(w).alias("_all"), F.sum(w * w).alias("_squares"), F.sum(w * F.pow(F.col("loss_ratio") - F.col("_mean"), 2)).alias("_between"),
        _divided(F.sum("_noise"), F.sum(F.col("n_years") - 1)).alias("_within"), F.count("*").alias("_agencies"), F.first("_mean").alias("_mean"),
    )
    spread = _divided(F.col("_all") * (F.col("_between") - (F.col("_agencies") - 1) * F.col("_within")), F.pow("_all", F.lit(2)) - F.col("_squares"))
    spreads = sums.select("_within", "_mean", F.greatest(spread, F.lit(0.0)).alias("_spread"))
    weighed = agencies.crossJoin(F.broadcast(spreads)).withColumn("credibility", _divided(w * F.col("_spread"), w * F.col("_spread") + F.col("_within")))
    credible = F.sum("credibility")
    target = weighed.agg(F.when(credible > 0, F.sum(F.col("credibility") * F.col("loss_ratio")) / credible).otherwise(F.first("_mean")).alias("_target"))
    expected = F.col("credibility") * F.col("loss_ratio") + (1 - F.col("credibility")) * F.col("_target")
    return weighed.crossJoin(F.broadcast(target)).select(AGENCY_ID, "n_years", "earned", "loss_ratio", "credibility", expected.alias("expected"))


def catastrophe_periods(claims: DataFrame, movements: DataFrame, days: int = 3, ranks: int = 5) -> DataFrame:
    """The costliest periods of ``days`` days in each accident year and product line that share no day.

    A period starts on a day with a claim and ends with its year. The costliest comes first, the
    earlier on a tie; each further one is the costliest among those apart from all before.
    """
    known = drop_null_keys(claims, [PROD_LINE, "accident_date"]).withColumn(ACCIDENT_YEAR, F.year("accident_date"))
    cohort = [PROD_LINE, ACCIDENT_YEAR]
    daily = claim_losses(known, movements).groupBy(*cohort, "accident_date").agg(F.count("*").alias("_claims"), F.sum("incurred").alias("_incurred"))
    ahead = Window.partitionBy(*cohort).orderBy(F.unix_date("accident_date")).rangeBetween(0, days - 1)
    periods = daily.select(*cohort, F.unix_date("accident_date").alias("day"), F.sum("_claims").over(ahead).alias("n_claims"), F.sum("_incurred").over(ahead).cast(MONEY).alias("incurred"))
    # A cohort has a period for each day of its year at most.
    costliest = F.array_sort(F.collect_list(F.struct((-F.col("incurred")).alias("less"), "day", "n_claims", "incurred")))
    ranked = periods.where("incurred > 0").groupBy(*cohort).agg(costliest.alias("_periods"))

    def add(chosen: Column, period: Column) -> Column:
        apart = F.forall(chosen, lambda other: F.abs(other["day"] - period["day"]) >= days)
        return F.when(apart & (F.size(chosen) < ranks), F.concat(chosen, F.array(period))).otherwise(chosen)

    chosen = F.aggregate("_periods", F.slice("_periods", 1, 0), add)
    return ranked.select(*cohort, F.posexplode(chosen).alias("_place", "_period")).select(
        *cohort, (F.col("_place") + 1).alias("rank"), F.date_from_unix_date("_period.day").alias("first_day"), "_period.n_claims", "_period.incurred"
    )
