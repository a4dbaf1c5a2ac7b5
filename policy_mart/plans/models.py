"""Predictive analytics: next year's loss ratio, and segments of similar agencies.

Loss ratios are skewed: one large claim makes a year several times worse than the
others and says little about the next. The forecast therefore starts from medians,
and trusts an agency's own median the more, the more years it has. Segments come
from Spark ML's k-means over standardised agency features; training passes over
the data in parallel and never gathers it on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policy_mart.functions import both_present, money_sum, ratio
from policy_mart.operators.reshape import drop_null_keys
from policy_mart.schema import AGENCY_ID, COMMERCIAL_LINE, EARNED, LOSSES, PROD_LINE, WRITTEN, YEAR

#: Years of an agency's own figures that weigh as much as its product line's.
LINE_YEARS = 3


def yearly_loss_ratios(staging: DataFrame) -> DataFrame:
    """Loss ratio per agency, product line and year, where earned premium is positive."""
    return (
        drop_null_keys(staging, [PROD_LINE, YEAR])
        .groupBy(AGENCY_ID, PROD_LINE, YEAR)
        .agg(F.sum(both_present(EARNED, LOSSES)).alias("_e"), F.sum(both_present(LOSSES, EARNED)).alias("_l"))
        .select(AGENCY_ID, PROD_LINE, YEAR, ratio("_l", "_e").alias("loss_ratio"))
        .where(F.col("loss_ratio").isNotNull())
    )


def loss_ratio_forecast(staging: DataFrame, before_year: int | None = None) -> DataFrame:
    """Predicted loss ratio for the year after each agency-line's last year of data.

    It lies between the agency's median and that of its product line, which counts
    as much as ``LINE_YEARS`` years of the agency. With ``before_year`` only earlier
    years are used, which is how the forecast is scored against a held-out year.
    """
    ratios = yearly_loss_ratios(staging)
    if before_year is not None:
        ratios = ratios.where(F.col(YEAR) < before_year)
    own = ratios.groupBy(AGENCY_ID, PROD_LINE).agg(
        F.count(F.lit(1)).alias("n_years"), F.max(YEAR).alias("last_year"), F.median("loss_ratio").alias("agency_median")
    )
    lines = ratios.groupBy(PROD_LINE).agg(F.percentile_approx("loss_ratio", 0.5).alias("line_median"))
    years = F.col("n_years")
    blend = (years * F.col("agency_median") + LINE_YEARS * F.col("line_median")) / (years + LINE_YEARS)
    return own.join(lines, PROD_LINE).select(
        AGENCY_ID,
        PROD_LINE,
        "n_years",
        "last_year",
        (F.col("last_year") + 1).cast("int").alias("forecast_year"),
        blend.alias("predicted_loss_ratio"),
        "agency_median",
        "line_median",
    )


def forecast_error(staging: DataFrame, holdout_year: int) -> DataFrame:
    """Mean absolute error of the forecast for ``holdout_year``, and of the agency-line mean, over held-out pairs."""
    actual = yearly_loss_ratios(staging).where(F.col(YEAR) == holdout_year)
    predicted = loss_ratio_forecast(staging, before_year=holdout_year).where(F.col("forecast_year") == holdout_year)
    ratios = yearly_loss_ratios(staging).where(F.col(YEAR) < holdout_year)
    means = ratios.groupBy(AGENCY_ID, PROD_LINE).agg(F.avg("loss_ratio").alias("_mean"))
    scored = actual.join(predicted, [AGENCY_ID, PROD_LINE]).join(means, [AGENCY_ID, PROD_LINE])
    return scored.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(F.col("predicted_loss_ratio") - F.col("loss_ratio"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("_mean") - F.col("loss_ratio"))).alias("mean_mae"),
    )


FEATURES = ["log_written", "growth", "cl_share", "loss_ratio"]


def agency_features(staging: DataFrame) -> DataFrame:
    """Per agency: size (log written premium), growth of its last year, commercial share, loss ratio."""
    rows = drop_null_keys(staging, [YEAR])
    yearly = rows.groupBy(AGENCY_ID, YEAR).agg(money_sum(WRITTEN).alias("_w"))
    newest = Window.partitionBy(AGENCY_ID).orderBy(F.desc(YEAR))
    last_two = yearly.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= 2)
    growth = last_two.groupBy(AGENCY_ID).agg(
        F.max(F.when(F.col("_r") == 1, F.col("_w"))).alias("_now"),
        F.max(F.when(F.col("_r") == 2, F.col("_w"))).alias("_before"),
    ).select(
        AGENCY_ID,
        F.coalesce(F.when(F.col("_before") > 0, F.col("_now") / F.col("_before") - 1), F.lit(0.0))
        .cast("double")
        .alias("growth"),
    )
    totals = rows.groupBy(AGENCY_ID).agg(
        money_sum(WRITTEN).alias("_w"),
        money_sum(F.when(F.col(PROD_LINE) == COMMERCIAL_LINE, F.col(WRITTEN))).alias("_cl"),
        F.sum(both_present(EARNED, LOSSES)).alias("_e"),
        F.sum(both_present(LOSSES, EARNED)).alias("_l"),
    )
    return totals.join(growth, AGENCY_ID).select(
        AGENCY_ID,
        F.log1p(F.greatest(F.col("_w").cast("double"), F.lit(0.0))).alias("log_written"),
        "growth",
        F.coalesce(ratio("_cl", "_w"), F.lit(0.0)).alias("cl_share"),
        F.coalesce(ratio("_l", "_e"), F.lit(0.0)).alias("loss_ratio"),
    )


def agency_segments(staging: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign every agency to one of ``k`` segments of similar size, growth, mix and losses.

    Growth and loss ratio are compared on a scale that is logarithmic for large values,
    so that a few extreme agencies do not become segments of their own.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = agency_features(staging).select(
        "*", F.asinh(10 * F.col("growth")).alias("_growth"), F.asinh(10 * F.col("loss_ratio")).alias("_loss_ratio")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["log_written", "_growth", "cl_share", "_loss_ratio"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            KMeans(featuresCol="_scaled", predictionCol="segment", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(AGENCY_ID, F.col("segment").cast("int").alias("segment"), *FEATURES)
