"""A multiplicative rating model: expected losses as earned premium times factors for product, state and year.

The factors make expected and actual losses agree in the sum over every product, state and year. They
are found by Newton's method on the logarithms of the state and year factors; the factor of a product
follows from those. That way the number of products may grow: a task works on whole products, each with
at most one amount for each state and year, and only sums for pairs of states and years reach the driver
(two-letter states and calendar years, so a few hundred of them). Where the sums can only be met in the
limit, with factors that run to zero or without bound, each step comes closer by a constant ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policy_mart.functions import money_sum
from policy_mart.operators.reshape import drop_null_keys
from policy_mart.schema import EARNED, LOSSES, PROD_ABBR, STATE_ABBR, YEAR
from policy_mart.sinks.exports import write_table

CELL = [PROD_ABBR, STATE_ABBR, YEAR]
#: Share of all losses by which a further step may still improve the fit.
TOLERANCE = 5e-12
MAX_STEPS = 200


def rated_cells(staging: DataFrame) -> DataFrame:
    """Earned premium and losses of each product, state and year that the model covers."""
    known = drop_null_keys(staging, [PROD_ABBR, YEAR, EARNED, LOSSES]).withColumn(STATE_ABBR, F.upper(F.trim(STATE_ABBR)))
    cells = known.where(F.col(STATE_ABBR).rlike(r"\A[A-Z]{2}\z")).groupBy(*CELL).agg(money_sum(EARNED).alias("earned"), money_sum(LOSSES).alias("losses"))
    return cells.where("earned > 0 AND losses >= 0")


def _with_losses(cells: DataFrame) -> DataFrame:
    """The cells whose product, state and year each have losses; all others are expected to have none."""
    for key in CELL:
        cells = cells.join(cells.groupBy(key).agg(F.sum("losses").alias("_all")).where("_all > 0").select(key), key, "left_semi")
    return cells


def _sums(levels: list, logs: np.ndarray):
    """A function for ``mapInPandas`` that sums, over products, what a Newton step needs, as (i, j, value).

    ``j`` = -1 marks the expected losses of level ``i``, and ``i`` = -1 the logarithmic likelihood. Other
    pairs are entries of the matrix of second derivatives.
    """
    place = {level: at for at, level in enumerate(levels)}

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(levels)
        curve, slope, likelihood = np.zeros((size, size)), np.zeros(size), 0.0
        for batch in batches:
            for states, years, earned, losses in zip(batch["states"], batch["years"], batch["earned"], batch["losses"]):
                state = np.array([place[s] for s in states])
                year = np.array([place[int(y)] for y in years])
                weight = np.log(np.asarray(earned, float)) + logs[state] + logs[year]
                top = weight.max()
                share = np.exp(weight - top)
                total, lost = share.sum(), float(np.sum(losses))
                expected = lost * share / total
                sums = np.bincount(state, expected, size) + np.bincount(year, expected, size)
                np.add.at(curve, (state, year), expected)
                np.add.at(curve, (year, state), expected)
                curve[np.diag_indices(size)] += sums
                curve -= np.outer(sums, sums) / lost
                slope += sums
                likelihood -= lost * (top + np.log(total))
        i, j = np.nonzero(curve)
        yield pd.DataFrame({
            "i": np.concatenate([i, np.arange(size), [-1]]),
            "j": np.concatenate([j, np.full(size, -1), [-1]]),
            "value": np.concatenate([curve[i, j], slope, [likelihood]]),
        })

    return add


def fit_factors(products: DataFrame, margins: dict) -> dict:
    """Logarithms of the factors of all states and years in ``margins`` (their losses).

    ``products`` has one row for each product: arrays ``states``, ``years``, ``earned`` and ``losses``.
    """
    levels = list(margins)
    losses = np.array([margins[level] for level in levels], float)
    logs, step, best = np.zeros(len(levels)), np.zeros(len(levels)), -np.inf
    # Each product's losses count once by state and once by year.
    total = losses.sum() / 2
    for _ in range(MAX_STEPS):
        found = products.mapInPandas(_sums(levels, logs + step), "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
        i, j, value = (found[name].to_numpy() for name in ("i", "j", "value"))
        likelihood = float(value[i == -1].sum() + losses @ (logs + step))
        if likelihood < best - 1e-12 * abs(best):
            step /= 2
            continue
        logs, best = logs + step, likelihood
        expected, curve = np.zeros(len(levels)), np.zeros((len(levels), len(levels)))
        expected[i[(j == -1) & (i >= 0)]] = value[(j == -1) & (i >= 0)]
        curve[i[j >= 0], j[j >= 0]] = value[j >= 0]
        slope = losses - expected
        # Scaled by expected losses, so that small states and years count as much as others. Directions
        # that change nothing, such as all states up and all years down, have no curvature and are left out.
        scale = 1 / np.sqrt(np.maximum(expected, 1e-12 * losses))
        size, along = np.linalg.eigh(curve * np.outer(scale, scale))
        felt = size > 1e-12 * size.max()
        step = scale * (along[:, felt] @ ((along[:, felt].T @ (scale * slope)) / size[felt]))
        if float(slope @ step) <= TOLERANCE * total:
            return dict(zip(levels, logs + step))
    raise RuntimeError(f"the rating factors did not settle within {MAX_STEPS} steps")


def loss_rating_model(spark: SparkSession, staging: DataFrame, work: str) -> DataFrame:
    """Every covered product, state and year with its earned premium, losses and expected losses; tables go under ``work``."""
    cells = spark.read.parquet(write_table(rated_cells(staging), f"{work}/cells"))
    fitted = spark.read.parquet(write_table(_with_losses(cells), f"{work}/fitted"))
    amounts = fitted.select(*CELL, F.col("earned").cast("double"), F.col("losses").cast("double"))
    lists = [F.col(f"cells.{column}").alias(name) for column, name in ((STATE_ABBR, "states"), (YEAR, "years"), ("earned", "earned"), ("losses", "losses"))]
    products = amounts.groupBy(PROD_ABBR).agg(F.collect_list(F.struct(STATE_ABBR, YEAR, "earned", "losses")).alias("cells")).select(*lists)
    products = spark.read.parquet(write_table(products, f"{work}/products"))
    margins = {level: lost for key in (STATE_ABBR, YEAR) for level, lost in amounts.groupBy(key).agg(F.sum("losses")).collect()}
    logs = fit_factors(products, margins) if margins else {}

    def factors(kind: type, key: str, name: str) -> DataFrame:
        known = [(level, float(value)) for level, value in logs.items() if isinstance(level, kind)]
        return spark.createDataFrame(known, f"{key} {'string' if kind is str else 'int'}, {name} double")

    product = Window.partitionBy(PROD_ABBR)
    weighed = fitted.join(factors(str, STATE_ABBR, "_state"), STATE_ABBR).join(factors(int, YEAR, "_year"), YEAR)
    weighed = weighed.withColumn("_log", F.ln(F.col("earned").cast("double")) + F.col("_state") + F.col("_year"))
    weighed = weighed.withColumn("_share", F.exp(F.col("_log") - F.max("_log").over(product)))
    expected = F.sum(F.col("losses").cast("double")).over(product) * F.col("_share") / F.sum("_share").over(product)
    return cells.join(weighed.select(*CELL, expected.alias("expected")), CELL, "left").select(*CELL, "earned", "losses", F.coalesce("expected", F.lit(0.0)).alias("expected"))
