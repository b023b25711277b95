"""Price elasticity from a log-linear Poisson model of each product's daily quantity."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    ln,
    pandas_udf,
    sort_array,
    struct,
)

from pricetide.functions.numeric import has_variance

STEP_TOLERANCE = 1e-13


def fit_elasticities(daily_sales: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit expected quantity = base_qty * (price / ref_price) ** elasticity, by maximum likelihood.

    ``ref_price`` is the geometric mean price. Only days with a positive quantity and price are
    used, and a product needs ``min_days`` of them and a non-constant price. Each series is
    collected once and solved within a task to avoid a table scan per iteration.
    """

    @pandas_udf("base_qty double, elasticity double")
    def fit_udf(log_prices: pd.Series, quantities: pd.Series) -> pd.DataFrame:
        estimates = [
            _poisson_fit(x - x.mean(), y) for x, y in zip(log_prices, quantities)
        ]
        return pd.DataFrame(estimates, columns=["base_qty", "elasticity"])

    return (
        daily_sales.where((col("qty_order") > 0) & (col("price") > 0))
        .withColumn("log_price", ln("price"))
        .groupBy("prod_id")
        .agg(
            count("*").alias("day_count"),
            exp(avg("log_price")).alias("ref_price"),
            has_variance("price").alias("price_varies"),
            sort_array(collect_list(struct("log_price", "qty_order"))).alias("days"),
        )
        .where((col("day_count") >= min_days) & col("price_varies"))
        .withColumn("fit", fit_udf("days.log_price", "days.qty_order"))
        .select("prod_id", "day_count", "ref_price", "fit.*")
    )


def _poisson_fit(log_ratio: np.ndarray, quantity: np.ndarray) -> tuple[float, float]:
    """Fit a Poisson regression with a safeguarded Newton method and return (base_qty, elasticity).

    Solves for the slope at which expected and actual quantities give the same weighted mean log
    price ratio. That mean increases with the slope, so the root is unique. To prevent divergence,
    steps stay inside the current bracket and are capped at ``1 + abs(slope)``. Every step narrows
    the bracket, and only a converged fit is returned.
    """
    scale = np.ptp(log_ratio)
    x = log_ratio / scale
    target = np.average(x, weights=quantity)
    slope, low, high = 0.0, -np.inf, np.inf
    while np.isfinite(slope):
        max_exponent = (slope * x).max()
        weights = np.exp(slope * x - max_exponent)
        mean = np.average(x, weights=weights)
        variance = np.average((x - mean) ** 2, weights=weights)
        low, high = (slope, high) if mean < target else (low, slope)
        max_step = 1 + abs(slope)
        step = (target - mean) / max(
            variance, abs(target - mean) / max_step, np.finfo(float).tiny
        )
        if min(abs(step), high - low) <= STEP_TOLERANCE * max_step:
            return quantity.sum() / weights.sum() * np.exp(-max_exponent), slope / scale
        slope = slope + step if low < slope + step < high else (low + high) / 2
    raise ArithmeticError("the elasticity fit does not converge")
