"""Linear demand models without an intercept, solved in closed form from a few aggregates."""

from collections.abc import Mapping
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from pricetide.functions.calendar import month_start
from pricetide.models.metrics import error_aggregates
from pricetide.operators.features import TARGET, feature_columns, is_training
from pricetide.operators.least_squares import fitted_value, solve_normal_equations

# Features are collinear if their Gram determinant is at most this fraction of the diagonal product.
COLLINEARITY_LIMIT = 1e-8
# Singular values below this fraction of the largest are treated as rounding noise.
RANK_LIMIT = 1e-10


def fit_baseline(df: DataFrame) -> DataFrame:
    """Fit quantity = coefficient * price on each product's training rows, and score its test rows.

    Returns the test rows and the first row of every product, each with ``coefficient``,
    ``y_pred`` and ``y_test``, as needed by ``get_coefficients`` and ``get_test_predictions``.
    """
    training_price = when(is_training(), col("price"))
    slope = _slope(training_price, Window.partitionBy("prod_id"))
    fitted = _predict(df.withColumn("coefficient", slope))
    return fitted.where(~is_training() | (col("split_rank") == 1))


def get_coefficients(baseline: DataFrame) -> DataFrame:
    """Return each product's coefficient, which is null if all its training prices are zero."""
    return baseline.where(col("split_rank") == 1).select(
        "prod_id", "n_train", "coefficient"
    )


def get_test_predictions(baseline: DataFrame) -> DataFrame:
    """Return the scored test rows."""
    return baseline.where(~is_training())


def score_baseline(df: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``y_pred`` from stored coefficients; it is null for products without a coefficient."""
    return df.join(
        coefficients.select("prod_id", "coefficient"), "prod_id", "left"
    ).select(*df.columns, (col("coefficient") * col("price")).alias("y_pred"))


def backtest_baseline(df: DataFrame) -> DataFrame:
    """Compute monthly baseline errors, training on an expanding window of all prior months."""
    prior_months_window = (
        Window.partitionBy("prod_id")
        .orderBy(unix_date("year_month"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    fitted = df.withColumn("year_month", month_start("date_order")).withColumns(
        {
            "n_train": count("*").over(prior_months_window),
            "coefficient": _slope(col("price"), prior_months_window),
        }
    )
    return (
        _predict(fitted.where(col("n_train") > 0))
        .groupBy("prod_id", "year_month", "n_train", "coefficient")
        .agg(*error_aggregates())
        .select(
            "prod_id", "year_month", "n_train", "n_test", "coefficient", "mae", "mse"
        )
    )


def fit_multiple(
    df: DataFrame, features: Mapping[str, Column], min_training_rows: int = 10
) -> DataFrame:
    """Fit a multiple linear regression per product and return each ``coef_<name>`` and ``test_mse``.

    These values are null for a product whose features are collinear.
    """
    indices = range(len(features))
    x = [col("features")[i] for i in indices]

    def training_sum(term: Column) -> Column:
        return F.sum(when(is_training(), term))

    def add_squared_error(acc: Column, row: Column) -> Column:
        return (
            acc
            + (row[TARGET] - fitted_value([row["features"][i] for i in indices])) ** 2
        )

    gram = array(*[array(*[training_sum(left * right) for right in x]) for left in x])
    moments = array(*[training_sum(value * col(TARGET)) for value in x])
    test_rows = collect_list(when(~is_training(), struct("features", TARGET)))
    aggregated = (
        df.where(col("n_train") >= min_training_rows)
        .withColumn("features", array(*features.values()))
        .groupBy("prod_id", "n_train")
        .agg(gram.alias("gram"), moments.alias("moments"), test_rows.alias("test_rows"))
    )
    diagonal_product = prod(col("gram")[i][i] for i in indices)
    is_full_rank = col("determinant") > COLLINEARITY_LIMIT * diagonal_product
    coefficients = [
        col("solution")[i].alias(f"coef_{name}") for i, name in enumerate(features)
    ]
    squared_error_sum = aggregate("test_rows", lit(0.0), add_squared_error)
    test_mse = try_divide(squared_error_sum, size("test_rows"))
    return (
        solve_normal_equations(aggregated, size=len(x))
        .withColumn("solution", when(is_full_rank, col("solution")))
        .select("prod_id", "n_train", *coefficients, test_mse.alias("test_mse"))
    )


def fit_least_squares(df: DataFrame) -> DataFrame:
    """Fit each product's training rows on all features without nulls, even if they are collinear.

    Returns prod_id, features, split_set, the target and ``y_pred`` for all rows. Rank-deficient
    fits use the minimum-norm solution, with features scaled to unit norm.
    """
    feature_names = np.array(feature_columns(df), str)

    def fit_product(x: np.ndarray, y: np.ndarray, n_train: int) -> tuple:
        x = x.reshape(len(y), len(feature_names))
        non_null_mask = ~np.isnan(x).any(axis=0)
        norms = np.linalg.norm(x[:n_train, non_null_mask], axis=0)
        x = x[:, non_null_mask] / np.where(norms > 0, norms, 1)
        return (
            feature_names[non_null_mask].tolist(),
            x @ np.linalg.lstsq(x[:n_train], y[:n_train], RANK_LIMIT)[0],
        )

    @pandas_udf("features array<string>, y_pred array<double>")
    def fit_udf(x: pd.Series, y: pd.Series, n_train: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_product, x, y, n_train), columns=["features", "y_pred"]
        )

    feature_values = array(*feature_names.tolist()).cast("array<double>").alias("x")
    sorted_days = sort_array(
        collect_list(struct("split_rank", "split_set", TARGET, feature_values))
    )
    return (
        df.groupBy("prod_id", "n_train")
        .agg(sorted_days.alias("day"))
        .withColumn("fit", fit_udf(flatten("day.x"), f"day.{TARGET}", "n_train"))
        .select("prod_id", "fit.features", inline(arrays_zip("day", "fit.y_pred")))
        .select("prod_id", "features", "day.split_set", f"day.{TARGET}", "y_pred")
    )


def _slope(price: Column, window: WindowSpec | None = None) -> Column:
    sums = [F.sum(price * col(TARGET)), F.sum(price * price)]
    return try_divide(
        *(sums if window is None else [term.over(window) for term in sums])
    )


def _predict(df: DataFrame) -> DataFrame:
    y_pred = col("coefficient") * col("price")
    return df.withColumns({"y_pred": y_pred, "y_test": col(TARGET)})
