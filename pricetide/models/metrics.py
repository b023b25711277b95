"""Prediction error metrics computed from the ``y_test`` and ``y_pred`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count


def error_aggregates() -> list[Column]:
    """Return aggregate expressions for row count, mean absolute error and mean squared error."""
    error = col("y_test") - col("y_pred")
    return [
        count("*").alias("n_test"),
        avg(F.abs(error)).alias("mae"),
        avg(error * error).alias("mse"),
    ]


def compute_error_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_test``, ``mae`` and ``mse`` per group, or overall if ``group_cols`` is empty."""
    return predictions.groupBy(*group_cols).agg(*error_aggregates())
