"""Row-wise arithmetic, and aggregates that return null instead of failing on constant data."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# Absolute tolerance for comparing prices and quantities; daily prices contain rounding error.
TOLERANCE = 1e-6


def total(terms: Iterable[Column]) -> Column:
    """Sum the given column expressions."""
    return reduce(add, terms)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across the columns in each row."""
    return total(col(name).isNotNull().cast("int") for name in columns)


def sum_non_null(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of non-null values, or null if all are null."""
    zero_filled_sum = total(coalesce(name, lit(0.0)) for name in columns)
    return when(coalesce(*columns).isNotNull(), zero_filled_sum)


def mean_non_null(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of non-null values, or null if all are null."""
    return try_divide(sum_non_null(columns), count_non_null(columns))


def grid_point(low: Column, high: Column, index: Column, size: int) -> Column:
    """Return the point at zero-based ``index`` of ``size`` evenly spaced points in [low, high]."""
    return low + (high - low) * index / (size - 1)


def has_variance(column: str) -> Column:
    """Aggregate: check whether the range of a group's values exceeds ``TOLERANCE``."""
    return F.max(column) - F.min(column) > TOLERANCE


def correlation(x: str, y: str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns; null if either is constant."""
    pearson_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance(x) & has_variance(y), pearson_r)
