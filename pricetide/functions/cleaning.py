"""Cleaning and parsing rules for raw values. Invalid input returns null instead of raising."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    nullif,
    replace,
    substring,
    trim,
    when,
)

# Match a leading yyyy-MM-dd or yyyy/MM-dd, and a trailing " HH:mm:ss".
DAY_PATTERN = r"^(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}"
TIME_PATTERN = r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def clean_code(text: Column) -> Column:
    """Trim spaces from a product or competitor code, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_date(text: Column) -> Column:
    """Strictly parse the first ten characters as a date, returning null if invalid."""
    return when(
        text.rlike(DAY_PATTERN),
        _normalize_date_separators(substring(text, 1, 10)).try_cast("date"),
    )


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a space-separated date and time as timestamp_ntz; null if invalid."""
    return when(
        text.rlike(DAY_PATTERN + TIME_PATTERN),
        _normalize_date_separators(text).try_cast("timestamp_ntz"),
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that a select evaluates it once per row.

    Spark inlines a regular expression into every filter that it pushes down, including the
    null checks it adds for joins. The output of a single-element generator is not inlined.
    """
    return explode(array(expr))


def _normalize_date_separators(text: Column) -> Column:
    return replace(text, lit("/"), lit("-"))
