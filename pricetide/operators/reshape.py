"""Reshape DataFrames between long and wide formats."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pricetide.functions.cleaning import all_not_null

SAFE_CODE_PATTERN = re.compile("[a-z]+[0-9]+")
MAX_NAME_LENGTH = 48


def build_column_names(codes: Iterable[str]) -> dict[str, str]:
    """Map each code to a lowercase column name that is valid in Spark and any file format.

    C1 becomes ``c1``. Names that do not match ``SAFE_CODE_PATTERN`` could collide with existing
    columns, so they get the prefix ``code_``. Remaining collisions, such as C1 and c1, are
    resolved with a numeric suffix.
    """
    column_names, used_names = {}, set()
    for code in dict.fromkeys(codes):
        base_name = re.sub("[^a-z0-9]+", "_", code.lower())[:MAX_NAME_LENGTH]
        if not SAFE_CODE_PATTERN.fullmatch(base_name):
            base_name = f"code_{base_name}"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        column_names[code] = next(name for name in candidates if name not in used_names)
        used_names.add(column_names[code])
    return column_names


def min_per_code(
    code_column: str, value_column: str, codes: Sequence[str]
) -> list[Column]:
    """Build one conditional ``min`` aggregate per code, aliased to that code's column name."""
    return [
        F.min(when(col(code_column) == code, col(value_column))).alias(name)
        for code, name in build_column_names(codes).items()
    ]


def pivot_min(
    df: DataFrame,
    key_columns: Sequence[str],
    code_column: str,
    value_column: str,
    codes: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with the minimum value for each code.

    Keys with no value for any of the codes are dropped. Conditional aggregation needs a single
    shuffle, whereas ``pivot`` needs two.
    """
    return (
        df.filter(col(code_column).isin(*codes))
        .filter(all_not_null([*key_columns, value_column]))
        .groupBy(*key_columns)
        .agg(*min_per_code(code_column, value_column, codes))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_predictions(results: DataFrame) -> DataFrame:
    """Unpivot actual and predicted quantities into separate rows for a line chart."""
    value_columns = [col("y_test").alias("Y_test"), col("y_pred").alias("Y_pred")]
    return results.unpivot(
        ["prod_id", "model", "date_order"], value_columns, "obs_type", "qty_sold"
    )
