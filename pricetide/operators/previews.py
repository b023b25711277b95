"""Small, deterministic table previews.

Each preview sorts by enough columns to break ties. Spark keeps only the top N rows per partition,
so none of them requires a full table sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from pricetide.functions.cleaning import all_not_null
from pricetide.schemas import OFFER_KEY


def get_first_rows(
    df: DataFrame, sort_cols: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order of ``sort_cols``, with nulls last."""
    return df.orderBy(*map(asc_nulls_last, sort_cols)).limit(limit)


def get_earliest_days(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest ``limit`` rows for each product."""
    row_number = F.row_number().over(
        Window.partitionBy("prod_id").orderBy("date_order")
    )
    return (
        df.withColumn("place", row_number).filter(col("place") <= limit).drop("place")
    )


def get_most_scraped(scrapes: DataFrame, limit: int = 5) -> DataFrame:
    """Return the combinations of product, day, competitor and pay type with the most scrapes."""
    group_cols = [*OFFER_KEY, "pay_type"]
    sort_cols = [desc("cnt"), *map(asc_nulls_last, group_cols)]
    return _count_scrapes(scrapes, group_cols).orderBy(sort_cols).limit(limit)


def get_least_scraped(scrapes: DataFrame, limit: int = 5) -> DataFrame:
    """Return the combinations of product, day and competitor with the fewest scrapes."""
    return get_first_rows(
        _count_scrapes(scrapes, OFFER_KEY), ["cnt", *OFFER_KEY], limit
    )


def _count_scrapes(scrapes: DataFrame, group_cols: list[str]) -> DataFrame:
    return (
        scrapes.filter(all_not_null(OFFER_KEY))
        .groupBy(group_cols)
        .agg(count("*").alias("cnt"))
    )
