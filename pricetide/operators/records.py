"""Clean raw order lines and scrapes and parse their dates. No rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetide.functions.cleaning import (
    clean_code,
    finite_or_null,
    evaluate_once,
    parse_date,
)


def parse_sales_dates(raw_sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean order lines and parse the order date, passing ``extra_columns`` through."""
    return raw_sales.select(
        *extra_columns,
        clean_code(col("prod_id")).alias("prod_id"),
        evaluate_once(parse_date(col("date_order_str"))).alias("date_order"),
        finite_or_null(col("qty_order")).alias("qty_order"),
        finite_or_null(col("revenue")).alias("revenue"),
    )


def parse_scrape_dates(raw_scrapes: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean scrapes and parse the timestamp as a date, passing ``extra_columns`` through."""
    return raw_scrapes.select(
        *extra_columns,
        clean_code(col("prod_id")).alias("prod_id"),
        evaluate_once(parse_date(col("date_extraction_str"))).alias("date_order"),
        clean_code(col("competitor")).alias("competitor"),
        finite_or_null(col("competitor_price")).alias("competitor_price"),
        "pay_type",
    )


def with_extraction_date(scrapes: DataFrame) -> DataFrame:
    """Return the analyst view of parsed scrapes, copying ``date_order`` to ``date_extraction``."""
    return scrapes.select(
        "prod_id",
        "competitor",
        "competitor_price",
        "pay_type",
        col("date_order").alias("date_extraction"),
        "date_order",
    )
