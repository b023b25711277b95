"""Join a product's daily sales to other products' prices on the same day.

These operators self-join ``daily_sales``, so it should be stored or materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from pricetide.operators.joins import join_lookup
from pricetide.operators.reshape import build_column_names, min_per_code, pivot_min
from pricetide.schemas import DAY_KEY, LEAD_PRODUCTS

PAIR_COLUMNS = [
    *DAY_KEY,
    "other_prod_id",
    "day_week",
    "qty_order",
    "price",
    "other_price",
]


def join_by_day(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join product rows on ``date_order`` to a lookup table with a few rows per day."""
    return join_lookup(df, lookup_df, "date_order", spread_by="prod_id", how=how)


def pivot_prices(
    daily_sales: DataFrame, products: Sequence[str] = LEAD_PRODUCTS
) -> DataFrame:
    """Pivot prices to one column per product and one row per day on which any of them has a price."""
    return pivot_min(daily_sales, ["date_order"], "prod_id", "price", products)


def add_lead_prices(
    daily_sales: DataFrame, products: Sequence[str] = LEAD_PRODUCTS
) -> DataFrame:
    """Add each lead product's daily price, filling missing days with its all-time minimum.

    A lead product's own column is null on its rows, since it would duplicate ``price``.
    """
    column_names = build_column_names(products)
    pivoted_prices = pivot_prices(daily_sales, products)
    min_prices = daily_sales.agg(*min_per_code("prod_id", "price", products)).first()
    filled_prices = {
        name: when(col("prod_id") != product, coalesce(name, lit(min_prices[name])))
        for product, name in column_names.items()
    }
    return (
        join_by_day(daily_sales, pivoted_prices, "left")
        .withColumns(filled_prices)
        .select(*daily_sales.columns, *filled_prices)
    )


def join_pivoted_prices(daily_sales: DataFrame, products: Sequence[str]) -> DataFrame:
    """Add the given products' prices as columns, keeping only days on which any of them sold."""
    pivoted_prices = (
        daily_sales.filter(col("prod_id").isin(*products))
        .groupBy("date_order")
        .agg(*min_per_code("prod_id", "price", products))
    )
    return join_by_day(daily_sales, pivoted_prices).select(
        *DAY_KEY,
        "day_week",
        "qty_order",
        "price",
        *build_column_names(products).values()
    )


def pair_with_all_prices(
    daily_sales: DataFrame, focus_products: DataFrame
) -> DataFrame:
    """Join each focus product's daily sales to all same-day product prices, including its own.

    Filtering to the focus products before the join makes the result scale with their count times
    the size of ``daily_sales``, rather than quadratically with the catalogue size.
    """
    focus_sales = _select_own_sales(
        daily_sales.join(focus_products, "prod_id", "left_semi")
    )
    pairs = join_lookup(
        _select_other_prices(daily_sales),
        focus_sales,
        "date_order",
        spread_by="other_prod_id",
    )
    return pairs.select(PAIR_COLUMNS)


def pair_with_product_prices(
    daily_sales: DataFrame, products: Sequence[str]
) -> DataFrame:
    """Join every product's daily sales to the price of each given product sold that day."""
    other_prices = _select_other_prices(
        daily_sales.filter(col("prod_id").isin(*products))
    )
    return join_by_day(_select_own_sales(daily_sales), other_prices).select(
        PAIR_COLUMNS
    )


def _select_own_sales(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.select(*DAY_KEY, "day_week", "qty_order", "price")


def _select_other_prices(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.select(
        "date_order",
        col("prod_id").alias("other_prod_id"),
        col("price").alias("other_price"),
    )
