"""Daily sales aggregates per product, and the time series and averages derived from them.

Order lines are aggregated map-side before any shuffle, so even a skewed product with a third of
all lines is reduced to one row per day, like any other. All downstream per-product steps
rely on that bound.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, try_divide, when

from pricetide.functions.calendar import month_start, weekday_name, weekday_number
from pricetide.functions.cleaning import all_not_null
from pricetide.schemas import DAY_KEY

# A total below this fraction of the sum of absolute values is rounding error and treated as zero.
RELATIVE_TOLERANCE = 1e-12


def daily_sales(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate order lines or ``daily_sums`` output by product and day, in batch or streaming.

    The price is revenue divided by quantity, so it is weighted by units. If a day's quantities
    net to zero, the quantity is 0 and the price is null regardless of summation order. Lines
    with a null product or date are dropped.
    """
    totals = daily_sums(sales, *extra_aggregates)
    is_net_zero = F.abs("qty_order") < RELATIVE_TOLERANCE * col("gross_qty")
    quantity = when(is_net_zero, 0.0).otherwise(col("qty_order"))
    return totals.select(
        *DAY_KEY,
        quantity.alias("qty_order"),
        "revenue",
        try_divide("revenue", quantity).alias("price"),
        weekday_name("date_order").alias("day_week"),
        month("date_order").alias("month"),
        *totals.drop(*DAY_KEY, "qty_order", "revenue", "gross_qty").columns,
    )


def daily_sums(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return additive daily sums of quantity, revenue and ``gross_qty`` (units sold + returned)."""
    gross_qty = col("gross_qty") if "gross_qty" in sales.columns else F.abs("qty_order")
    sums = [F.sum("qty_order").alias("qty_order"), F.sum("revenue").alias("revenue")]
    grouped = sales.filter(all_not_null(DAY_KEY)).groupBy(DAY_KEY)
    return grouped.agg(*sums, F.sum(gross_qty).alias("gross_qty"), *extra_aggregates)


def product_series(daily: DataFrame, product_id: str) -> DataFrame:
    """Return one product's quantity and price for each of its selling days."""
    return daily.filter(col("prod_id") == product_id).select(
        *DAY_KEY, month_start("date_order").alias("year_month"), "qty_order", "price"
    )


def monthly_means(daily: DataFrame) -> DataFrame:
    """Return the mean quantity per selling day, by product and calendar month."""
    return _aggregate_mean_quantity(
        daily, month_start("date_order").alias("year_month")
    )


def weekday_means(daily: DataFrame) -> DataFrame:
    """Return the mean quantity per selling day, by product and day of the week."""
    weekday_no = weekday_number("date_order").alias("weekday_no")
    return _aggregate_mean_quantity(daily, col("day_week"), weekday_no)


def _aggregate_mean_quantity(daily: DataFrame, *period_cols: Column) -> DataFrame:
    return daily.groupBy("prod_id", *period_cols).agg(
        avg("qty_order").alias("qty_order"), count("qty_order").alias("day_count")
    )
