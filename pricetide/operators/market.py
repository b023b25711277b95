"""The shop's price position relative to competitors, and how demand responds to it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    ln,
    struct,
    try_divide,
    when,
)

from pricetide.functions.cleaning import all_not_null
from pricetide.functions.numeric import TOLERANCE, correlation
from pricetide.schemas import (
    DAY_KEY,
    PAY_TYPE_DEFERRED,
    PAY_TYPE_IMMEDIATE,
    OFFER_KEY,
    PAIR_KEY,
)


def join_offers_with_sales(daily: DataFrame, offers: DataFrame) -> DataFrame:
    """Left join offers to the shop's daily quantity and price, which are null if nothing sold."""
    quantity = col("qty_order")
    return offers.join(daily, DAY_KEY, "left").select(
        *OFFER_KEY,
        "competitor_price",
        "qty_order",
        "price",
        when(quantity > 0, ln(quantity)).alias("log_qty"),
    )


def compute_price_positions(daily: DataFrame, offers: DataFrame) -> DataFrame:
    """Classify the shop's daily price as above, equal to or below each offer, and add the ratio."""
    is_shop_cheaper = col("competitor_price") - col("price") > TOLERANCE
    return _join_priced_days(daily, offers).select(
        "*",
        try_divide("price", "competitor_price").alias("price_ratio"),
        when(_is_undercut(), "above")
        .when(is_shop_cheaper, "below")
        .otherwise("equal")
        .alias("standing"),
    )


def summarize_undercuts(daily: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute how often each competitor undercuts each product.

    Also returns the mean quantity on undercut days and on the remaining days.
    """
    is_undercut = _is_undercut()
    quantity = col("qty_order")
    return (
        _join_priced_days(daily, offers)
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("compared_days"),
            count_if(is_undercut).alias("undercut_days"),
            (count_if(is_undercut) / count("*")).alias("undercut_share"),
            avg(when(is_undercut, quantity)).alias("qty_when_undercut"),
            avg(when(~is_undercut, quantity)).alias("qty_otherwise"),
        )
    )


def find_cheapest_offers(daily: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the cheapest competitor and the shop's own price rank per product and day."""
    own_rank = when(count("price") > 0, count_if(_is_undercut()) + 1)
    return (
        offers.join(daily, DAY_KEY, "left")
        .groupBy(DAY_KEY)
        .agg(
            F.min(struct("competitor_price", "competitor"))["competitor"].alias(
                "competitor"
            ),
            F.min("competitor_price").alias("lowest_offer"),
            avg("competitor_price").alias("mean_offer"),
            count("*").cast("int").alias("offer_count"),
            own_rank.cast("int").alias("own_rank"),
        )
    )


def compute_offer_correlations(
    daily: DataFrame, offers: DataFrame, min_days: int = 10
) -> DataFrame:
    """Correlate each competitor's offers with the shop's quantity and price for each product."""
    return (
        _join_priced_days(daily, offers)
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("day_count"),
            correlation("competitor_price", "qty_order").alias("qty_corr"),
            correlation("competitor_price", "price").alias("price_corr"),
        )
        .filter(col("day_count") >= min_days)
    )


def detect_offer_changes(offers: DataFrame) -> DataFrame:
    """Return offers whose price differs from the competitor's previous offer for the product."""
    by_date = Window.partitionBy(PAIR_KEY).orderBy("date_order")
    return (
        offers.select(
            *OFFER_KEY,
            "competitor_price",
            lag("date_order").over(by_date).alias("previous_date"),
            lag("competitor_price").over(by_date).alias("previous_price"),
        )
        .filter(col("competitor_price") != col("previous_price"))
        .withColumn("change_ratio", try_divide("competitor_price", "previous_price"))
    )


def compute_deferred_premiums(scrapes: DataFrame) -> DataFrame:
    """Compute deferred-payment premiums per product and competitor on days with both pay types."""
    deferred = col("deferred")
    immediate = col("immediate")
    min_prices = [
        F.min(when(col("pay_type") == pay_type, col("competitor_price"))).alias(name)
        for name, pay_type in (
            ("deferred", PAY_TYPE_DEFERRED),
            ("immediate", PAY_TYPE_IMMEDIATE),
        )
    ]
    return (
        scrapes.filter(col("pay_type").isin(PAY_TYPE_DEFERRED, PAY_TYPE_IMMEDIATE))
        .filter(all_not_null(OFFER_KEY))
        .groupBy(OFFER_KEY)
        .agg(*min_prices)
        .filter((deferred > 0) & (immediate > 0))
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("paired_days"),
            count_if(deferred > immediate).alias("dearer_days"),
            avg(deferred / immediate).alias("mean_ratio"),
            F.max(deferred / immediate).alias("max_ratio"),
        )
    )


def _join_priced_days(daily: DataFrame, offers: DataFrame) -> DataFrame:
    priced_days = daily.filter(col("price").isNotNull())
    return offers.join(priced_days, DAY_KEY).select(
        *OFFER_KEY, "competitor_price", "qty_order", "price"
    )


def _is_undercut() -> Column:
    return col("price") - col("competitor_price") > TOLERANCE
