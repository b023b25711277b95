"""Queries that compare the shop's prices and demand with competitors and across products."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import market
from pricetide.operators.price_links import find_top_price_correlations
from pricetide.queries.shop import ShopDataset


def qty_vs_competitor_price(spark: SparkSession, folder: str) -> DataFrame:
    """Join each offer to the shop's daily quantity and price, keeping days without sales."""
    shop = ShopDataset(spark, folder)
    return market.join_offers_with_sales(shop.daily(), shop.offers())


def price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the shop's daily price as above, equal to or below each offer."""
    shop = ShopDataset(spark, folder)
    return market.compute_price_positions(shop.daily(), shop.offers())


def undercut_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize undercut rate and demand on undercut vs. other days, by product and competitor."""
    shop = ShopDataset(spark, folder)
    return market.summarize_undercuts(shop.daily(), shop.offers())


def cheapest_competitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cheapest competitor and the shop's price rank per product and day."""
    shop = ShopDataset(spark, folder)
    return market.find_cheapest_offers(shop.daily(), shop.offers())


def pay_type_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each competitor's price premium for deferred over immediate payment."""
    return market.compute_deferred_premiums(ShopDataset(spark, folder).scrapes())


def competitor_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a competitor's price for a product changed."""
    return market.detect_offer_changes(ShopDataset(spark, folder).offers())


def competitor_demand_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each competitor's prices with the shop's quantity and price per product."""
    shop = ShopDataset(spark, folder)
    return market.compute_offer_correlations(shop.daily(), shop.offers())


def cross_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, return the five others whose prices correlate most with its demand."""
    return find_top_price_correlations(ShopDataset(spark, folder).daily())
