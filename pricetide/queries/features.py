"""Feature engineering queries, from the master table to the training and test sets."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import cross_product, features, offers
from pricetide.plans import demand, feeds
from pricetide.queries.shop import ShopDataset, open_store
from pricetide.schemas import COMPETITOR_COLUMNS, DAY_KEY


def competitor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's available competitors and the fraction of sales days they cover."""
    shop = ShopDataset(spark, folder)
    return offers.compute_coverage(shop.daily(), shop.offers())


def days_with_listed_competitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed product's sales days with an offer from a competitor configured for it."""
    shop = ShopDataset(spark, folder)
    return offers.filter_days_with_listed_offer(
        shop.daily(), shop.offers(), shop.table("product_list")
    )


def fill_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing offers on sales days with the mean of the product's other offers that day."""
    imputed_df = features.impute_offers(ShopDataset(spark, folder).master())
    return imputed_df.select(*DAY_KEY, *COMPETITOR_COLUMNS, "filled_count")


def product_prices_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the shop's own daily prices to one column per lead product."""
    return cross_product.pivot_prices(ShopDataset(spark, folder).daily())


def fill_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Add lead product prices to daily sales, imputing nulls with that lead product's minimum."""
    daily = (
        ShopDataset(spark, folder)
        .computed_daily()
        .select(*DAY_KEY, "qty_order", "price")
    )
    return cross_product.add_lead_prices(daily)


def calendar_codes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each product's weekday and month label encodings for later scoring."""
    return demand.store_calendar_encoding(
        open_store(spark, output), ShopDataset(spark, folder).daily()
    )


def qty_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily quantities with lag features for the product's previous three sales days."""
    return features.add_lags(
        ShopDataset(spark, folder).daily().select(*DAY_KEY, "qty_order")
    )


def prepared_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with offers, encoded calendar fields and the lag-1 quantity."""
    return ShopDataset(spark, folder).features()


def features_refresh_after_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialize the feature table from history, refresh it from both feeds and return it."""
    shop = ShopDataset(spark, folder)
    store = open_store(spark, output)
    feeds.init_features(store, shop.sales(), shop.scrapes())
    feeds.refresh_features(store, shop.table("sales_feed"), shop.table("price_feed"))
    return store.read(demand.FEATURES_TABLE)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each product's eligible days deterministically into 80% training and 20% test rows."""
    split_df = features.assign_train_test_split(ShopDataset(spark, folder).features())
    return split_df.select(*DAY_KEY, "split_rank", "split_set")


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted models' training and test features (offers imputed) and the target."""
    split_df = features.filled_split_rows(ShopDataset(spark, folder).features())
    return features.select_feature_matrix(split_df, drop=features.NON_FEATURE_COLUMNS)
