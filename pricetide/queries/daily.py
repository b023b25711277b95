"""Daily sales and competitor offer tables, with their aggregates and previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetide.operators import daily, offers, previews
from pricetide.operators.records import parse_sales_dates, with_extraction_date
from pricetide.plans.exploration import FOCUS_PRODUCT
from pricetide.plans.warehouse import store_daily_sales
from pricetide.queries.shop import ShopDataset, open_store
from pricetide.schemas import DAY_KEY, OFFER_KEY


def sales_agg(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write and return daily sales: quantity, revenue, weighted price and calendar fields."""
    return store_daily_sales(
        open_store(spark, output), ShopDataset(spark, folder).sales()
    )


def min_competitor_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum immediate-payment price per product, day and competitor."""
    return offers.aggregate_lowest_prices(ShopDataset(spark, folder).scrapes())


def competitor_prices_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot offers to one row per product and day, with one column per modelled competitor."""
    return offers.pivot_offers(
        offers.filter_immediate_payment(ShopDataset(spark, folder).scrapes())
    )


def competitor_prices_wide_open(
    spark: SparkSession, folder: str, product: str | None = None
) -> DataFrame:
    """Return daily sales with a column per competitor in the data, and each product's column list.

    If ``product`` is given, filter to that product and omit competitors with no prices for it.
    """
    shop = ShopDataset(spark, folder)
    predicate = lit(True) if product is None else col("prod_id") == product
    return offers.join_all_offers(
        shop.daily().filter(predicate), shop.offers().filter(predicate)
    )


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base table for all models: daily sales with each modelled competitor's offer."""
    return ShopDataset(spark, folder).master()


def product_daily_series(
    spark: SparkSession, folder: str, product: str = FOCUS_PRODUCT
) -> DataFrame:
    """Return one product's daily quantity and price."""
    # Unlike an equality filter on the trimmed ID, this predicate is pushed down to the scan.
    raw_sales = (
        ShopDataset(spark, folder)
        .table("raw_sales")
        .filter(col("prod_id").contains(product))
    )
    return daily.product_series(
        daily.daily_sales(parse_sales_dates(raw_sales)), product
    )


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean daily quantity per product and calendar month."""
    return daily.monthly_means(ShopDataset(spark, folder).daily())


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean daily quantity per product and day of the week."""
    return daily.weekday_means(ShopDataset(spark, folder).daily())


def sales_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five order lines, sorted by product and date."""
    return previews.get_first_rows(
        ShopDataset(spark, folder).sales(), [*DAY_KEY, "qty_order", "revenue"]
    )


def sales_agg_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of daily sales, sorted by product and date."""
    totals = ShopDataset(spark, folder).daily().select(*DAY_KEY, "qty_order", "revenue")
    return previews.get_first_rows(totals, DAY_KEY)


def comp_prices_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five scrapes, sorted by product, date and competitor."""
    scrapes = with_extraction_date(ShopDataset(spark, folder).scrapes())
    return previews.get_first_rows(
        scrapes, [*OFFER_KEY, "pay_type", "competitor_price"]
    )


def most_scraped_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five (product, day, competitor, pay type) groups with the most scrapes."""
    return previews.get_most_scraped(ShopDataset(spark, folder).scrapes())


def least_scraped_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five (product, day, competitor) groups with the fewest scrapes."""
    return previews.get_least_scraped(ShopDataset(spark, folder).scrapes())
