"""Validate incoming CSV files and raw tables, and store them with parsed dates."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import deliveries, validation, warehouse
from pricetide.queries.shop import ShopDataset, open_store


def csv_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV lines, and return them with their location and rejection reason."""
    lines = ShopDataset(spark, folder).deliveries()
    return deliveries.quarantine_bad_lines(open_store(spark, output), lines)


def csv_strict_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load or reject each CSV file as a whole, and return the load status per file."""
    lines = ShopDataset(spark, folder).deliveries()
    return deliveries.load_valid_files(open_store(spark, output), lines)


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV file's column names and types to detect drift from the declared schema."""
    return deliveries.describe_files(ShopDataset(spark, folder).deliveries())


def sales_dated(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return all order lines, with date strings parsed to dates."""
    raw_sales = ShopDataset(spark, folder).table("raw_sales")
    return warehouse.store_dated_sales(open_store(spark, output), raw_sales).rows


def comp_prices_dated(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return all scrapes, with timestamp strings parsed to dates."""
    raw_scrapes = ShopDataset(spark, folder).table("comp_prices")
    return warehouse.store_dated_scrapes(open_store(spark, output), raw_scrapes).rows


def scrapes_by_pay_type(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write deferred- and immediate-payment scrapes to separate tables, and return their union."""
    return warehouse.store_by_pay_type(
        open_store(spark, output), ShopDataset(spark, folder).scrapes()
    )


def raw_data_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count raw rows that fail each validation rule, and quarantine rows without a valid key."""
    shop = ShopDataset(spark, folder)
    store = open_store(spark, output)
    return validation.validate_raw_tables(
        store, shop.table("raw_sales"), shop.table("comp_prices")
    )
