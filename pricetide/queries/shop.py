"""Base DataFrames shared by most queries, derived from one folder of raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.daily import daily_sales
from pricetide.operators.features import prepare_features
from pricetide.operators.offers import (
    join_offers,
    build_daily_offers,
    filter_immediate_payment,
)
from pricetide.operators.records import parse_sales_dates, parse_scrape_dates
from pricetide.runtime import materialize, new_scratch_path
from pricetide.sources.csv_files import PRICE_LAYOUT, SALES_LAYOUT, CsvLayout
from pricetide.sources.store import TableStore
from pricetide.sources.tables import read_table


@dataclass(frozen=True)
class ShopDataset:
    """A folder of input tables. Methods return lazy DataFrames unless noted otherwise."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def deliveries(self) -> dict[CsvLayout, DataFrame]:
        """Return the numbered lines of the input CSV files, keyed by layout."""
        return {
            SALES_LAYOUT: self.table("sales_file_lines"),
            PRICE_LAYOUT: self.table("price_file_lines"),
        }

    def sales(self) -> DataFrame:
        """Return order lines with parsed dates."""
        return parse_sales_dates(self.table("raw_sales"))

    def scrapes(self) -> DataFrame:
        """Return scraped competitor prices with parsed dates."""
        return parse_scrape_dates(self.table("comp_prices"))

    def daily(self) -> DataFrame:
        """Aggregate sales by product and day."""
        return daily_sales(self.sales())

    def computed_daily(self) -> DataFrame:
        """Eagerly materialize daily sales for jobs that use them more than once."""
        return materialize(self.daily())

    def offers(self) -> DataFrame:
        """Return the lowest immediate-payment price per product, day and competitor."""
        return build_daily_offers(self.scrapes())

    def master(self) -> DataFrame:
        """Return daily sales with one offer price column per competitor."""
        return join_offers(self.daily(), filter_immediate_payment(self.scrapes()))

    def features(self) -> DataFrame:
        """Return the master table with calendar features and the lagged quantity."""
        return prepare_features(self.master())


def open_store(spark: SparkSession, output_dir: str | None = None) -> TableStore:
    """Open the table store at ``output_dir``, or create one in the shared scratch folder."""
    return TableStore(spark, output_dir or new_scratch_path(spark, "tables"))
