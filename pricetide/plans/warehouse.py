"""Load the warehouse tables: order lines, price scrapes and aggregated daily sales."""

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    map_from_arrays,
    when,
)

from pricetide.operators.daily import daily_sales
from pricetide.operators.records import (
    parse_sales_dates,
    parse_scrape_dates,
    with_extraction_date,
)
from pricetide.operators.reshape import union_by_name
from pricetide.schemas import DAY_KEY, PAY_TYPE_DEFERRED, PAY_TYPE_IMMEDIATE, OFFER_KEY
from pricetide.sources.csv_files import PRICE_LAYOUT, SALES_LAYOUT, read_records
from pricetide.sources.filesystem import Folder
from pricetide.sources.store import TableStore

log = logging.getLogger(__name__)

SALES_TABLE = SALES_LAYOUT.table
SCRAPES_TABLE = PRICE_LAYOUT.table
DAILY_SALES_TABLE = "sales_agg"
REJECTED_SUFFIX = "_rejected"
REJECTED_COLUMNS = ["file_path", "reason", "line"]
PAY_TYPE_LABELS = {PAY_TYPE_DEFERRED: "deferred", PAY_TYPE_IMMEDIATE: "immediate"}


@dataclass(frozen=True)
class DatedTable:
    """A stored table with parsed dates, and its count of rows without a valid date."""

    rows: DataFrame
    undated_rows: int


def load_warehouse(
    spark: SparkSession,
    sales_folder: str,
    prices_folder: str,
    schema: str,
    location: str | None = None,
) -> TableStore:
    """Load the sales and price CSV files and register the warehouse tables in a catalog schema.

    The schema is created if missing, at ``location`` if one is given. Overwrites ``sales``,
    ``comp_prices`` and ``sales_agg``, as well as ``sales_rejected`` and
    ``comp_prices_rejected``, which hold each rejected line and its rejection reason.
    """
    store = TableStore(spark, _ensure_schema(spark, schema, location))
    with store.transaction():
        store_files(store, sales_folder, prices_folder)
        store_daily_sales(store, store.read(SALES_TABLE))
    for name in [*record_tables(), DAILY_SALES_TABLE]:
        table = f"{schema}.{name}"
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", args={"table": table})
        spark.catalog.createTable(
            table, store.location(name), "parquet", store.read(name).schema
        )
    return store


def daily_sales_with_scrape_counts(spark: SparkSession, schema: str) -> DataFrame:
    """Return daily sales from the catalog, joined with the scrape count per product and day."""
    scrapes = spark.table(f"{schema}.{SCRAPES_TABLE}")
    counts = scrapes.groupBy(DAY_KEY).agg(count("*").alias("scrape_count"))
    return (
        spark.table(f"{schema}.{DAILY_SALES_TABLE}")
        .join(counts, DAY_KEY, "left")
        .fillna(0, "scrape_count")
    )


def store_files(store: TableStore, sales_folder: str, prices_folder: str) -> None:
    """Overwrite the accepted and rejected record tables from the sales and price CSV files."""
    sales = read_records(store.spark, sales_folder, SALES_LAYOUT)
    prices = read_records(store.spark, prices_folder, PRICE_LAYOUT)
    store_records(store, union_by_name([sales, prices]))


def record_tables() -> dict[str, list[str]]:
    """Return the columns of the accepted and rejected record tables, keyed by table name."""
    layouts = (SALES_LAYOUT, PRICE_LAYOUT)
    accepted_tables = {layout.table: layout.dated_columns for layout in layouts}
    return accepted_tables | {
        layout.table + REJECTED_SUFFIX: REJECTED_COLUMNS for layout in layouts
    }


def store_records(store: TableStore, records: DataFrame, append: bool = False) -> None:
    """Route sales and price records to their accepted or rejected tables in a single scan."""
    suffix = when(col("reason").isNotNull(), REJECTED_SUFFIX)
    store.route(records, concat_ws("", "target_table", suffix), record_tables(), append)


def store_dated_sales(store: TableStore, raw_sales: DataFrame) -> DatedTable:
    """Parse the dates of raw order lines and overwrite the ``sales`` table."""
    return _store_dated(store, SALES_TABLE, parse_sales_dates(raw_sales))


def store_dated_scrapes(store: TableStore, raw_scrapes: DataFrame) -> DatedTable:
    """Parse the dates of raw scrapes and overwrite the ``comp_prices`` table."""
    return _store_dated(
        store, SCRAPES_TABLE, with_extraction_date(parse_scrape_dates(raw_scrapes))
    )


def store_daily_sales(store: TableStore, sales: DataFrame) -> DataFrame:
    """Aggregate parsed order lines by product and day and overwrite the ``sales_agg`` table."""
    return store.replace(DAILY_SALES_TABLE, daily_sales(sales))


def store_by_pay_type(store: TableStore, scrapes: DataFrame) -> DataFrame:
    """Overwrite ``scrapes_deferred`` and ``scrapes_immediate``, and return their union."""
    columns = ["pay_kind", *OFFER_KEY, "competitor_price"]
    tables = {f"scrapes_{label}": columns for label in PAY_TYPE_LABELS.values()}
    label_map = map_from_arrays(
        lit(list(PAY_TYPE_LABELS)), lit(list(PAY_TYPE_LABELS.values()))
    )
    valid_scrapes = scrapes.filter(col("pay_type").isin(*PAY_TYPE_LABELS))
    labelled_scrapes = valid_scrapes.withColumn("pay_kind", label_map[col("pay_type")])
    store.route(labelled_scrapes, concat(lit("scrapes_"), "pay_kind"), tables)
    return union_by_name(map(store.read, tables))


def _ensure_schema(spark: SparkSession, schema: str, location: str | None) -> str:
    """Create the schema if it does not exist, and return its location."""
    statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)"
    params = {"schema": schema}
    if location:
        # The catalog would resolve a relative path against Spark's warehouse directory.
        statement += " LOCATION :location"
        params["location"] = Folder(spark, location).path
    spark.sql(statement, params)
    return unquote(spark.catalog.getDatabase(schema).locationUri)


def _store_dated(store: TableStore, name: str, df: DataFrame) -> DatedTable:
    observation = Observation()
    null_date_metric = count_if(col("date_order").isNull()).alias("undated_rows")
    with store.transaction():
        stored_df = store.replace(name, df.observe(observation, null_date_metric))
        null_date_count = observation.get["undated_rows"]
        store.set_note(f"{name}.undated_rows", null_date_count)
    log.info("%s: %d rows have no valid day", name, null_date_count)
    return DatedTable(stored_df, null_date_count)
