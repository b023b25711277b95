"""Streaming ingestion of CSV files into the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from pricetide.operators.reshape import union_by_name
from pricetide.plans.warehouse import record_tables, store_records
from pricetide.schemas import DAY_KEY
from pricetide.sources.csv_files import (
    PRICE_LAYOUT,
    SALES_LAYOUT,
    CsvLayout,
    stream_records,
)
from pricetide.sources.store import TableStore
from pricetide.streaming.sinks import start_stream


def ingest_files(
    store: TableStore,
    sales_folder: str,
    prices_folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append records from new files to ``sales`` or ``comp_prices`` and quarantine invalid lines.

    Both folders feed one stream, so all four tables are updated in the same commit.
    """
    folders = {SALES_LAYOUT: sales_folder, PRICE_LAYOUT: prices_folder}
    records = union_by_name(
        stream_records(store.spark, folder, layout, files_per_batch)
        for layout, folder in folders.items()
    )
    schemas = {
        name: records.select(columns).schema
        for name, columns in record_tables().items()
    }
    store.create_missing(schemas)
    return start_stream(
        records,
        store,
        "files",
        lambda batch_df: store_records(store, batch_df, append=True),
        interval,
    )


def compute_ingestion_totals(store: TableStore) -> DataFrame:
    """Return the row count and total amount per source, product and day for load reconciliation."""

    def aggregate_source(layout: CsvLayout) -> DataFrame:
        return (
            store.read(layout.table)
            .groupBy(lit(layout.source_name).alias("source_name"), *DAY_KEY)
            .agg(
                count("*").alias("row_count"), F.sum(layout.amount).alias("amount_sum")
            )
        )

    return union_by_name(
        [aggregate_source(SALES_LAYOUT), aggregate_source(PRICE_LAYOUT)]
    )
