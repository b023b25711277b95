"""Model results stored as CSV with headers: one table per model, partitioned by product hash."""

import logging
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, lit

from pricetide.operators.reshape import union_by_name
from pricetide.schemas import COMPETITOR_COLUMNS, DAY_KEY
from pricetide.sources.store import TableStore

log = logging.getLogger(__name__)

TABLE_PREFIX = "results_"


def result_schema(offer_columns: Sequence[str] = COMPETITOR_COLUMNS) -> dict[str, str]:
    """Return the column names and data types of a result file, in file order."""
    return {
        "prod_id": "string",
        "qty_order": "double",
        "revenue": "double",
        "price": "double",
        "date_order": "date",
        "day_week": "int",
        "month": "int",
        **dict.fromkeys(offer_columns, "double"),
        "qty_lag_1": "double",
        "y_pred": "double",
        "y_test": "double",
    }


def write_results(
    store: TableStore,
    model: str,
    results: DataFrame,
    offer_columns: Sequence[str] = COMPETITOR_COLUMNS,
    num_buckets: int = 16,
) -> DataFrame:
    """Overwrite a model's result files, log their location and return the written rows.

    Output is partitioned by product hash bucket; Spark splits large buckets into multiple files.
    Partitioning by product would create millions of small files, and not every ID is path-safe.
    """
    table = TABLE_PREFIX + model
    schema = result_schema(offer_columns)
    bucketed = (
        results.select([col(name).cast(dtype) for name, dtype in schema.items()])
        .withColumn("bucket", crc32(col("prod_id").cast("binary")) % num_buckets)
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", *DAY_KEY)
    )
    with store.transaction():
        store.set_note(f"{table}.buckets", num_buckets)
        written = store.replace(
            table, bucketed, file_format="csv", partition_by="bucket"
        )
        log.info("the result files of %s are in %s", model, store.location(table))
    return written.drop("bucket")


def read_results(
    store: TableStore, model: str | None = None, product: str | None = None
) -> DataFrame:
    """Read the results of one model or all models, adding a ``model`` name column.

    Files are read with the schema they were written with; competitor columns missing from a
    model are null. Filtering by product prunes the scan to that product's bucket.
    """
    tables = [name for name in store.names() if name.startswith(TABLE_PREFIX)]
    if model is not None:
        tables = [name for name in tables if name == TABLE_PREFIX + model]
    if not tables:
        raise FileNotFoundError(
            f"no results of {model or 'any model'} in {store.folder.path}"
        )
    return union_by_name(_read_table(store, name, product) for name in tables)


def _read_table(store: TableStore, table: str, product: str | None) -> DataFrame:
    df = store.read(table)
    if product is not None:
        bucket = zlib.crc32(product.encode()) % store.note(f"{table}.buckets")
        df = df.filter((col("bucket") == bucket) & (col("prod_id") == product))
    return df.drop("bucket").withColumn("model", lit(table.removeprefix(TABLE_PREFIX)))
