"""Jobs for line-level validation and ingestion of delivered files.

Each job takes a DataFrame of numbered lines (file_id, file_name, line_no, line) per layout, read
from a delivery archive table or from a folder with ``read_numbered_lines``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, xxhash64

from pricetide.operators.file_schemas import infer_file_schemas
from pricetide.operators.joins import join_lookup
from pricetide.operators.reshape import union_by_name
from pricetide.runtime import materialize, run_concurrently
from pricetide.sources.csv_files import CsvLayout, parse_numbered_lines, filter_rejected
from pricetide.sources.store import TableStore

QUARANTINE_TABLE = "csv_quarantine"
DELIVERY_KEY = ["file_id", "digest"]
LINE_KEY = ["source_name", "file_id", "line_no"]

Deliveries = Mapping[CsvLayout, DataFrame]


def quarantine_bad_lines(store: TableStore, deliveries: Deliveries) -> DataFrame:
    """Upsert rejected lines and their rejection reasons into ``csv_quarantine`` and return it.

    Lines are keyed by source, file ID and line number, so revalidating a file adds no duplicates.
    """
    rejected_lines = union_by_name(
        _with_source(
            filter_rejected(parse_numbered_lines(lines, layout).filter("is_record")),
            layout,
        ).select(*LINE_KEY, "reason", "line")
        for layout, lines in deliveries.items()
    )
    store.upsert(QUARANTINE_TABLE, rejected_lines, LINE_KEY)
    return store.read(QUARANTINE_TABLE)


def load_valid_files(store: TableStore, deliveries: Deliveries) -> DataFrame:
    """Append fully valid files to ``sales_checked`` and ``comp_prices_checked``.

    One invalid record rejects the whole file, and previously loaded files are skipped.
    Files are identified by ID and content digest, so new content under an existing name counts as
    a new delivery and is appended without replacing the earlier one.
    Returns each file's load status and its current row count in the target table.
    """
    load_tasks = [
        partial(_load_clean_files, store, *delivery) for delivery in deliveries.items()
    ]
    with store.transaction():
        return union_by_name(run_concurrently(store.spark, load_tasks))


def describe_files(deliveries: Deliveries) -> DataFrame:
    """Return the inferred column names and types for each file."""
    return union_by_name(
        _with_source(infer_file_schemas(lines), layout)
        for layout, lines in deliveries.items()
    )


def _load_clean_files(
    store: TableStore, layout: CsvLayout, lines: DataFrame
) -> DataFrame:
    target_table = f"{layout.table}_checked"
    manifest_table = f"{layout.table}_checked_files"
    parsed_lines = parse_numbered_lines(lines, layout)
    is_invalid = col("is_record") & col("reason").isNotNull()
    file_statuses = materialize(
        parsed_lines.groupBy("file_id").agg(
            count_if("is_record").alias("record_count"),
            count_if(is_invalid).alias("bad_count"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
            when(bool_or(is_invalid), "refused").otherwise("loaded").alias("status"),
            F.sum(xxhash64("line_no", "line").cast("decimal(20)")).alias("digest"),
        )
    )

    valid_files = file_statuses.filter(col("status") == "loaded").select(DELIVERY_KEY)
    store.create_missing({manifest_table: valid_files.schema})
    new_files = store.append(
        manifest_table,
        valid_files.join(store.read(manifest_table), DELIVERY_KEY, "left_anti"),
    )
    records = parsed_lines.filter("is_record").select(
        "file_id", "line_no", *layout.dated_columns
    )
    store.append(
        target_table, join_lookup(records, new_files, "file_id", spread_by="line_no")
    )

    stored_counts = (
        store.read(target_table)
        .groupBy(DELIVERY_KEY)
        .agg(count("*").alias("stored_count"))
    )
    load_report = file_statuses.join(stored_counts, DELIVERY_KEY, "left").fillna(
        0, "stored_count"
    )
    return _with_source(load_report.drop("digest"), layout)


def _with_source(df: DataFrame, layout: CsvLayout) -> DataFrame:
    return df.select(lit(layout.source_name).alias("source_name"), "*")
