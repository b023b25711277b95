"""Layouts for input CSV files, and readers that validate each line independently."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)

from pricetide.functions.cleaning import all_not_null, evaluate_once, parse_date
from pricetide.functions.csv_fields import (
    field_text,
    is_blank,
    split_fields,
    to_decimal,
    to_integer,
)
from pricetide.schemas import RAW_SALES_SCHEMA, RAW_SCRAPES_SCHEMA

CONVERTERS = {"double": to_decimal, "int": to_integer}


@dataclass(frozen=True)
class CsvLayout:
    """Record layout of a CSV source. Fields are matched by position, not by header name."""

    source_name: str
    table: str
    schema: str
    date_text: str
    codes: tuple[str, ...]
    amount: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping of field name to data type, in file order."""
        return dict(declaration.split() for declaration in self.schema.split(","))

    @property
    def dated_columns(self) -> list[str]:
        """Column names, with ``date_order`` replacing the raw date string column."""
        return ["date_order" if name == self.date_text else name for name in self.types]


SALES_LAYOUT = CsvLayout(
    source_name="sales",
    table="sales",
    schema=RAW_SALES_SCHEMA,
    date_text="date_order_str",
    codes=("prod_id",),
    amount="revenue",
)
PRICE_LAYOUT = CsvLayout(
    source_name="prices",
    table="comp_prices",
    schema=RAW_SCRAPES_SCHEMA,
    date_text="date_extraction_str",
    codes=("prod_id", "competitor"),
    amount="competitor_price",
)


def parse_records(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each ``line``, adding typed columns, ``date_order`` and a rejection ``reason``.

    The reason is null for a valid record, and otherwise the first failed check: 'fields' (an
    unclosed quote or wrong field count), 'number', 'date' or 'code' (an empty identifier).
    """
    types = layout.types
    raw_exprs = {
        f"{name}_text": nullif(field_text(get("fields", index)), lit(""))
        for index, name in enumerate(types)
    }
    raw_cols = dict(zip(types, map(col, raw_exprs)))
    numeric_cols = {
        name: CONVERTERS[dtype](raw_cols[name])
        for name, dtype in types.items()
        if dtype in CONVERTERS
    }
    parsed_cols = (
        raw_cols | numeric_cols | {"date_order": parse_date(raw_cols[layout.date_text])}
    )
    cast_failures = [
        raw_cols[name].isNotNull() & col(name).isNull() for name in numeric_cols
    ]
    reason = (
        when(~array_size("fields").eqNullSafe(len(types)), "fields")
        .when(reduce(or_, cast_failures), "number")
        .when(col("date_order").isNull(), "date")
        .when(~all_not_null(layout.codes), "code")
    )
    return (
        lines.withColumn("fields", split_fields(col("line")))
        .withColumns(raw_exprs)
        .withColumns(parsed_cols)
        .select(
            *lines.columns,
            evaluate_once(struct(*parsed_cols, reason.alias("reason"))).alias("record"),
        )
        .select(*lines.columns, "record.*")
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNull())


def filter_rejected(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull())


def read_records(spark: SparkSession, folder: str, layout: CsvLayout) -> DataFrame:
    """Read a folder of CSV files into parsed records, including rejected ones.

    Line 1 of each file is always treated as the header. Headers and empty or space-only lines
    are skipped, and all remaining lines are records. Large files are read in splits.
    """
    return _parse_file_lines(spark.read.text(folder, recursiveFileLookup=True), layout)


def stream_records(
    spark: SparkSession,
    folder: str,
    layout: CsvLayout,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming version of ``read_records`` that processes each file once on arrival."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _parse_file_lines(reader.text(folder), layout)


def load_csv(spark: SparkSession, folder: str, layout: CsvLayout) -> DataFrame:
    """Read a folder of CSV files into typed rows with parsed dates, dropping invalid records."""
    return filter_accepted(read_records(spark, folder, layout)).select(
        layout.dated_columns
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of files as (file_id, file_name, line_no, line), with 1-based line numbers.

    Lines are numbered within each file split and then offset by the line count of the preceding
    splits, so a large file never has to be processed by a single task.
    """
    split_key = ["file_id", "split_start"]
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(split_key)
        .count()
        .select(*split_key, (running_count - col("count")).alias("offset"))
    )
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(split_key).orderBy("read_order")),
        )
        .join(offsets, split_key)
        .withColumn("line_no", (col("offset") + col("place")).cast("int"))
        .select("file_id", "file_name", "line_no", "line")
    )


def parse_numbered_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse numbered lines. ``is_record`` is false for the header (line 1) and blank lines."""
    is_record = (col("line_no") != 1) & ~is_blank(col("line"))
    return parse_records(lines.withColumn("is_record", is_record), layout)


def _parse_file_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    lines_with_metadata = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").alias("line")
    )
    records = (
        lines_with_metadata.mapInArrow(
            _drop_header_lines, "file_path string, line string"
        )
        .filter(~is_blank(col("line")))
        .select(lit(layout.table).alias("target_table"), "file_path", "line")
    )
    return parse_records(records, layout)


def _drop_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each file's header: the first line of the split that starts at byte 0.

    Spark's CSV source cannot do this: it treats the first non-blank line as the header and
    silently drops tab-only lines. A window function needs a shuffle and fails on streams.
    """
    prev_path = pa.array([""])
    for batch in batches:
        first_split_paths = pc.if_else(
            pc.equal(batch["file_block_start"], 0), batch["file_path"], ""
        )
        lagged_paths = pa.concat_arrays(
            [prev_path.cast(first_split_paths.type), first_split_paths]
        )
        is_data_line = pc.or_(
            pc.equal(first_split_paths, ""),
            pc.equal(first_split_paths, lagged_paths[:-1]),
        )
        prev_path = lagged_paths[-1:]
        yield batch.select(["file_path", "line"]).filter(is_data_line)
