"""Per-file schema inference for detecting schema drift in input files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
)

from pricetide.functions.cleaning import evaluate_once
from pricetide.functions.csv_fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    field_text,
    split_fields,
)

# Ordered from narrowest to widest. A column takes the widest type among its values.
TYPES = ["empty", "integer", "double", "string"]
MISSING_VALUES = ("", "NA")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, non-missing value count and inferred type of each file's header columns.

    Lines whose field count differs from the header's are ignored. Values are aggregated by field
    count before the join to the header, so a huge file adds no more rows to it than a small one.
    """
    line, value = col("line"), col("value")
    header = regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")
    headers = lines.filter(col("line_no") == 1).select(
        "file_id",
        evaluate_once(coalesce(split_fields(header), split(header, ","))).alias(
            "fields"
        ),
    )
    records = lines.filter(col("line_no") > 1).select(
        "file_id", evaluate_once(split_fields(line)).alias("fields")
    )
    type_index = (
        when(value.isin(*MISSING_VALUES), None)
        .when(value.rlike(INTEGER_PATTERN), TYPES.index("integer"))
        .when(value.rlike(DECIMAL_PATTERN), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )
    join_keys = ["file_id", "width", "place"]
    column_stats = (
        _explode_fields(records)
        .withColumn("type_no", type_index)
        .groupBy(join_keys)
        .agg(count("type_no").alias("value_count"), F.max("type_no").alias("type_no"))
    )
    return (
        _explode_fields(headers)
        .join(column_stats, join_keys, "left")
        .fillna(0, ["value_count", "type_no"])
        .select(
            "file_id",
            (col("place") + 1).alias("column_no"),
            value.alias("column_name"),
            "value_count",
            lit(TYPES)[col("type_no")].alias("inferred_type"),
        )
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("width", array_size("fields"))
        .select("file_id", "width", posexplode("fields").alias("place", "value"))
        .withColumn("value", field_text(col("value")))
    )
