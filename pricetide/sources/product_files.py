"""Result exports for analysts: one ``<product>_<model>.csv`` per product and model.

Each file has columns only for the competitors that offer its product, so headers differ
between files.
"""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    transform,
    try_element_at,
)

from pricetide.functions.csv_fields import field_text, is_blank, split_fields
from pricetide.operators.joins import join_lookup
from pricetide.schemas import COMPETITOR_COLUMNS
from pricetide.sources.csv_files import read_numbered_lines
from pricetide.sources.filesystem import Folder
from pricetide.sources.results import read_results, result_schema
from pricetide.sources.store import TableStore

MODEL_NAME_PATTERN = r"_([^_]+)\.csv$"


def export_product_file(
    store: TableStore, model: str, product: str, folder: str
) -> str:
    """Export a product's results (at most one row per day) to a new CSV and return its path."""
    results_pdf = (
        read_results(store, model, product)
        .drop("model")
        .orderBy("date_order")
        .toPandas()
    )
    offer_columns = results_pdf.columns.difference(
        list(result_schema(offer_columns=()))
    )
    all_null_columns = [
        name for name in offer_columns if results_pdf[name].isna().all()
    ]
    target = Folder(store.spark, folder)
    name = f"{quote(product, safe='')}_{model}.csv"
    target.publish_text(
        name, results_pdf.drop(columns=all_null_columns).to_csv(index=False)
    )
    return target.path_of(name)


def read_product_files(
    spark: SparkSession, folder: str, offer_columns: Sequence[str] = COMPETITOR_COLUMNS
) -> DataFrame:
    """Read per-product CSVs into the result schema, deriving ``model`` from each file name.

    Fields are matched to each file's own header, ignoring case and column order, because Spark's
    CSV source would apply one header to all files. Missing columns are null. Multiline records
    are not supported.
    """
    lines = read_numbered_lines(spark, folder).where(~is_blank(col("line")))
    lines = lines.withColumn("fields", transform(split_fields(col("line")), field_text))
    is_header = col("line_no") == 1
    header_names = transform("fields", lambda name: lower(name)).alias("names")
    headers = lines.where(is_header).select("file_id", header_names)
    records = join_lookup(
        lines.where(~is_header), headers, "file_id", spread_by="line_no"
    )

    columns = []
    for name, dtype in result_schema(offer_columns).items():
        raw_col = nullif(try_element_at("cells", lit(name)), lit(""))
        # Cast via double because other tools write integers as 1.0.
        columns.append(
            (raw_col.cast("double") if dtype == "int" else raw_col)
            .cast(dtype)
            .alias(name)
        )
    return records.withColumn("cells", map_from_arrays("names", "fields")).select(
        *columns, regexp_extract("file_name", MODEL_NAME_PATTERN, 1).alias("model")
    )
