"""Batch and streaming readers for the shop's Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.schemas import INPUT_TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the schema declared for that table."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{folder}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, with the schema of table ``name``."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
