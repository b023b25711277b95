"""Intermediate tables, written to shared storage so that they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.runtime import new_scratch_path, ensure_shared_folder
from pricetide.sources.filesystem import Folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are kept since lazy results need them."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


class Scratch:
    """Context manager that holds one operator call's temporary tables and deletes them on exit.

    Unlike checkpoints, Parquet tables support column pruning and give the optimizer accurate size
    statistics, which keeps the query plans of iterative steps small.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, ensure_shared_folder(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove_created(keep=set(), grace_seconds=0)

    def save(self, df: DataFrame) -> DataFrame:
        return _write_and_read(
            df, self._folder.path_of(self._folder.reserve("working-tables"))
        )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
