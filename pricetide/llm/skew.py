"""Salting and partition-splitting helpers for skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

MIN_SALTS = 64


def salt_column(spark: SparkSession, *columns: str) -> Column:
    """Return a salt column with enough values to spread one key across all shuffle partitions."""
    n_salts = max(MIN_SALTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return pmod(xxhash64(*columns), lit(n_salts))


def salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table of any size with one row per key.

    Rows are salted by ``spread_by``. Each lookup row is replicated only for the salts that occur
    with its key, so rare keys add no overhead. ``how`` is 'inner' or 'left'.
    """
    salted = df.withColumn("salt", salt_column(df.sparkSession, spread_by))
    replicated_lookup = salted.select(*on, "salt").distinct().join(lookup, on)
    return salted.join(replicated_lookup, [*on, "salt"], how).drop("salt")


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to rows with a non-null key, as a skew-safe alternative to a window.

    Partial aggregation runs before the shuffle. The key is also selected as an aggregate to force
    another shuffle, which adaptive query execution needs in order to split a skewed join.
    """
    groups = df.groupBy(col(key).alias("group")).agg(F.max(key).alias(key), *aggregates)
    return df.join(groups.drop("group"), key)
