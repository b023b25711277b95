"""Join helpers that broadcast the smaller table only if it is within a size threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from pricetide.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_VALUE = 16
NUM_SALT_BUCKETS = 64


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Above the threshold Spark shuffles both sides, which suits join keys with few rows each.
    """
    df = materialize(df)
    return broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to a lookup table on a potentially skewed key, such as the day or the file.

    The lookup is broadcast if its estimated size is at most ``max_bytes``. Otherwise the join key
    is salted with a hash of the ``spread_by`` column, and the lookup is replicated for each salt
    bucket. ``how`` is 'inner', 'left' or 'left_semi'.
    """
    lookup = materialize(lookup)
    if _estimate_size_bytes(lookup) <= max_bytes:
        return df.join(broadcast(lookup), on, how)
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), [on, "salt"], how).drop("salt")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Conservatively estimate the size in bytes. Codes have any length, so row count won't do."""
    row_text = concat_ws("", *[col(name).cast("string") for name in df.columns])
    row_bytes = octet_length(row_text) + BYTES_PER_VALUE * len(df.columns)
    return df.select(F.sum(row_bytes)).first()[0] or 0
