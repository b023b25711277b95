"""Top-k correlations between each product's demand and other products' prices.

An exact result must score every product pair, but the pairs are never materialized as rows. Series
are hash-partitioned once into dense blocks of bounded size, and the price blocks are written to
shared storage. Each task holds one block of demand series, streams the price blocks, correlates
them by matrix multiplication and keeps the top k matches per product. Computation is quadratic in
the number of products, shuffle size is linear, and memory per task is constant.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    struct,
    unix_date,
)

from pricetide.functions.numeric import TOLERANCE, has_variance
from pricetide.runtime import materialize, new_scratch_path, repartition_across_cores

BLOCK_SIZE = 4000
CHUNK_SIZE = 256

# A variance below this fraction of its sum of squares is unreliable (catastrophic cancellation).
CANCELLATION_LIMIT = 1e-5
BLOCK_SCHEMA = "products array<string>, cells binary"
CORRELATION_SCHEMA = "prod_id string, other_prod_id string, pair_rank int, day_count bigint, correlation double"


def find_top_price_correlations(
    daily: DataFrame, top_k: int = 5, min_days: int = 30, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Rank other products by the absolute correlation of their price with a product's quantity.

    Each pair is scored on its overlapping days. There must be at least ``min_days`` of them, and
    neither series may be constant over them. Ties at six decimals are broken by product code.
    """
    spark = daily.sparkSession
    series = materialize(_pack_series(daily, min_days))
    days = series.select(explode("days.day").alias("day")).distinct()
    calendar = np.sort(days.toArrow()["day"].to_numpy())
    num_blocks = max(1, math.ceil(series.count() / block_size))

    def serialize_block(prices: pd.DataFrame) -> pd.DataFrame:
        prices = prices.sort_values("prod_id")
        return pd.DataFrame(
            [(prices["prod_id"].tolist(), _to_dense_matrix(prices, calendar).tobytes())]
        )

    scratch_path = new_scratch_path(spark, "price-blocks")
    _group_into_blocks(series, "price", num_blocks).applyInPandas(
        serialize_block, BLOCK_SCHEMA
    ).write.parquet(scratch_path)
    files = spark.read.schema(BLOCK_SCHEMA).parquet(scratch_path).inputFiles()

    def find_top_pairs(demand: pd.DataFrame) -> pd.DataFrame:
        parts = (
            demand.iloc[i : i + CHUNK_SIZE] for i in range(0, len(demand), CHUNK_SIZE)
        )
        chunks = [
            _Block.of(part["prod_id"], _to_dense_matrix(part, calendar))
            for part in parts
        ]
        top_pairs = pd.DataFrame()
        for prices in _stream_blocks(files):
            pairs = pd.concat(
                [
                    top_pairs,
                    *(
                        _select_top_correlations(chunk, prices, top_k, min_days)
                        for chunk in chunks
                    ),
                ]
            )
            pairs = pairs.sort_values(
                ["strength", "other_prod_id"], ascending=[False, True]
            )
            pairs["pair_rank"] = pairs.groupby("prod_id").cumcount() + 1
            top_pairs = pairs[pairs["pair_rank"] <= top_k]
        return top_pairs.drop(columns="strength", errors="ignore")

    num_tasks = max(num_blocks, spark.sparkContext.defaultParallelism)
    return _group_into_blocks(series, "qty_order", num_tasks).applyInPandas(
        find_top_pairs, CORRELATION_SCHEMA
    )


def _group_into_blocks(series: DataFrame, measure: str, num_blocks: int) -> GroupedData:
    bucketed = series.where(f"{measure}_usable").select(
        "prod_id",
        col("days.day").alias("days"),
        col(f"days.{measure}").alias("measures"),
        pmod(F.hash("prod_id"), lit(num_blocks)).alias("block"),
    )
    return repartition_across_cores(bucketed, "block").groupBy("block")


def _to_dense_matrix(series: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per series, one column per day and NaN for missing values."""
    matrix = np.full((len(series), len(calendar)), np.nan)
    rows = np.repeat(np.arange(len(series)), series["days"].map(len))
    columns = np.searchsorted(calendar, np.concatenate(series["days"].tolist()))
    matrix[rows, columns] = np.concatenate(series["measures"].tolist())
    return matrix


def _stream_blocks(files: list[str]) -> Iterator["_Block"]:
    """Read the price blocks one at a time, mapping Hadoop's s3a:// scheme to Arrow's s3://."""
    for uri in files:
        file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with pq.ParquetFile(path, filesystem=file_system) as file:
            for batch in file.iter_batches(batch_size=1):
                products, matrix_bytes = (column[0].as_py() for column in batch.columns)
                yield _Block.of(
                    products, np.frombuffer(matrix_bytes).reshape(len(products), -1)
                )


def _pack_series(daily: DataFrame, min_days: int) -> DataFrame:
    """Collect each product's time series into one row.

    Keeps products whose quantity or price is non-constant and has at least ``min_days`` values.
    """
    day = struct(unix_date("date_order").alias("day"), "qty_order", "price")
    usable_flags = [
        ((count(measure) >= min_days) & has_variance(measure)).alias(
            f"{measure}_usable"
        )
        for measure in ("qty_order", "price")
    ]
    return (
        daily.groupBy("prod_id")
        .agg(collect_list(day).alias("days"), *usable_flags)
        .where(col("qty_order_usable") | col("price_usable"))
    )


@dataclass(frozen=True)
class _Block:
    """Mean-centred series aligned to a common calendar, one per row, with 0 for missing values."""

    products: pd.Index
    present: np.ndarray
    values: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, products: list[str] | pd.Series, matrix: np.ndarray) -> "_Block":
        values = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        return cls(pd.Index(products), 1.0 - np.isnan(matrix), values, values**2)


def _select_top_correlations(
    demand: _Block, prices: _Block, top_k: int, min_days: int
) -> pd.DataFrame:
    """Return the strongest correlations per demand series; ``prices`` must be sorted by product."""
    day_counts, correlations = _correlate(demand, prices, min_days)
    strengths = np.nan_to_num(np.abs(correlations).round(6), nan=-1.0)
    rows = np.arange(len(strengths))
    self_idx = prices.products.get_indexer(demand.products)
    strengths[rows[self_idx >= 0], self_idx[self_idx >= 0]] = -1.0

    remaining, selected = strengths.copy(), []
    for _ in range(top_k):
        best_idx = remaining.argmax(axis=1)
        has_match = remaining[rows, best_idx] >= 0
        selected.append((rows[has_match], best_idx[has_match]))
        remaining[rows, best_idx] = -1.0
    demand_idx, price_idx = np.concatenate(selected, axis=1)
    return pd.DataFrame(
        {
            "prod_id": demand.products[demand_idx],
            "other_prod_id": prices.products[price_idx],
            "day_count": day_counts[demand_idx, price_idx].astype(np.int64),
            "correlation": correlations[demand_idx, price_idx],
            "strength": strengths[demand_idx, price_idx],
        }
    )


def _correlate(
    left: _Block, right: _Block, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise overlapping day counts and correlations (NaN for ineligible pairs)."""
    day_counts = left.present @ right.present.T
    sums = left.values @ right.present.T, left.present @ right.values.T
    sums_sq = left.squares @ right.present.T, left.present @ right.squares.T
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_sums_sq = [
            sum_sq - total**2 / day_counts for total, sum_sq in zip(sums, sums_sq)
        ]
        covariance = left.values @ right.values.T - sums[0] * sums[1] / day_counts
        correlations = covariance / np.sqrt(centred_sums_sq[0] * centred_sums_sq[1])
    correlations[day_counts < min_days] = np.nan

    # The one-pass formula cannot tell constant from near-constant series, so recompute those pairs.
    is_unstable = np.zeros(day_counts.shape, dtype=bool)
    for centred_sum_sq, sum_sq in zip(centred_sums_sq, sums_sq):
        is_unstable |= (
            centred_sum_sq <= CANCELLATION_LIMIT * sum_sq + day_counts * TOLERANCE**2
        )
    is_unstable &= day_counts >= min_days
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        right_idx = np.flatnonzero(is_unstable[row])
        shared = left.present[row] * right.present[right_idx] > 0
        stacked = np.stack(
            np.broadcast_arrays(left.values[row], right.values[right_idx])
        )
        correlations[row, right_idx] = _correlate_directly(stacked, shared)
    return day_counts, np.clip(correlations, -1, 1)


def _correlate_directly(stacked: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Correlate two stacked matrices row-wise over the ``shared`` mask; NaN for constant rows."""
    row_max = stacked.max(axis=2, where=shared, initial=-np.inf)
    row_min = stacked.min(axis=2, where=shared, initial=np.inf)
    non_constant = (row_max - row_min > TOLERANCE).all(axis=0)
    stacked = stacked[:, non_constant]
    shared = shared[non_constant]
    x, y = (stacked - stacked.mean(axis=2, where=shared, keepdims=True)) * shared
    correlations = np.full(len(non_constant), np.nan)
    correlations[non_constant] = np.vecdot(x, y) / np.sqrt(
        np.vecdot(x, x) * np.vecdot(y, y)
    )
    return correlations
