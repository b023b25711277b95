"""Competitor price distributions: box plot statistics, kernel densities and sketches.

Exact statistics are computed on offers, which have at most one row per product, competitor and
day. Raw scrapes have no such bound and are summarised with fixed-size sketches.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    sequence,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from pricetide.functions.calendar import month_start
from pricetide.functions.cleaning import all_not_null
from pricetide.functions.numeric import TOLERANCE, grid_point
from pricetide.runtime import repartition_across_cores
from pricetide.schemas import DAY_KEY, PAY_TYPE_IMMEDIATE, OFFER_KEY, PAIR_KEY

QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Beyond this many bandwidths, a Gaussian kernel is below 1e-13 of its peak.
KERNEL_CUTOFF_BANDWIDTHS = 8

# Quantile sketches have a relative rank error of at most 1/400. Distinct-count sketches are exact
# up to 2**14 values and have a standard error below 1% beyond that.
QUANTILE_ACCURACY = 400
DISTINCT_SKETCH_BITS = 14


def compute_box_stats(offers: DataFrame) -> DataFrame:
    """Compute offer price quartiles, whiskers and outlier counts per product and competitor."""
    inlier_price = when(col("side").isNull(), col("competitor_price"))
    return (
        _with_outlier_side(offers)
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("n"),
            F.min(inlier_price).alias("lower_whisker"),
            *[first(name).alias(name) for name in QUARTILES],
            F.max(inlier_price).alias("upper_whisker"),
            count("side").alias("outlier_count"),
        )
    )


def find_outliers(offers: DataFrame) -> DataFrame:
    """Return the offers outside their box plot whiskers, labelled 'low' or 'high'."""
    return (
        _with_outlier_side(offers)
        .filter(col("side").isNotNull())
        .select(*OFFER_KEY, "competitor_price", "q1", "q3", "side")
    )


def estimate_densities(offers: DataFrame, grid_size: int = 512) -> DataFrame:
    """Estimate each competitor's Gaussian kernel density over the product's price range.

    Competitors hold a price for weeks, so there is one kernel per distinct price, weighted by day
    count. Each kernel is evaluated only at grid points within its cutoff. The lowest price's
    kernel is evaluated on the full grid so that no grid point is missing from the output.
    """
    price = col("competitor_price")
    bandwidth = col("bandwidth")
    low = col("grid_low")
    high = col("grid_high")
    max_index = grid_size - 1

    def to_index(value: Column) -> Column:
        return (
            try_divide(greatest(least(value, high), low) - low, high - low) * max_index
        )

    cutoff = KERNEL_CUTOFF_BANDWIDTHS * bandwidth
    support = sequence(floor(to_index(price - cutoff)), ceil(to_index(price + cutoff)))
    indices = when(col("is_lowest"), sequence(lit(0), lit(max_index))).otherwise(
        support
    )
    distance = (col("grid_price") - price) / bandwidth
    weighted_kernel = col("share") * exp(-0.5 * distance * distance)
    return (
        _build_kernels(repartition_across_cores(offers, "prod_id"))
        .withColumn("grid_no", explode(indices.cast("array<int>")))
        .withColumn("grid_price", grid_point(low, high, col("grid_no"), grid_size))
        .groupBy(*PAIR_KEY, "grid_no", "grid_price", "bandwidth")
        .agg(
            (F.sum(weighted_kernel) / (bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            )
        )
    )


def compute_approx_quartiles(scrapes: DataFrame) -> DataFrame:
    """Compute approximate quartiles of immediate-payment prices per product and competitor.

    The minimum and maximum are exact.
    """
    price = col("competitor_price")
    quartiles = percentile_approx(price, list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        scrapes.filter(col("pay_type") == PAY_TYPE_IMMEDIATE)
        .filter(all_not_null([*OFFER_KEY, "competitor_price"]))
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("n"),
            F.min(price).alias("min_price"),
            *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max(price).alias("max_price"),
        )
    )


def compute_approx_scrape_coverage(scrapes: DataFrame) -> DataFrame:
    """Estimate distinct counts of scraped products and product-days per competitor and month."""

    def approx_count_distinct(*columns: str) -> Column:
        sketch = theta_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS)
        return theta_sketch_estimate(sketch)

    return (
        scrapes.filter(all_not_null(OFFER_KEY))
        .groupBy("competitor", month_start("date_order").alias("year_month"))
        .agg(
            count("*").alias("scrape_count"),
            approx_count_distinct("prod_id").alias("product_count"),
            approx_count_distinct(*DAY_KEY).alias("product_day_count"),
        )
    )


def _with_outlier_side(offers: DataFrame) -> DataFrame:
    price = col("competitor_price")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = percentile(price, list(QUARTILES.values())).over(
        Window.partitionBy(PAIR_KEY)
    )
    cutoff = WHISKER_IQR_MULTIPLIER * (q3 - q1) + TOLERANCE
    return (
        offers.withColumn("quartiles", quartiles)
        .withColumns({name: col("quartiles")[i] for i, name in enumerate(QUARTILES)})
        .withColumn(
            "side", when(q1 - price > cutoff, "low").when(price - q3 > cutoff, "high")
        )
    )


def _build_kernels(offers: DataFrame) -> DataFrame:
    """Return one row per distinct price for each product and competitor with two or more offers."""
    price = col("competitor_price")
    day_count = col("days")
    n = col("n")
    by_pair = Window.partitionBy(PAIR_KEY)
    by_product = Window.partitionBy("prod_id")
    return (
        offers.groupBy(*PAIR_KEY, price)
        .agg(count("*").alias("days"))
        .withColumns(
            {
                "n": F.sum(day_count).over(by_pair),
                "mean": F.sum(price * day_count).over(by_pair)
                / F.sum(day_count).over(by_pair),
                "hinges": percentile(price, [0.25, 0.75], day_count).over(by_pair),
                "is_lowest": price == F.min(price).over(by_pair),
                "grid_low": F.min(price).over(by_product),
                "grid_high": F.max(price).over(by_product),
            }
        )
        .filter(n >= 2)
        .withColumn(
            "variance",
            F.sum(day_count * (price - col("mean")) ** 2).over(by_pair) / (n - 1),
        )
        .withColumns({"share": day_count / n, "bandwidth": _bandwidth()})
    )


def _bandwidth() -> Column:
    """Apply Silverman's rule of thumb, with fallback scales for constant prices or a zero IQR."""
    price = col("competitor_price")
    n = col("n")
    stddev = sqrt("variance")
    iqr = col("hinges")[1] - col("hinges")[0]
    is_constant = col("days") == n
    scale = (
        when(is_constant, when(price == 0, 1.0).otherwise(F.abs(price)))
        .when(iqr < TOLERANCE, stddev)
        .otherwise(least(stddev, iqr / 1.34))
    )
    return 0.9 * scale * n**-0.2
