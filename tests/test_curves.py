"""Test smoothers, density estimates and sketches against NumPy reference computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, count_distinct, trunc

from pricetide.operators import distributions
from pricetide.schemas import OFFER_KEY, PAIR_KEY
from tests.comparison import assert_same_rows


def fit_curves_by_product(spark, smoother, **series) -> dict[str, pd.DataFrame]:
    points_pdf = pd.concat(
        pd.DataFrame({"prod_id": name, "x": x, "y": y})
        for name, (x, y) in series.items()
    )
    fitted_pdf = (
        smoother(spark.createDataFrame(points_pdf)).toPandas().sort_values("grid_no")
    )
    return dict(iter(fitted_pdf.groupby("prod_id")))


def test_density_far_from_grid_bounds_integrates_to_one(spark):
    prices = [("P1", "C1", 95.0 + day % 11) for day in range(60)]
    prices += [("P1", "lowest", 50.0), ("P1", "highest", 150.0)]
    offers_df = spark.createDataFrame(
        prices, ["prod_id", "competitor", "competitor_price"]
    )
    curve_pdf = (
        distributions.estimate_densities(offers_df).toPandas().sort_values("grid_no")
    )
    assert set(curve_pdf["competitor"]) == {"C1"}
    assert np.trapezoid(curve_pdf["density"], curve_pdf["grid_price"]) == pytest.approx(
        1
    )


def test_approx_quartiles_are_observed_prices_within_one_percent_rank_error(
    sample_shop,
):
    scrapes_df = sample_shop.scrapes()
    groups = scrapes_df.where("pay_type = 2").dropna().toPandas().groupby(PAIR_KEY)
    quartile_rows = distributions.compute_approx_quartiles(
        scrapes_df.repartition(5)
    ).collect()
    assert len(quartile_rows) == groups.ngroups
    for row in quartile_rows:
        prices = groups.get_group((row.prod_id, row.competitor))[
            "competitor_price"
        ].to_numpy()
        assert (row.n, row.min_price, row.max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for name, quantile in distributions.QUARTILES.items():
            assert row[name] in prices
            assert (prices < row[name]).sum() <= (quantile + 0.01) * row.n + 1
            assert (prices <= row[name]).sum() >= (quantile - 0.01) * row.n - 1


def test_approx_coverage_is_exact_for_small_groups(awkward_shop):
    exact_df = (
        awkward_shop.scrapes()
        .dropna(subset=OFFER_KEY)
        .groupBy("competitor", trunc("date_order", "month").alias("year_month"))
        .agg(
            count("*").alias("scrape_count"),
            count_distinct("prod_id").alias("product_count"),
            count_distinct("prod_id", "date_order").alias("product_day_count"),
        )
    )
    assert_same_rows(
        distributions.compute_approx_scrape_coverage(awkward_shop.scrapes()), exact_df
    )


def test_approx_coverage_is_close_for_large_groups_and_ignores_duplicates(spark):
    scrapes_df = spark.range(200_000, numPartitions=1).selectExpr(
        "concat('P', id div 4) AS prod_id",
        "date_add('2024-01-01', int(id % 4)) AS date_order",
        "'C1' AS competitor",
    )
    coverage = distributions.compute_approx_scrape_coverage(scrapes_df).first()
    coverage_with_duplicates = distributions.compute_approx_scrape_coverage(
        scrapes_df.union(scrapes_df).repartition(7)
    ).first()
    assert coverage[3:] == pytest.approx((50_000, 200_000), rel=0.03)
    assert coverage_with_duplicates[3:] == coverage[3:]
