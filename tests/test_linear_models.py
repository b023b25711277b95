import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from pricetide.models import linear
from pricetide.models.elasticity import fit_elasticities
from pricetide.models.metrics import compute_error_metrics
from tests.comparison import collect_sorted_rows


def test_error_metrics_average_over_days_and_are_null_without_predictions(spark):
    predictions_df = spark.createDataFrame(
        [("P1", 10.0, 7.0), ("P1", 4.0, 5.0), ("P2", 1.0, None)],
        ["prod_id", "y_test", "y_pred"],
    )
    assert collect_sorted_rows(compute_error_metrics(predictions_df, "prod_id")) == [
        ("P1", 2, 2.0, 5.0),
        ("P2", 1, None, None),
    ]


@pytest.mark.parametrize("width", [1, 5])
def test_multiple_regression_matches_numpy_for_any_feature_count(spark, width):
    rng = np.random.default_rng(width)
    feature_names = [f"x{index}" for index in range(width)]
    x = rng.normal(10, 2, (30, width))
    y = rng.normal(5, 1, 30)
    input_pdf = pd.DataFrame(x, columns=feature_names).assign(
        prod_id="P1", qty_order=y, n_train=24, split_set=["train"] * 24 + ["test"] * 6
    )
    fit_df = linear.fit_multiple(
        spark.createDataFrame(input_pdf), {name: col(name) for name in feature_names}
    )
    weights = np.linalg.lstsq(x[:24], y[:24])[0]
    assert fit_df.first()[2:] == pytest.approx(
        (*weights, np.mean((y[24:] - x[24:] @ weights) ** 2))
    )


def assert_likelihood_is_maximal(daily_df) -> pd.DataFrame:
    """Assert that both score equations hold for every eligible product, and return the fits."""
    fits_pdf = fit_elasticities(daily_df).toPandas().set_index("prod_id")
    valid_df = daily_df.where("qty_order > 0 AND price > 0").select(
        "prod_id", "qty_order", "price"
    )
    eligible_products = {
        product: sales_pdf
        for product, sales_pdf in valid_df.toPandas().groupby("prod_id")
        if len(sales_pdf) >= 10 and np.ptp(sales_pdf["price"]) > 1e-6
    }
    assert set(fits_pdf.index) == set(eligible_products)
    for product, sales_pdf in eligible_products.items():
        fit = fits_pdf.loc[product]
        quantity = sales_pdf["qty_order"]
        log_ratio = np.log(sales_pdf["price"] / fit.ref_price)
        residuals = (
            quantity - fit.base_qty * np.exp(fit.elasticity * log_ratio)
        ) / quantity.sum()
        assert fit.day_count == len(sales_pdf)
        assert log_ratio.mean() == pytest.approx(0, abs=1e-12)
        assert [
            residuals.sum(),
            residuals @ log_ratio / np.ptp(log_ratio),
        ] == pytest.approx([0, 0], abs=1e-8)
    return fits_pdf


def test_elasticities_of_realistic_sales_maximise_the_likelihood(sample_shop):
    assert assert_likelihood_is_maximal(sample_shop.daily())["elasticity"].median() < 0


def test_elasticities_converge_on_extreme_series(spark):
    prices = np.linspace(5, 20, 12)
    series = {
        "exact": (prices, 1e4 * prices**-2.5),
        "one cheap day sells all": ([1.0] + [100.0] * 300, [1e9] + [0.5] * 300),
        "one dear day sells little": ([1e6] + [1.0] * 20, [1e-6] + [50.0] * 20),
        "a cent apart": ([999.99, 1000.0] * 6, [9.0, 3.0] * 6),
        "never repriced": ([4.0] * 12, prices),
    }
    daily_pdf = pd.concat(
        pd.DataFrame({"prod_id": name, "price": x, "qty_order": y})
        for name, (x, y) in series.items()
    )
    fits_pdf = assert_likelihood_is_maximal(spark.createDataFrame(daily_pdf))
    assert fits_pdf.loc["exact", "elasticity"] == pytest.approx(-2.5)
