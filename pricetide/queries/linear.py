"""The linear demand baseline, and other closed-form or single-parameter models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.functions.numeric import mean_non_null
from pricetide.models import linear
from pricetide.models.elasticity import fit_elasticities
from pricetide.models.metrics import compute_error_metrics
from pricetide.operators.features import (
    SplitConfig,
    filter_model_rows,
    assign_train_test_split,
)
from pricetide.operators.previews import get_earliest_days
from pricetide.operators.reshape import unpivot_predictions
from pricetide.plans import demand
from pricetide.queries.shop import ShopDataset, open_store
from pricetide.schemas import COMPETITOR_COLUMNS, DAY_KEY
from pricetide.sources.results import read_results, write_results


def linear_demand_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Regress quantity on price per product, then write and return the test set predictions."""
    return demand.run_linear(
        open_store(spark, output), ShopDataset(spark, folder).features(), split
    )


def linear_coefficients(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each product's baseline coefficient for later scoring."""
    return demand.store_coefficients(
        open_store(spark, output), ShopDataset(spark, folder).features()
    )


def linear_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's baseline error metrics on the test set."""
    return compute_error_metrics(_compute_baseline_results(spark, folder), "prod_id")


def predictions_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's first ten baseline predictions with the actual quantities."""
    predictions = _compute_baseline_results(spark, folder)
    return get_earliest_days(predictions.select(*DAY_KEY, "price", "y_test", "y_pred"))


def prediction_series_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the baseline's result files, and read them back as actual and predicted series."""
    store = open_store(spark, output)
    write_results(
        store, demand.LINEAR_MODEL_NAME, _compute_baseline_results(spark, folder)
    )
    return unpivot_predictions(read_results(store))


def multiple_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear model per product on own price, mean competitor price and lag-1 quantity."""
    features = {
        "price": col("price"),
        "rival": mean_non_null(COMPETITOR_COLUMNS),
        "lag": col("qty_lag_1"),
    }
    return linear.fit_multiple(
        assign_train_test_split(ShopDataset(spark, folder).features()), features
    )


def linear_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a walk-forward backtest of the baseline, predicting each month from all prior months."""
    return linear.backtest_baseline(
        filter_model_rows(ShopDataset(spark, folder).features())
    )


def price_elasticity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's price elasticity with a log-linear count model."""
    return fit_elasticities(ShopDataset(spark, folder).daily())


def _compute_baseline_results(spark: SparkSession, folder: str) -> DataFrame:
    return linear.get_test_predictions(
        linear.fit_baseline(
            assign_train_test_split(ShopDataset(spark, folder).features())
        )
    )
