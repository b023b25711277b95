"""Jobs that train demand models on daily sales and offers, and write results and error metrics.

``features`` is always the output of ``prepare_features``. Every job publishes its models, results
and reports in one atomic commit, so readers never see mixed output from different runs.
"""

import logging
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricetide.models import boosted, linear
from pricetide.models.boosted import MODEL_SIZE_PARAMS, SEED, ParamGrid
from pricetide.models.metrics import compute_error_metrics
from pricetide.models.pooled import PooledModel
from pricetide.models.trees import BoostingSettings
from pricetide.operators.features import (
    TARGET,
    FeatureSet,
    SplitConfig,
    build_calendar_encoding,
    filled_split_rows,
    is_training,
    prepare_features,
    assign_train_test_split,
)
from pricetide.operators.offers import join_offers, filter_immediate_payment
from pricetide.operators.reshape import union_by_name
from pricetide.plans import warehouse
from pricetide.plans.stages import StagingStore, run_stages
from pricetide.runtime import materialize, run_concurrently
from pricetide.schemas import DAY_KEY
from pricetide.sources.results import read_results, write_results
from pricetide.sources.store import TableStore

log = logging.getLogger(__name__)

# Model identifiers in stored results: multiple linear regression and gradient-boosted regression.
LINEAR_MODEL_NAME = "MLR"
BOOSTED_MODEL_NAME = "GBR"

FEATURES_TABLE = "prepared_features"
COEFFICIENTS_TABLE = "linear_coefficients"
LINEAR_REPORT_TABLE = "linear_report"
GRID_SCORES_TABLE = "boosted_grid_scores"
BOOSTED_MODELS_TABLE = "boosted_models"
IMPORTANCES_TABLE = "boosted_feature_importance"
CALENDAR_ENCODING_TABLE = "calendar_codes"
KNOWN_DAYS_TABLE = "boosted_known_days"
COMPETITORS_METADATA_KEY = "boosted_models.competitors"
BOOSTED_REPORT_TABLE = "boosted_report"
MODEL_ERRORS_TABLE = "model_errors"
POOLED_MODEL_TABLE = "pooled_model"
POOLED_PREDICTIONS_TABLE = "pooled_predictions"
POOLED_REPORT_TABLE = "pooled_report"


def run_linear(
    store: TableStore, features: DataFrame, split: SplitConfig = SplitConfig()
) -> DataFrame:
    """Fit the linear baseline for each product, then write and return its test predictions.

    Also stores the coefficients and writes per-product error metrics to ``linear_report``.
    """
    baseline = materialize(
        linear.fit_baseline(assign_train_test_split(features, split))
    )
    with store.transaction():
        coefficients = store.replace(
            COEFFICIENTS_TABLE, linear.get_coefficients(baseline)
        )
        results = write_results(
            store,
            LINEAR_MODEL_NAME,
            linear.get_test_predictions(baseline),
            split.offer_columns,
        )
        store.replace(LINEAR_REPORT_TABLE, _with_errors(coefficients, results))
    return results


def store_coefficients(
    store: TableStore, features: DataFrame, split: SplitConfig = SplitConfig()
) -> DataFrame:
    """Fit the baseline for every product and store only its coefficients, for later scoring."""
    baseline = linear.fit_baseline(assign_train_test_split(features, split))
    return store.replace(COEFFICIENTS_TABLE, linear.get_coefficients(baseline))


def store_calendar_encoding(store: TableStore, daily_df: DataFrame) -> DataFrame:
    """Store each product's weekday and month encodings for scoring future dates."""
    return store.replace(CALENDAR_ENCODING_TABLE, build_calendar_encoding(daily_df))


def run_boosted(
    store: TableStore,
    features: DataFrame,
    grid: ParamGrid = ParamGrid(),
    seed: int = SEED,
    split: SplitConfig = SplitConfig(),
    feature_set: FeatureSet = FeatureSet(),
) -> DataFrame:
    """Tune and refit each product's boosted model, then write and return its test predictions.

    Also stores the grid search scores, models, scoring metadata and feature importances, and
    writes each product's best hyperparameters and error metrics to ``boosted_report``.
    """
    features = materialize(features)
    split_df = materialize(filled_split_rows(features, split))
    with store.transaction():
        _tune(store, feature_set.narrow(split_df), grid, seed)
        _refit(store, feature_set.narrow(split_df), seed)
        return _score_boosted(store, features, split_df, split)


def run_both_models(
    store: TableStore,
    features: DataFrame,
    source: str,
    grid: ParamGrid = ParamGrid(),
    seed: int = SEED,
    split: SplitConfig = SplitConfig(),
    feature_set: FeatureSet = FeatureSet(),
) -> DataFrame:
    """Run the baseline and boosted jobs on the same split and return the error metrics of both.

    ``source`` identifies the origin of the features, and ``feature_set`` applies only to the
    boosted model. If the job is interrupted, readers still see the previous run, and rerunning
    with the same source and settings resumes after the last completed stage.
    """
    staging_store = StagingStore(store)

    @cache
    def get_split_df() -> DataFrame:
        return materialize(filled_split_rows(staging_store.read(FEATURES_TABLE), split))

    def compare_and_publish() -> None:
        reports = union_by_name(
            staging_store.read(report_table)
            .dropna(subset="n_test")
            .withColumn("model", lit(model_name))
            for model_name, report_table in (
                (LINEAR_MODEL_NAME, LINEAR_REPORT_TABLE),
                (BOOSTED_MODEL_NAME, BOOSTED_REPORT_TABLE),
            )
        )
        metrics = reports.drop("n_train").join(
            staging_store.read(COEFFICIENTS_TABLE), "prod_id"
        )
        columns = ["prod_id", "model", "n_train", "n_test", "mae", "mse"]
        staging_store.replace(MODEL_ERRORS_TABLE, metrics.select(columns))
        store.publish_pending()

    run_stages(
        store,
        f"both models from {source}: {grid}, seed {seed}, {split}, {feature_set}",
        {
            "features": lambda: staging_store.replace(FEATURES_TABLE, features),
            "baseline": lambda: run_linear(
                staging_store, staging_store.read(FEATURES_TABLE), split
            ),
            "tuning": lambda: _tune(
                staging_store, feature_set.narrow(get_split_df()), grid, seed
            ),
            "refit": lambda: _refit(
                staging_store, feature_set.narrow(get_split_df()), seed
            ),
            "scoring": lambda: _score_boosted(
                staging_store, staging_store.read(FEATURES_TABLE), get_split_df(), split
            ),
            "errors": compare_and_publish,
        },
    )
    return store.read(MODEL_ERRORS_TABLE)


def run_from_files(
    store: TableStore,
    sales_folder: str,
    prices_folder: str,
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Run the baseline end to end from two CSV folders and return the stored predictions.

    Also stores the parsed tables, their rejected lines, the daily sales and the features.
    If the job is interrupted, rerunning it resumes at the first incomplete stage.
    """

    def build_features() -> None:
        daily_df = store.read(warehouse.DAILY_SALES_TABLE)
        scrapes = store.read(warehouse.SCRAPES_TABLE)
        master = join_offers(
            daily_df, filter_immediate_payment(scrapes), split.competitors
        )
        store.replace(FEATURES_TABLE, prepare_features(master))

    run_stages(
        store,
        f"baseline from {sales_folder} and {prices_folder}: {split}",
        {
            "load": lambda: warehouse.store_files(store, sales_folder, prices_folder),
            "daily sales": lambda: warehouse.store_daily_sales(
                store, store.read(warehouse.SALES_TABLE)
            ),
            "features": build_features,
            "baseline": lambda: run_linear(store, store.read(FEATURES_TABLE), split),
        },
    )
    return read_results(store, LINEAR_MODEL_NAME).select(
        *DAY_KEY, "price", "y_test", "y_pred"
    )


def run_pooled(
    store: TableStore,
    features: DataFrame,
    settings: BoostingSettings = BoostingSettings(sample_features=False),
    seed: int = SEED,
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Fit and store a single boosted model across all products, and return its test predictions.

    Overall error metrics are logged and stored in ``pooled_report``.
    """
    split_df = materialize(filled_split_rows(features, split))
    test_df = split_df.filter(~is_training()).withColumn("y_test", col(TARGET))
    with store.transaction():
        if split_df.isEmpty():
            store.drop(POOLED_MODEL_TABLE)
            scored_df = test_df.withColumn("y_pred", lit(None).cast("double"))
        else:
            model = PooledModel.fit(
                split_df.filter(is_training()), split.offer_columns, settings, seed
            )
            store.replace_files(POOLED_MODEL_TABLE, model.save)
            scored_df = model.predict(test_df)
        predictions = store.replace(
            POOLED_PREDICTIONS_TABLE, scored_df.select(*DAY_KEY, "y_test", "y_pred")
        )
        report = store.replace(POOLED_REPORT_TABLE, compute_error_metrics(predictions))
    log.info("pooled model: %s", report.first().asDict())
    return predictions


def load_pooled_model(store: TableStore) -> PooledModel:
    """Load the model saved by ``run_pooled``."""
    return PooledModel.load(store.spark, store.location(POOLED_MODEL_TABLE))


def _tune(store: TableStore, split_df: DataFrame, grid: ParamGrid, seed: int) -> None:
    store.replace(GRID_SCORES_TABLE, boosted.tune(split_df, grid, seed))


def _refit(store: TableStore, split_df: DataFrame, seed: int) -> None:
    store.replace(
        BOOSTED_MODELS_TABLE,
        boosted.fit(split_df, seed=seed, grid_scores=store.read(GRID_SCORES_TABLE)),
    )


def _score_boosted(
    store: TableStore, features: DataFrame, split_df: DataFrame, split: SplitConfig
) -> DataFrame:
    models = store.read(BOOSTED_MODELS_TABLE)
    predictions = boosted.predict_test_rows(split_df, models)
    store.set_note(COMPETITORS_METADATA_KEY, split.competitors)
    results, *_ = run_concurrently(
        store.spark,
        [
            lambda: write_results(
                store, BOOSTED_MODEL_NAME, predictions, split.offer_columns
            ),
            lambda: store.replace(
                IMPORTANCES_TABLE, boosted.feature_importances(models)
            ),
            lambda: store_calendar_encoding(store, features),
            lambda: store.replace(KNOWN_DAYS_TABLE, features.select(DAY_KEY)),
        ],
    )
    store.replace(
        BOOSTED_REPORT_TABLE,
        _with_errors(models.select("prod_id", *MODEL_SIZE_PARAMS), results),
    )
    return results


def _with_errors(products: DataFrame, results: DataFrame) -> DataFrame:
    return products.join(compute_error_metrics(results, "prod_id"), "prod_id", "left")
