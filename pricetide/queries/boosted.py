"""Gradient-boosted demand models: tuning, predictions, feature importance and price scenarios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.numeric import count_non_null
from pricetide.models import boosted
from pricetide.models.boosted import SEED, ParamGrid
from pricetide.models.trees import BoostingSettings
from pricetide.operators.features import (
    FeatureSet,
    SplitConfig,
    feature_columns,
    filled_split_rows,
    is_training,
    prepare_extended_features,
    prepare_features,
)
from pricetide.operators.offers import (
    join_offers,
    get_listed_competitors,
    filter_by_product_list,
)
from pricetide.plans import demand, feeds, refits, scoring
from pricetide.plans.feature_sets import FEATURE_SETS, compare_feature_sets
from pricetide.queries.shop import ShopDataset, open_store
from pricetide.runtime import materialize
from pricetide.schemas import COMPETITORS, DAY_KEY


def boosted_demand_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    grid: ParamGrid = ParamGrid(),
    seed: int = SEED,
) -> DataFrame:
    """Tune and refit each product's model, then write and return its test set predictions."""
    return demand.run_boosted(
        open_store(spark, output), ShopDataset(spark, folder).features(), grid, seed
    )


def demand_models_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the baseline and boosted models as one restartable job, and compare error metrics."""
    features = ShopDataset(spark, folder).features()
    return demand.run_both_models(open_store(spark, output), features, source=folder)


def boosted_grid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's five-fold cross-validation scores over tree count and depth."""
    return boosted.tune(_load_split_rows(spark, folder))


def boosted_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features of each product's tuned model by importance."""
    split_df = materialize(_load_split_rows(spark, folder))
    return boosted.feature_importances(
        boosted.fit(split_df, grid_scores=boosted.tune(split_df))
    )


def boosted_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's training and test error by tree count, to diagnose overfitting."""
    return boosted.learning_curves(_load_split_rows(spark, folder))


def boosted_pooled_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return test set predictions of one model for all products, including short histories."""
    return demand.run_pooled(
        open_store(spark, output), ShopDataset(spark, folder).features()
    )


def boosted_extended_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return test set predictions using lead product prices and longer lags as extra features."""
    master = materialize(ShopDataset(spark, folder).master())
    split_df = materialize(filled_split_rows(prepare_extended_features(master)))
    feature_count = count_non_null(feature_columns(split_df)).alias("feature_count")
    predictions = boosted.predict_test_rows(split_df, boosted.fit(split_df))
    return predictions.select(*DAY_KEY, feature_count, "y_test", "y_pred")


def boosted_price_scenarios(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict quantity and revenue with stored models at prices around those in the test set."""
    split_df = materialize(_load_split_rows(spark, folder))
    store = open_store(spark, output)
    scoring.store_scenario_models(
        store, split_df, BoostingSettings(sample_features=False)
    )
    return scoring.score_price_scenarios(store, split_df.filter(~is_training()))


def boosted_new_days(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each new sales day in the feeds, with a prediction or the reason it was not scored.

    Uses the tuned models in ``output``. If there are none, fits them on the full history first.
    """
    shop = ShopDataset(spark, folder)
    store = open_store(spark, output)
    history = prepare_features(feeds.init_master(store, shop.sales(), shop.scrapes()))
    if demand.BOOSTED_MODELS_TABLE not in store.names():
        demand.run_boosted(store, history, split=SplitConfig(fraction=1.0))
    feeds.merge_both_feeds(store, shop.table("sales_feed"), shop.table("price_feed"))
    master = feeds.read_master(store, scoring.get_fitted_competitors(store))
    return scoring.score_new_days(store, master)


def refit_chosen_products(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    products: Sequence[str] | None = None,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Merge the feeds, refit the selected products and return both models' stored results.

    ``products`` defaults to the products that have a new sales day in the sales feed.
    """
    shop = ShopDataset(spark, folder)
    store = open_store(spark, output)
    initial_master = feeds.init_master(store, shop.sales(), shop.scrapes())
    demand.run_both_models(store, prepare_features(initial_master), folder, grid)
    feeds.merge_both_feeds(store, shop.table("sales_feed"), shop.table("price_feed"))
    updated_master = feeds.read_master(store)
    if products is None:
        products_to_refit = updated_master.join(initial_master, DAY_KEY, "left_anti")
    else:
        products_to_refit = spark.createDataFrame(products, "string").toDF("prod_id")
    refits.refit_products(
        store, prepare_features(updated_master), products_to_refit, grid
    )
    return refits.read_results_after_refit(store)


def demand_feature_sets(
    spark: SparkSession,
    folder: str,
    feature_sets: Mapping[str, FeatureSet] = FEATURE_SETS,
) -> DataFrame:
    """Return both models' error metrics per product and feature set."""
    return compare_feature_sets(ShopDataset(spark, folder).features(), feature_sets)


def listed_demand_models(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run both models on each listed product and its configured competitors; return error metrics.

    Predictions, models and feature importances are stored as in ``demand_models_run``.
    """
    shop = ShopDataset(spark, folder)
    store = open_store(spark, output)
    product_list = shop.table("product_list")
    split = SplitConfig(competitors=get_listed_competitors(product_list) or COMPETITORS)
    daily, offers = filter_by_product_list(shop.daily(), shop.offers(), product_list)
    features = prepare_features(join_offers(daily, offers, split.competitors))
    return demand.run_both_models(
        store, features, f"the product list of {folder}", split=split
    )


def _load_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return filled_split_rows(ShopDataset(spark, folder).features())
