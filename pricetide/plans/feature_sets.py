"""Compare how well different feature sets predict each product's demand."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sort_array, when

from pricetide.models import boosted, linear
from pricetide.models.boosted import MIN_TRAINING_ROWS, SEED, ParamGrid
from pricetide.operators.features import (
    TARGET,
    FeatureSet,
    SplitConfig,
    filled_split_rows,
    is_training,
)
from pricetide.operators.reshape import union_by_name
from pricetide.plans.demand import BOOSTED_MODEL_NAME, LINEAR_MODEL_NAME
from pricetide.runtime import materialize, run_concurrently
from pricetide.schemas import COMPETITOR_COLUMNS

FEATURE_SETS = {
    "all": FeatureSet(),
    "price_only": FeatureSet(keep=("price",)),
    "no_competitors": FeatureSet(keep=("price",), drop=COMPETITOR_COLUMNS),
}


def compare_feature_sets(
    features: DataFrame,
    feature_sets: Mapping[str, FeatureSet] = FEATURE_SETS,
    grid: ParamGrid = ParamGrid(),
    seed: int = SEED,
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Return train and test errors of linear and tuned boosted models per product and feature set.

    All feature sets share the same split, and tuning uses only training rows. The ``features``
    output column lists the features each model used: those in its set that are not null for the
    product.
    """
    split_df = filled_split_rows(features, split).filter(
        col("n_train") >= MIN_TRAINING_ROWS
    )
    split_df = materialize(split_df)

    def evaluate_feature_set(name: str) -> DataFrame:
        selected_df = feature_sets[name].narrow(split_df)
        grid_scores = boosted.tune(selected_df, grid, seed)
        models = materialize(
            boosted.fit(selected_df, seed=seed, grid_scores=grid_scores)
        )
        linear_errors = _compute_errors(
            linear.fit_least_squares(selected_df), name, LINEAR_MODEL_NAME, "features"
        )
        boosted_errors = _compute_errors(
            boosted.predict(selected_df, models), name, BOOSTED_MODEL_NAME
        )
        model_features = models.select("prod_id", "features")
        return linear_errors.unionByName(boosted_errors.join(model_features, "prod_id"))

    trials = run_concurrently(
        split_df.sparkSession,
        [partial(evaluate_feature_set, name) for name in feature_sets],
    )
    return union_by_name(trials).withColumn("features", sort_array("features"))


def _compute_errors(
    predictions: DataFrame, feature_set_name: str, model_name: str, *extra_keys: str
) -> DataFrame:
    residual = col(TARGET) - col("y_pred")
    id_columns = lit(feature_set_name).alias("feature_set"), lit(model_name).alias(
        "model"
    )
    return predictions.groupBy("prod_id", *id_columns, *extra_keys).agg(
        avg(when(is_training(), residual * residual)).alias("train_mse"),
        avg(when(~is_training(), residual * residual)).alias("test_mse"),
        avg(when(~is_training(), F.abs(residual))).alias("test_mae"),
    )
