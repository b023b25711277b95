"""A gradient-boosted demand model per product: tuning, training, scoring and feature importance.

A product has at most one feature row per day, so Spark collects them into one row of arrays. It
then explodes those rows into fit inputs, one per depth and fold, selects the best hyperparameters,
and stores the fitted models as table rows. Only tree building and traversal run in numpy.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
)

from pricetide.models.trees import (
    BoostingSettings,
    Ensemble,
    TrainingSet,
    fit_ensembles,
)
from pricetide.operators.features import TARGET, feature_columns, is_training
from pricetide.runtime import repartition_across_cores, repartition_for_large_tasks
from pricetide.schemas import DAY_KEY

MIN_TRAINING_ROWS = 10
SEED = 5
FIT_BATCH_SIZE = 400

# Limit precision so that run-to-run floating-point noise in distributed sums cannot change a split.
FEATURE_TYPE = "float"
TARGET_DECIMALS = 9

MODEL_SIZE_PARAMS = ["n_estimators", "max_depth"]
TREE_FIELDS = ["feature", "threshold", "gain", "leaf"]
MODEL_SCHEMA = (
    "prod_id string, n_estimators int, max_depth int, features array<string>, "
    "feature_gains array<double>, base double, "
    "feature array<int>, threshold array<double>, gain array<double>, leaf array<double>"
)
FOLD_SCHEMA = "prod_id string, depths array<int>, r2 array<double>"
CURVE_SCHEMA = "prod_id string, train_mse array<double>, test_mse array<double>"


@dataclass(frozen=True)
class ParamGrid:
    """The hyperparameter search grid. ``shared`` holds the settings common to all candidates."""

    n_estimators: tuple[int, ...] = (50, 100, 300, 500)
    max_depths: tuple[int, ...] = (2, 3, 4)
    folds: int = 5
    shared: BoostingSettings = BoostingSettings(subsample=0.8, min_leaf=50)

    def __post_init__(self):
        if min(self.n_estimators, default=0) < 1 or min(self.max_depths, default=0) < 1:
            raise ValueError("a grid needs positive tree counts and depths")
        if not 2 <= self.folds <= MIN_TRAINING_ROWS:
            raise ValueError(
                f"the number of folds must be from 2 to {MIN_TRAINING_ROWS}"
            )


def tune(rows: DataFrame, grid: ParamGrid = ParamGrid(), seed: int = SEED) -> DataFrame:
    """Run a cross-validated grid search on each product's training rows.

    Folds are contiguous ranges in ``split_rank`` order. Returns the mean and standard deviation
    of R-squared across folds. ``is_best`` flags each product's best candidate; ties are broken
    by smaller depth, then by fewer trees.

    Two exact optimizations avoid most of the work: smaller tree counts are scored from the largest
    model's staged predictions, and depths that are unreachable given ``min_leaf`` share one fit.
    """
    tree_counts = sorted(set(grid.n_estimators))
    depths = lit(sorted(set(grid.max_depths)))

    def cap_depth(depth: Column) -> Column:
        return least(depth, _reachable_depth(grid))

    def fold_start(fold: Column) -> Column:
        n_train = col("n_train")
        return fold * floor(n_train / grid.folds) + least(fold, n_train % grid.folds)

    def score_fold(row, fitted: _Fit) -> tuple:
        actual = fitted.y[~fitted.is_training]
        if np.ptp(actual) == 0:
            return row.prod_id, row.depths, np.zeros(len(tree_counts))
        normalized_mse = (
            fitted.staged_mse(~fitted.is_training, tree_counts) / actual.var()
        )
        return row.prod_id, row.depths, 1 - normalized_mse

    features = feature_columns(rows)
    by_depth = (
        _collect_product_arrays(rows.where(is_training()), features, seed)
        .withColumn("n_estimators", lit(tree_counts[-1]))
        .withColumn("max_depth", explode(array_distinct(transform(depths, cap_depth))))
        .withColumn(
            "depths", F.filter(depths, lambda d: cap_depth(d) == col("max_depth"))
        )
    )
    fit_inputs = (
        _sort_by_size(repartition_for_large_tasks(by_depth, "prod_id", "max_depth"))
        .withColumn("fold", explode(sequence(lit(0), lit(grid.folds - 1))))
        .withColumn("held_from", fold_start(col("fold")))
        .withColumn("held_to", fold_start(col("fold") + 1))
    )
    per_tree_count = inline(arrays_zip(lit(tree_counts), "r2")).alias(
        "n_estimators", "r2"
    )
    rank_window = Window.partitionBy("prod_id").orderBy(
        desc("mean_r2"), "max_depth", "n_estimators"
    )
    return (
        _run_fits(fit_inputs, features, grid.shared, score_fold, FOLD_SCHEMA)
        .select("prod_id", explode("depths").alias("max_depth"), "r2")
        .select("prod_id", "max_depth", per_tree_count)
        .groupBy("prod_id", *MODEL_SIZE_PARAMS)
        .agg(avg("r2").alias("mean_r2"), stddev_pop("r2").alias("std_r2"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def fit(
    rows: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = SEED,
    grid_scores: DataFrame | None = None,
) -> DataFrame:
    """Fit each product's model on its training rows, and return one row per model.

    If ``grid_scores`` is given, each product uses the tree count and depth of its best candidate.
    ``features`` lists the columns that the model uses: those without a null for that product.
    """

    def to_model_row(row, fitted: _Fit) -> tuple:
        tree_arrays = {
            field: getattr(fitted.model, field).ravel() for field in TREE_FIELDS
        }
        n_features = len(fitted.features)
        gains = np.bincount(tree_arrays["feature"], tree_arrays["gain"], n_features)[
            :n_features
        ]
        size_params = row.n_estimators, row.max_depth
        return (
            row.prod_id,
            *size_params,
            fitted.features,
            gains,
            fitted.model.base,
            *tree_arrays.values(),
        )

    features = feature_columns(rows)
    products = _collect_product_arrays(rows.where(is_training()), features, seed)
    if grid_scores is None:
        fit_inputs = _with_size_params(products, settings)
    else:
        fit_inputs = products.join(
            grid_scores.where("is_best").select("prod_id", *MODEL_SIZE_PARAMS),
            "prod_id",
        )
    fit_inputs = _sort_by_size(repartition_for_large_tasks(fit_inputs, "prod_id"))
    return _run_fits(fit_inputs, features, settings, to_model_row, MODEL_SCHEMA)


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``y_pred`` to the rows of the products that have a model.

    A product's rows, a few per day at most, are collected into an array before the join to avoid
    duplicating its model for every row. Null feature values are treated as lower than any other.
    """
    features = feature_columns(rows)

    @pandas_udf("array<double>")
    def predict_udf(model_rows: pd.DataFrame, matrices: pd.Series) -> pd.Series:
        predictions = []
        for row, matrix in zip(model_rows.itertuples(), matrices):
            tree_arrays = [
                getattr(row, field).reshape(row.n_estimators, -1)
                for field in TREE_FIELDS
            ]
            x = matrix.reshape(-1, len(features))[
                :, list(map(features.index, row.features))
            ]
            stages = Ensemble(row.base, *tree_arrays).predict_in_stages(
                _ensure_feature_column(x)
            )
            predictions.append(stages[-1].copy())
        return pd.Series(predictions)

    day_struct = struct(
        struct(*rows.columns).alias("row"), _feature_values(features).alias("x")
    )
    model_struct = struct("n_estimators", "features", "base", *TREE_FIELDS)
    # Force a sort-merge join: Spark underestimates array column sizes and could broadcast either side.
    return (
        repartition_across_cores(rows, "prod_id")
        .groupBy("prod_id")
        .agg(collect_list(day_struct).alias("days"))
        .join(models.hint("merge"), "prod_id")
        .select(
            col("days.row"),
            predict_udf(model_struct, flatten("days.x")).alias("y_pred"),
        )
        .select(inline(arrays_zip("row", "y_pred")))
        .select("row.*", "y_pred")
    )


def predict_test_rows(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Return the test rows with ``y_pred`` and ``y_test`` added."""
    return predict(rows.where(~is_training()), models).withColumn("y_test", col(TARGET))


def predict_price_scenarios(
    rows: DataFrame, models: DataFrame, percentages: Sequence[int]
) -> DataFrame:
    """Predict quantity and revenue at each given percentage of the actual daily price."""
    scenarios = rows.withColumn(
        "price_pct", explode(lit(list(percentages)))
    ).withColumn("price", col("price") * col("price_pct") / 100)
    return predict(scenarios, models).select(
        *DAY_KEY,
        "price_pct",
        col("price").alias("scenario_price"),
        "y_pred",
        (col("y_pred") * col("price")).alias("revenue_pred"),
    )


def feature_importances(models: DataFrame) -> DataFrame:
    """Return each feature's share of the total gain (squared-error reduction) and rank per product."""
    product_window = Window.partitionBy("prod_id")
    importance = coalesce(
        try_divide("gain", F.sum("gain").over(product_window)), lit(0.0)
    )
    rank = row_number().over(product_window.orderBy(desc("importance"), "feature"))
    per_feature = inline(arrays_zip("features", "feature_gains")).alias(
        "feature", "gain"
    )
    return (
        models.select("prod_id", per_feature)
        .select("prod_id", "feature", importance.alias("importance"))
        .withColumn("importance_rank", rank)
    )


def learning_curves(
    rows: DataFrame, settings: BoostingSettings = BoostingSettings(), seed: int = SEED
) -> DataFrame:
    """Return train and test MSE per product and boosting round. Round 0 predicts the training mean."""

    def to_curve_row(row, fitted: _Fit) -> tuple:
        return row.prod_id, *map(
            fitted.staged_mse, (fitted.is_training, ~fitted.is_training)
        )

    features = feature_columns(rows)
    fit_inputs = _with_size_params(
        _collect_product_arrays(
            repartition_across_cores(rows, "prod_id"), features, seed
        ),
        settings,
    )
    per_stage = posexplode(arrays_zip("train_mse", "test_mse")).alias(
        "round_no", "errors"
    )
    return (
        _run_fits(
            _sort_by_size(fit_inputs), features, settings, to_curve_row, CURVE_SCHEMA
        )
        .select("prod_id", per_stage)
        .select("prod_id", "round_no", "errors.*")
    )


@dataclass
class _Fit:
    """A product's model together with its training and holdout data."""

    features: list[str]
    x: np.ndarray
    y: np.ndarray
    is_training: np.ndarray
    model: Ensemble | None = None

    @classmethod
    def unpack(cls, row, features: list[str]) -> "_Fit":
        x = row.x.reshape(-1, len(features))
        non_null_indices = np.flatnonzero(~np.isnan(x).any(axis=0))
        is_training = np.ones(len(x), dtype=bool)
        is_training[row.held_from : row.held_to] = False
        feature_names = [features[i] for i in non_null_indices]
        return cls(
            feature_names,
            _ensure_feature_column(x[:, non_null_indices]),
            row.y,
            is_training,
        )

    def sample(self, seed: int) -> TrainingSet:
        return TrainingSet(self.x[self.is_training], self.y[self.is_training], seed)

    def staged_mse(
        self, row_mask: np.ndarray, stages: list[int] | slice = slice(None)
    ) -> np.ndarray:
        predictions = self.model.predict_in_stages(self.x[row_mask])[stages]
        return ((predictions - self.y[row_mask]) ** 2).mean(axis=1)


def _run_fits(
    fit_inputs: DataFrame,
    features: list[str],
    settings: BoostingSettings,
    to_row: Callable,
    schema: str,
) -> DataFrame:
    """Fit one model per input row and convert each result to an output row with ``to_row``."""

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for max_depth, depth_group in batch.groupby("max_depth"):
                depth_settings = replace(settings, max_depth=int(max_depth))
                for start in range(0, len(depth_group), FIT_BATCH_SIZE):
                    rows = list(
                        depth_group.iloc[start : start + FIT_BATCH_SIZE].itertuples()
                    )
                    unpacked = [_Fit.unpack(row, features) for row in rows]
                    datasets = [u.sample(row.seed) for u, row in zip(unpacked, rows)]
                    models = fit_ensembles(
                        datasets, depth_settings, [row.n_estimators for row in rows]
                    )
                    fitted = [
                        replace(u, model=model) for u, model in zip(unpacked, models)
                    ]
                    yield pd.DataFrame(map(to_row, rows, fitted))

    return fit_inputs.mapInPandas(fit_partition, schema)


def _sort_by_size(fit_inputs: DataFrame) -> DataFrame:
    """Sort each partition by depth and training size to reduce padding in batched training."""
    return fit_inputs.sortWithinPartitions("max_depth", "n_train", "prod_id")


def _collect_product_arrays(
    rows: DataFrame, features: list[str], seed: int
) -> DataFrame:
    """Collect each product with enough history into one row of arrays ordered by ``split_rank``.

    The range [``held_from``, ``held_to``) is held out from training and initially covers the test rows.
    Each seed depends only on ``prod_id`` and ``seed``, so task retries and reruns are deterministic.
    """
    target = F.round(TARGET, TARGET_DECIMALS)
    day_struct = struct(
        "split_rank", _feature_values(features).alias("x"), target.alias("y")
    )
    return (
        rows.where(col("n_train") >= MIN_TRAINING_ROWS)
        .groupBy("prod_id", "n_train")
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .select(
            "prod_id",
            "n_train",
            flatten("days.x").alias("x"),
            col("days.y"),
            col("n_train").alias("held_from"),
            size("days").alias("held_to"),
            crc32(concat_ws("|", "prod_id", lit(seed)).cast("binary")).alias("seed"),
        )
    )


def _feature_values(features: list[str]) -> Column:
    return array(*[col(name).cast(FEATURE_TYPE) for name in features])


def _ensure_feature_column(x: np.ndarray) -> np.ndarray:
    """Fall back to a constant column if ``x`` has no features, so the model predicts the mean."""
    return x if x.shape[1] else np.zeros((len(x), 1), x.dtype)


def _with_size_params(products: DataFrame, settings: BoostingSettings) -> DataFrame:
    return products.withColumns(
        {name: lit(getattr(settings, name)) for name in MODEL_SIZE_PARAMS}
    )


def _reachable_depth(grid: ParamGrid) -> Column:
    """Bound tree depth by the largest subsample of any fold: depth d needs at least d + 1 leaves."""
    max_train_rows = col("n_train") - floor(col("n_train") / grid.folds)
    max_leaves = floor(
        floor(max_train_rows * grid.shared.subsample) / grid.shared.min_leaf
    )
    return greatest(max_leaves - 1, lit(0)).cast("int")
