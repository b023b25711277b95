"""Refit selected products while preserving the models and results of all other products."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricetide.models.boosted import SEED, ParamGrid
from pricetide.operators.features import FeatureSet, SplitConfig
from pricetide.operators.joins import broadcast_if_small
from pricetide.plans.demand import (
    COMPETITORS_METADATA_KEY,
    MODEL_ERRORS_TABLE,
    run_both_models,
)
from pricetide.runtime import run_concurrently, new_scratch_path
from pricetide.sources.results import TABLE_PREFIX, read_results, write_results
from pricetide.sources.store import TableStore

log = logging.getLogger(__name__)

REFIT_ERRORS_TABLE = "refit_errors"


def refit_products(
    store: TableStore,
    features: DataFrame,
    products: DataFrame,
    grid: ParamGrid = ParamGrid(),
    seed: int = SEED,
    split: SplitConfig = SplitConfig(),
    feature_set: FeatureSet = FeatureSet(),
) -> DataFrame:
    """Rerun the split, tuning and fitting of both models for each ``prod_id`` in ``products``.

    In one commit, replaces these products' rows in every table written by ``run_both_models``,
    leaving other products' rows unchanged. Returns the selected products' test error metrics,
    which are also stored in ``refit_errors``.
    """
    if (
        tuple(store.note(COMPETITORS_METADATA_KEY, split.competitors))
        != split.competitors
    ):
        raise ValueError(
            f"the stored models use the competitors {store.note(COMPETITORS_METADATA_KEY)}"
        )
    product_ids = broadcast_if_small(products.select("prod_id").distinct())
    scratch_store = TableStore(store.spark, new_scratch_path(store.spark, "refit"))
    refit_features = features.join(product_ids, "prod_id", "left_semi")
    metrics = run_both_models(
        scratch_store, refit_features, "a refit", grid, seed, split, feature_set
    )
    existing_tables = store.names()

    def replace_product_rows(table_name: str) -> None:
        df = scratch_store.read(table_name)
        if table_name in existing_tables:
            df = df.unionByName(
                store.read(table_name).join(product_ids, "prod_id", "left_anti")
            )
        if table_name.startswith(TABLE_PREFIX):
            write_results(
                store, table_name.removeprefix(TABLE_PREFIX), df, split.offer_columns
            )
        else:
            store.replace(table_name, df)

    with store.transaction():
        run_concurrently(
            store.spark,
            [
                partial(replace_product_rows, table_name)
                for table_name in scratch_store.names()
            ],
        )
        store.set_note(COMPETITORS_METADATA_KEY, split.competitors)
        report = store.replace(REFIT_ERRORS_TABLE, metrics)
    log.info(
        "the errors of the refitted products are in %s",
        store.location(REFIT_ERRORS_TABLE),
    )
    return report


def read_results_after_refit(store: TableStore) -> DataFrame:
    """Return all stored predictions with training set sizes, flagging those from the last refit."""
    join_keys = ["prod_id", "model"]
    refit_flags = store.read(REFIT_ERRORS_TABLE).select(
        *join_keys, lit(True).alias("refitted")
    )
    model_metadata = (
        store.read(MODEL_ERRORS_TABLE)
        .join(refit_flags, join_keys, "left")
        .fillna(False, "refitted")
    )
    columns = [
        *join_keys,
        "date_order",
        "refitted",
        "n_train",
        "price",
        "y_test",
        "y_pred",
    ]
    return read_results(store).join(model_metadata, join_keys).select(columns)
