import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, isnull, lit, rand, when

from pricetide.models import boosted, linear
from pricetide.models.boosted import ParamGrid
from pricetide.models.trees import BoostingSettings, TrainingSet, fit_ensembles
from pricetide.operators.features import (
    NON_FEATURE_COLUMNS,
    FeatureSet,
    resolve_feature_columns,
    filled_split_rows,
    is_training,
    assign_train_test_split,
)
from pricetide.operators.records import parse_sales_dates
from pricetide.plans import demand, scoring
from pricetide.plans.feature_sets import FEATURE_SETS, compare_feature_sets
from pricetide.queries import boosted as queries
from pricetide.queries.features import (
    days_with_listed_competitor,
    features_refresh_after_feed,
)
from pricetide.queries.shop import open_store
from pricetide.runtime import materialize
from pricetide.schemas import DAY_KEY
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.interruptions import reopen_store

SMALL_BOOSTING_CONFIG = BoostingSettings(n_estimators=8)


@pytest.fixture(scope="module")
def rows(sample_shop):
    return materialize(filled_split_rows(sample_shop.features()))


@pytest.fixture(scope="module")
def odd_rows(awkward_shop):
    return materialize(filled_split_rows(awkward_shop.features()))


@pytest.fixture(scope="module")
def training_means(rows) -> pd.Series:
    """Return the mean training quantity of each product with enough sales to be worth modelling."""
    train_pdf = rows.where(is_training()).toPandas()
    stats = train_pdf.groupby("prod_id")["qty_order"].agg(["size", "mean"])
    return stats.query("size >= 100 and mean >= 10")["mean"]


@pytest.fixture(scope="module")
def finished_job(spark, sample_shop):
    store = open_store(spark)
    demand.run_boosted(store, sample_shop.features())
    return store


def assert_beats_mean_baseline(results_df, training_means: pd.Series) -> None:
    predictions_pdf = results_df.select("prod_id", "y_test", "y_pred").toPandas()
    predictions_pdf = predictions_pdf.join(training_means, on="prod_id", how="inner")
    squared_errors = (
        predictions_pdf[["y_pred", "mean"]].sub(predictions_pdf["y_test"], axis=0) ** 2
    )
    model_error, baseline_error = (
        squared_errors.groupby(predictions_pdf["prod_id"]).mean().sum()
    )
    assert len(training_means) >= 5 and model_error < baseline_error


def test_tuned_models_beat_mean_baseline_on_test_set(
    finished_job, rows, training_means
):
    results_df = finished_job.read("results_GBR")
    assert_beats_mean_baseline(results_df, training_means)
    expected_df = rows.where("split_set = 'test' AND n_train >= 10")
    common_columns = [name for name in rows.columns if name in results_df.columns]
    assert_same_rows(
        results_df.select(common_columns), expected_df.select(common_columns)
    )


def test_each_product_is_refitted_with_best_hyperparameters(finished_job, rows):
    scores_pdf = finished_job.read(demand.GRID_SCORES_TABLE).toPandas()
    assert (scores_pdf.groupby("prod_id").size() == 12).all()
    assert np.isfinite(scores_pdf[["mean_r2", "std_r2"]]).all(axis=None)
    ranked_pdf = scores_pdf.sort_values(
        ["mean_r2", "max_depth", "n_estimators"], ascending=[0, 1, 1]
    )
    best_pdf = ranked_pdf.groupby("prod_id").head(1)
    assert best_pdf["is_best"].all() and scores_pdf["is_best"].sum() == len(best_pdf)

    columns = ["prod_id", "n_estimators", "max_depth"]
    best_params_df = (
        finished_job.read(demand.GRID_SCORES_TABLE).where("is_best").select(columns)
    )
    assert_same_rows(
        finished_job.read(demand.BOOSTED_REPORT_TABLE).select(columns), best_params_df
    )
    long_history_products = rows.where("n_train >= 200").toPandas()["prod_id"]
    assert (
        best_pdf[best_pdf["prod_id"].isin(long_history_products)]["mean_r2"].median()
        > 0
    )


def test_importances_sum_to_one_and_rank_price_above_competitors(
    finished_job, training_means
):
    importances_pdf = finished_job.read(demand.IMPORTANCES_TABLE).toPandas()
    np.testing.assert_allclose(
        importances_pdf.groupby("prod_id")["importance"].sum(), 1
    )
    assert "c4" not in set(importances_pdf.query("prod_id == 'P1'")["feature"])
    ranked_importances = importances_pdf.sort_values("importance_rank").groupby(
        "prod_id"
    )["importance"]
    assert ranked_importances.is_monotonic_decreasing.all()
    high_volume = importances_pdf[
        importances_pdf["prod_id"].isin(training_means.index)
    ].set_index("feature")["importance"]
    assert high_volume["price"].mean() > high_volume.filter(regex="^c[1-6]$").mean()


def test_grid_search_scores_match_manual_cross_validation(odd_rows):
    grid = ParamGrid(
        (2, 6), (1, 2, 4), folds=4, shared=BoostingSettings(subsample=0.8, min_leaf=9)
    )
    scores_pdf = boosted.tune(odd_rows, grid).toPandas()
    train_pdf = odd_rows.where(is_training()).drop("date_order").toPandas()
    feature_columns = resolve_feature_columns(odd_rows, drop=NON_FEATURE_COLUMNS)
    assert set(scores_pdf["prod_id"]) == set(
        train_pdf.query("n_train >= 10")["prod_id"]
    )
    for row in scores_pdf.itertuples():
        product_pdf = train_pdf[train_pdf["prod_id"] == row.prod_id].sort_values(
            "split_rank"
        )
        x = product_pdf[feature_columns].dropna(axis=1).to_numpy(np.float32)
        y = product_pdf["qty_order"].to_numpy()
        settings = replace(
            grid.shared, n_estimators=row.n_estimators, max_depth=row.max_depth
        )
        seed = zlib.crc32(f"{row.prod_id}|{boosted.SEED}".encode())
        r2_scores = []
        for fold in np.array_split(np.arange(len(y)), grid.folds):
            (model,) = fit_ensembles(
                [TrainingSet(np.delete(x, fold, 0), np.delete(y, fold), seed)], settings
            )
            mse = np.mean((model.predict_in_stages(x[fold])[-1] - y[fold]) ** 2)
            r2_scores.append(1 - mse / y[fold].var() if y[fold].var() else 0)
        assert (row.mean_r2, row.std_r2) == pytest.approx(
            (np.mean(r2_scores), np.std(r2_scores))
        )


def test_predictions_depend_only_on_same_product_training_rows(odd_rows):
    def fit_and_predict(df):
        results_df = boosted.predict_test_rows(
            df, boosted.fit(df, SMALL_BOOSTING_CONFIG)
        )
        return results_df.where("prod_id = 'P2'").select(*DAY_KEY, "y_pred")

    corrupted_target = when(is_training(), col("qty_order")).otherwise(1e6)
    perturbed_df = odd_rows.where("prod_id IN ('P2', 'flat')").withColumns(
        {"qty_order": corrupted_target, "revenue": rand(1)}
    )
    assert_same_rows(
        fit_and_predict(perturbed_df.repartition(9)),
        fit_and_predict(odd_rows),
        tolerance=0,
    )


def test_constant_target_gives_zero_feature_importances(odd_rows):
    importances_df = boosted.feature_importances(
        boosted.fit(odd_rows.where("prod_id = 'flat'"), SMALL_BOOSTING_CONFIG)
    )
    ranked = [
        (row.feature, row.importance)
        for row in importances_df.orderBy("importance_rank").collect()
    ]
    assert ranked == [
        (name, 0) for name in ("c2", "day_week", "month", "price", "qty_lag_1")
    ]


def test_learning_curve_starts_at_mean_baseline_and_ends_at_fitted_model(odd_rows):
    curves_pdf = (
        boosted.learning_curves(odd_rows, SMALL_BOOSTING_CONFIG)
        .toPandas()
        .sort_values("round_no")
    )
    scored_pdf = (
        boosted.predict(odd_rows, boosted.fit(odd_rows, SMALL_BOOSTING_CONFIG))
        .drop("date_order")
        .toPandas()
    )
    assert set(curves_pdf["prod_id"]) == set(scored_pdf["prod_id"])
    for product, curve_pdf in curves_pdf.groupby("prod_id"):
        (_, test_pdf), (_, train_pdf) = scored_pdf[
            scored_pdf["prod_id"] == product
        ].groupby("split_set")
        assert curve_pdf["round_no"].tolist() == list(range(9))
        assert (curve_pdf["train_mse"].diff().dropna() <= 1e-12).all()
        for stage, y_pred in (
            (0, train_pdf["qty_order"].mean()),
            (-1, test_pdf["y_pred"]),
        ):
            expected_mse = ((test_pdf["qty_order"] - y_pred) ** 2).mean()
            assert curve_pdf["test_mse"].iloc[stage] == pytest.approx(expected_mse)


def test_stored_models_predict_higher_demand_at_lower_prices(
    spark, sample_shop, rows, training_means
):
    scenarios_df = queries.boosted_price_scenarios(spark, sample_shop.folder)
    expected_df = boosted.predict_test_rows(
        rows, boosted.fit(rows, BoostingSettings(sample_features=False))
    )
    base_price_df = scenarios_df.where("price_pct = 100").select(*DAY_KEY, "y_pred")
    assert_same_rows(
        base_price_df, expected_df.select(base_price_df.columns), tolerance=0
    )
    demand_by_price_pct = scenarios_df.toPandas().pivot_table(
        "y_pred", "prod_id", "price_pct"
    )
    assert (demand_by_price_pct[90] > demand_by_price_pct[110])[
        training_means.index
    ].mean() > 0.5


def test_extended_models_exclude_own_product_price_column(
    spark, sample_shop, training_means
):
    results_df = materialize(
        queries.boosted_extended_features(spark, sample_shop.folder)
    )
    assert_beats_mean_baseline(results_df, training_means)
    feature_counts = dict(
        results_df.select("prod_id", "feature_count").distinct().collect()
    )
    n_own_features = 5
    n_competitors = 5
    n_other_lead_products = 8
    assert (
        feature_counts["P1"] == n_own_features + n_competitors + n_other_lead_products
    )


def test_every_new_day_has_prediction_or_skip_reason(spark, sample_shop):
    scored_df = materialize(queries.boosted_new_days(spark, sample_shop.folder))
    feed_keys_df = (
        parse_sales_dates(sample_shop.table("sales_feed")).select(DAY_KEY).dropna()
    )
    assert_same_rows(
        scored_df.select(DAY_KEY),
        feed_keys_df.subtract(sample_shop.daily().select(DAY_KEY)),
    )
    assert scored_df.where(isnull("y_pred") == isnull("reason")).isEmpty()
    assert scored_df.dropna(subset="y_pred").corr("y_test", "y_pred") > 0.7


def test_scoring_maps_unseen_month_to_nearest_and_reports_skip_reasons(
    make_shop, store
):
    def build_shop(sales: list[tuple], date_without_offer: str = ""):
        return make_shop(
            raw_sales=[
                (p, day, units, units and 10 * units) for p, day, units in sales
            ],
            comp_prices=[
                (p, day, "C1", 9.0, 2)
                for p, day, _ in sales
                if day != date_without_offer
            ],
        )

    history = [
        ("P1", f"2024-0{m}-{d:02}", 10.0 * m) for m in (1, 3) for d in range(1, 29)
    ]
    tuning_kwargs = {
        "grid": ParamGrid((100,), (2,)),
        "feature_set": FeatureSet(keep=("month",)),
    }
    demand.run_boosted(store, build_shop(history).features(), **tuning_kwargs)
    scoring.store_scenario_models(
        store, filled_split_rows(build_shop(history).features()), SMALL_BOOSTING_CONFIG
    )

    new_sales = [
        ("P1", f"2024-{day}", 1.0)
        for day in ("02-01", "04-01", "04-03", "04-04", "12-01")
    ]
    new_sales += [
        ("P1", "2024-04-02", None),
        ("P1", "2024-03-29", 1.0),
        ("P2", "2024-04-01", 1.0),
    ]
    scored_df = scoring.score_new_days(
        reopen_store(store), build_shop(history + new_sales, "2024-04-04").master()
    )
    january_qty = pytest.approx(10, abs=0.01)
    march_qty = pytest.approx(30, abs=0.01)
    assert [
        row[2:]
        for row in collect_sorted_rows(
            scored_df, *DAY_KEY, "y_pred", "unseen_month", "reason"
        )
    ] == [
        (january_qty, True, None),
        (march_qty, False, None),
        (march_qty, True, None),
        (None, True, "no_price"),
        (None, True, "no_previous_quantity"),
        (None, True, "no_offer"),
        (january_qty, True, None),
        (None, None, "no_model"),
    ]


def test_feature_set_metrics_match_job_results_and_least_squares(
    awkward_shop, odd_rows, store
):
    grid = ParamGrid((4,), (2,))
    feature_sets = FEATURE_SETS | {"absent": FeatureSet(keep=("c4", "qty_order"))}
    report_df = materialize(
        compare_feature_sets(awkward_shop.features(), feature_sets, grid)
    )
    job_metrics_df = demand.run_both_models(
        store, awkward_shop.features(), "shop", grid
    )
    expected_df = (
        job_metrics_df.where("n_train >= 10")
        .dropna()
        .select("prod_id", "model", "mae", "mse")
    )
    comparable_df = report_df.where(
        "(feature_set, model) IN (('all', 'GBR'), ('price_only', 'MLR'))"
    )
    actual_df = comparable_df.selectExpr(
        "prod_id", "model", "test_mae AS mae", "test_mse AS mse"
    )
    assert_same_rows(
        actual_df.join(expected_df, ["prod_id", "model"], "left_semi"), expected_df
    )

    train_pdf = odd_rows.where(is_training()).where("prod_id = 'P1'").toPandas()
    fits = {
        (row.feature_set, row.model): row
        for row in report_df.where("prod_id = 'P1'").collect()
    }
    assert fits["no_competitors", "GBR"].features == [
        "day_week",
        "month",
        "price",
        "qty_lag_1",
    ]
    x = train_pdf[fits["all", "MLR"].features].to_numpy()
    y = train_pdf["qty_order"].to_numpy()
    assert x.shape[1] == 9
    residuals = y - x @ np.linalg.pinv(x) @ y
    assert fits["all", "MLR"].train_mse == pytest.approx((residuals**2).mean())
    assert fits["absent", "GBR"].features == fits["absent", "MLR"].features == []
    assert fits["absent", "GBR"].train_mse == pytest.approx(y.var())


def test_products_with_new_days_are_refitted_on_the_refreshed_features(
    spark, awkward_shop
):
    folder = awkward_shop.folder
    grid = ParamGrid((4,), (2,))
    results_df = materialize(queries.refit_chosen_products(spark, folder, grid=grid))
    refreshed_df = features_refresh_after_feed(spark, folder)
    refit_ids_df = refreshed_df.join(awkward_shop.daily(), DAY_KEY, "left_anti").select(
        "prod_id"
    )
    refit_features_df = refreshed_df.join(
        refit_ids_df, "prod_id", "left_semi"
    ).withColumn("refitted", lit(True))
    unchanged_df = awkward_shop.features().join(refit_ids_df, "prod_id", "left_anti")
    split_df = assign_train_test_split(
        refit_features_df.unionByName(unchanged_df.withColumn("refitted", lit(False)))
    )
    baseline_df = results_df.where("model = 'MLR'").drop("model")
    expected_df = linear.get_test_predictions(linear.fit_baseline(split_df))
    assert_same_rows(baseline_df, expected_df.select(baseline_df.columns))
    expected_boosted_df = baseline_df.where("n_train >= 10").drop("y_pred")
    assert_same_rows(
        results_df.where("model = 'GBR'").select(expected_boosted_df.columns),
        expected_boosted_df,
    )
    assert set(collect_sorted_rows(results_df, "refitted")) == {(False,), (True,)}


def test_listed_products_are_modelled_on_days_with_a_listed_competitor(
    spark, sample_shop
):
    report_pdf = queries.listed_demand_models(spark, sample_shop.folder).toPandas()
    valid_df = sample_shop.features().dropna(subset=["price", "qty_lag_1"])
    listed_days_df = days_with_listed_competitor(spark, sample_shop.folder).join(
        valid_df, DAY_KEY, "left_semi"
    )
    expected_counts = dict(listed_days_df.groupBy("prod_id").count().collect())
    for _, metrics_pdf in report_pdf.groupby("model"):
        assert (
            dict(
                zip(
                    metrics_pdf["prod_id"],
                    metrics_pdf["n_train"] + metrics_pdf["n_test"],
                )
            )
            == expected_counts
        )
    total_mse = report_pdf.groupby("model")["mse"].sum()
    assert total_mse["GBR"] < total_mse["MLR"]


def test_pooled_model_scores_all_test_rows_and_round_trips_through_store(
    spark, sample_shop, store, rows, training_means
):
    predictions_df = queries.boosted_pooled_model(
        spark, sample_shop.folder, store.folder.path
    )
    store = reopen_store(store)
    scored_pdf = predictions_df.toPandas()
    overall_mean = rows.where(is_training()).agg(avg("qty_order")).first()[0]
    model_mse, baseline_mse = (
        ((scored_pdf["y_test"] - y) ** 2).mean()
        for y in (scored_pdf["y_pred"], overall_mean)
    )
    assert model_mse < baseline_mse
    assert_beats_mean_baseline(predictions_df, training_means)
    reloaded_df = demand.load_pooled_model(reopen_store(store)).predict(
        rows.where(~is_training())
    )
    columns = [*DAY_KEY, "y_pred"]
    assert_same_rows(
        reloaded_df.select(columns), predictions_df.select(columns), tolerance=0
    )
    assert (
        store.read(demand.POOLED_REPORT_TABLE).first().n_test == predictions_df.count()
    )


def test_pooled_model_does_not_depend_on_partitioning(awkward_shop, store):
    expected_df = demand.run_pooled(
        store, awkward_shop.features(), SMALL_BOOSTING_CONFIG
    )
    assert_same_rows(
        demand.run_pooled(
            store, awkward_shop.features().repartition(7), SMALL_BOOSTING_CONFIG
        ),
        expected_df,
    )
