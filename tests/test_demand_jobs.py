import csv
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetide.models import boosted
from pricetide.models.boosted import ParamGrid
from pricetide.operators.features import SplitConfig
from pricetide.operators.reshape import unpivot_predictions
from pricetide.plans import demand, refits, warehouse
from pricetide.plans.stages import has_unfinished_run, run_stages
from pricetide.queries.linear import linear_metrics
from pricetide.queries.shop import open_store
from pricetide.sources.product_files import export_product_file, read_product_files
from pricetide.sources.results import read_results, result_schema, write_results
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.interruptions import Stopped, reopen_store, inject_commit_failure
from tests.made_up_shop import EDGE_CASE_CODES

GRID = ParamGrid(n_estimators=(3, 6), max_depths=(2,))


def test_results_are_written_as_csv_and_readable_by_product(awkward_shop, store):
    results_df = demand.run_linear(store, awkward_shop.features())
    files = list(
        Path(store.location("results_MLR").removeprefix("file:")).glob("*/*.csv")
    )
    with files[0].open(encoding="utf-8", newline="") as file:
        assert next(csv.reader(file)) == list(result_schema())
    for product in EDGE_CASE_CODES[2::3]:
        product_df = read_results(store, "MLR", product).drop("model")
        assert (
            collect_sorted_rows(product_df)
            == collect_sorted_rows(results_df.filter(col("prod_id") == product))
            != []
        )
    with pytest.raises(FileNotFoundError):
        read_results(store, "GBR")


def test_product_files_drop_empty_columns_and_round_trip(
    spark, awkward_shop, store, tmp_path
):
    folder = tmp_path / "files"
    products = ["P1", "free", 'P"7,x', "P\\8/=%", "箱灯"]
    demand.run_linear(store, awkward_shop.features())
    for product in products:
        export_product_file(store, "MLR", product, str(folder))
    assert ",c3,c5," in (folder / "P1_MLR.csv").read_text()
    expected_df = read_results(store).filter(col("prod_id").isin(products))
    assert_same_rows(read_product_files(spark, str(folder)), expected_df, tolerance=0)
    with pytest.raises(FileExistsError):
        export_product_file(store, "MLR", "P1", str(folder))


def test_external_product_files_are_parsed_by_header(spark, tmp_path):
    (tmp_path / "P_7_GBR.csv").write_text("Y_pred,month,C2,prod_id\n2.5,3.0,,P_7\n\n")
    results_df = read_product_files(spark, str(tmp_path))
    assert collect_sorted_rows(
        results_df, "prod_id", "model", "month", "c2", "y_pred"
    ) == [("P_7", "GBR", 3, None, 2.5)]


def test_rerun_overwrites_previous_results_and_report(awkward_shop, store):
    demand.run_linear(store, awkward_shop.features())
    demand.run_linear(
        reopen_store(store),
        awkward_shop.features().filter("prod_id = 'P1'"),
        SplitConfig(0.5),
    )
    (report,) = reopen_store(store).read(demand.LINEAR_REPORT_TABLE).collect()
    assert report.n_train - report.n_test in (0, 1)
    assert (
        collect_sorted_rows(read_results(reopen_store(store)), "prod_id")
        == [("P1",)] * report.n_test
    )


def test_interrupted_run_is_not_published_and_resumes_without_refitting(
    spark, awkward_shop, store, monkeypatch
):
    features_df = awkward_shop.features()
    uninterrupted_df = demand.run_both_models(
        open_store(spark), features_df, "shop", GRID
    )

    demand.run_both_models(store, features_df, "shop", GRID, split=SplitConfig(0.5))
    previous_locations = {name: store.location(name) for name in store.names()}
    inject_commit_failure(monkeypatch, store, 5)
    with pytest.raises(Stopped):
        demand.run_both_models(store, features_df, "shop", GRID)
    reopened_store = reopen_store(store)
    assert has_unfinished_run(reopened_store)
    assert {
        name: reopened_store.location(name) for name in reopened_store.names()
    } == previous_locations

    for module, finished_step in (
        (demand, "run_linear"),
        (boosted, "tune"),
        (boosted, "fit"),
    ):
        monkeypatch.delattr(module, finished_step)
    assert_same_rows(
        demand.run_both_models(reopened_store, features_df, "shop", GRID),
        uninterrupted_df,
    )
    assert not has_unfinished_run(reopened_store)

    baseline_df = linear_metrics(spark, awkward_shop.folder)
    assert_same_rows(
        uninterrupted_df.filter("model = 'MLR'").select(baseline_df.columns),
        baseline_df,
    )
    unpivoted_counts_df = (
        unpivot_predictions(read_results(reopened_store)).groupBy("model").count()
    )
    assert collect_sorted_rows(unpivoted_counts_df) == collect_sorted_rows(
        uninterrupted_df.groupBy("model").agg(2 * F.sum("n_test"))
    )


def test_run_from_files_is_resumable_after_each_stage(
    spark, csv_folders, store, monkeypatch
):
    uninterrupted_df = demand.run_from_files(open_store(spark), *csv_folders)
    assert uninterrupted_df.count() == 8
    for output_table in (
        warehouse.SALES_TABLE,
        warehouse.DAILY_SALES_TABLE,
        demand.FEATURES_TABLE,
    ):
        store = reopen_store(store)
        assert output_table not in store.names()
        inject_commit_failure(monkeypatch, store, 2)
        with pytest.raises(Stopped):
            demand.run_from_files(store, *csv_folders)
        assert output_table in store.names()
    assert_same_rows(
        demand.run_from_files(reopen_store(store), *csv_folders), uninterrupted_df
    )


def test_resumes_only_unfinished_run_with_matching_settings(store, monkeypatch):
    calls = []
    stages = {"a": lambda: calls.append("a"), "b": lambda: calls.append("b")}
    inject_commit_failure(monkeypatch, store, 2)
    with pytest.raises(Stopped):
        run_stages(store, "old settings", stages)
    run_stages(store, "new settings", stages)
    run_stages(store, "new settings", stages)
    assert calls == ["a", "b"] * 3


def test_read_results_unions_models_with_different_competitor_columns(
    awkward_shop, store
):
    results_df = demand.run_linear(store, awkward_shop.features())
    write_results(store, "other", results_df.withColumn("c9", lit(1.5)), ["c1", "c9"])
    assert set(collect_sorted_rows(read_results(store), "model", "c9")) == {
        ("MLR", None),
        ("other", 1.5),
    }


def test_refit_overwrites_only_selected_products(spark, awkward_shop, store):
    before_df = awkward_shop.features().filter("month > 0")
    after_df = awkward_shop.features()
    demand.run_both_models(store, before_df, "before", GRID)
    previous_tables = {name: store.read(name) for name in store.names()}
    demand.run_both_models(
        reference_store := open_store(spark), after_df, "after", GRID
    )

    is_selected = col("prod_id").isin("P1", "flat")
    report_df = refits.refit_products(
        store, after_df, after_df.filter(is_selected), GRID
    )
    assert_same_rows(
        report_df, reference_store.read(demand.MODEL_ERRORS_TABLE).filter(is_selected)
    )
    for name in (
        "results_MLR",
        "results_GBR",
        demand.IMPORTANCES_TABLE,
        demand.CALENDAR_ENCODING_TABLE,
    ):
        expected_df = (
            previous_tables[name]
            .filter(~is_selected)
            .union(reference_store.read(name).filter(is_selected))
        )
        assert_same_rows(store.read(name), expected_df)
    assert (
        refits.read_results_after_refit(store)
        .filter(col("refitted") != is_selected)
        .isEmpty()
    )
    with pytest.raises(ValueError, match="competitors"):
        refits.refit_products(
            store, after_df, after_df, split=SplitConfig(competitors=("C1",))
        )


def test_refit_imputes_and_splits_once_for_all_stages(awkward_shop, store, monkeypatch):
    split_spy = Mock(wraps=demand.filled_split_rows)
    monkeypatch.setattr(demand, "filled_split_rows", split_spy)
    features_df = awkward_shop.features()
    metrics_df = refits.refit_products(
        store, features_df, features_df.filter("prod_id = 'P1'"), GRID
    )
    assert collect_sorted_rows(metrics_df, "prod_id", "model") == [
        ("P1", "GBR"),
        ("P1", "MLR"),
    ]
    assert split_spy.call_count == 1
