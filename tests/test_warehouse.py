from pricetide.plans import validation, warehouse
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.interruptions import reopen_store
from tests.scans import capture_scans


def test_load_warehouse_publishes_tables_and_is_idempotent(spark, csv_folders):
    expected_counts = {
        "sales": 40,
        "comp_prices": 40,
        "sales_agg": 40,
        "sales_rejected": 1,
        "comp_prices_rejected": 1,
    }
    results = []
    for _ in range(2):
        warehouse.load_warehouse(spark, *csv_folders, "shop")
        assert {
            name: spark.table(f"shop.{name}").count() for name in expected_counts
        } == expected_counts
        results.append(
            warehouse.daily_sales_with_scrape_counts(spark, "shop").toArrow()
        )
    assert_same_rows(*results)
    assert set(results[0]["scrape_count"].to_pylist()) == {1}
    (rejected_row,) = spark.table("shop.sales_rejected").collect()
    assert (rejected_row.reason, rejected_row.line) == ("fields", "bad line")
    assert rejected_row.file_path.endswith("sales/first.csv")


def test_date_parsing_keeps_all_rows_and_counts_null_dates(make_shop, store):
    shop = make_shop(
        raw_sales=[
            ("P1", raw_date, 1.0, 2.0) for raw_date in ("2024-01-02", "soon", None)
        ]
    )
    result = warehouse.store_dated_sales(store, shop.table("raw_sales"))
    assert (result.rows.count(), result.undated_rows) == (3, 2)
    assert reopen_store(store).note("sales.undated_rows") == 2


def test_each_pay_type_is_readable_as_separate_table(make_shop, store):
    scrapes = [
        ("P1", "2024-01-02", "C1", 10.0 + (pay_type or 0), pay_type)
        for pay_type in (1, 2, 2, 3, None)
    ]
    warehouse.store_by_pay_type(store, make_shop(comp_prices=scrapes).scrapes())
    assert collect_sorted_rows(store.read("scrapes_deferred"), "competitor_price") == [
        (11.0,)
    ]
    assert collect_sorted_rows(store.read("scrapes_immediate"), "competitor_price") == [
        (12.0,),
        (12.0,),
    ]


def test_pay_types_are_stored_in_one_scan_without_sorting(spark, make_shop, store):
    shop = make_shop(
        comp_prices=[
            ("P1", "2024-01-02", "C1", 9.0, pay_type) for pay_type in (2, 1, 2)
        ]
    )
    original_conf = spark.conf.getAll
    with capture_scans(spark, step="") as plan_nodes:
        stored_df = warehouse.store_by_pay_type(store, shop.scrapes())
    assert [
        sum(operator in node for node in plan_nodes)
        for operator in ("FileScan", "Sort [")
    ] == [1, 0]
    assert collect_sorted_rows(stored_df, "pay_kind") == [
        ("deferred",),
        ("immediate",),
        ("immediate",),
    ]
    assert spark.conf.getAll == original_conf


def test_rows_with_missing_keys_are_quarantined_unchanged_with_all_violations(
    make_shop, store
):
    shop = make_shop(
        raw_sales=[("  ", "2024-01-02", -1.0, None), ("P1", "2024-01-02", None, 2.0)],
        comp_prices=[(" P1", "soon", "C1", 5.0, 2), ("P1", "2024-01-02", "C1", 0.0, 3)],
    )
    validation.validate_raw_tables(
        store, shop.table("raw_sales"), shop.table("comp_prices")
    )
    assert collect_sorted_rows(store.read("raw_sales_quarantine")) == [
        (
            "  ",
            "2024-01-02",
            -1.0,
            None,
            ["no_product", "no_revenue", "quantity_not_positive"],
        )
    ]
    assert collect_sorted_rows(store.read("comp_prices_quarantine")) == [
        (" P1", "soon", "C1", 5.0, 2, ["no_day"])
    ]
