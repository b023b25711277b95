"""Test that incremental merges match a full recompute despite failed, replayed or reordered batches."""

import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, collect_set, size

from pricetide.operators.daily import daily_sales
from pricetide.operators.offers import aggregate_lowest_prices
from pricetide.operators.records import parse_sales_dates, parse_scrape_dates
from pricetide.plans import feeds
from pricetide.plans.demand import FEATURES_TABLE
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.interruptions import Stopped, reopen_store, inject_commit_failure
from tests.scans import capture_scans


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 4, 1, hour, tzinfo=UTC)


def apply_batches_with_failure_and_replay(merge_fn, store, feed_df, monkeypatch):
    """Apply three batches out of order, failing the second merge once and replaying the first."""
    first_df, second_df, third_df = feed_df.randomSplit([1.0, 1.0, 1.0], seed=3)
    merge_fn(store, third_df)
    inject_commit_failure(monkeypatch, store, 1)
    with pytest.raises(Stopped):
        merge_fn(store, first_df)
    reopened_store = reopen_store(store)
    for batch_df in (first_df, third_df, second_df):
        feeds.compact_changes(reopened_store)
        merge_fn(reopened_store, batch_df)
    return reopened_store


def test_merged_daily_sales_count_each_message_once(awkward_shop, store, monkeypatch):
    feed_df = awkward_shop.table("sales_feed")
    feeds.init_daily_sales(store, awkward_shop.sales())
    store = apply_batches_with_failure_and_replay(
        feeds.merge_sales_batch, store, feed_df, monkeypatch
    )
    expected_df = daily_sales(
        awkward_shop.sales().union(parse_sales_dates(feed_df.distinct()))
    )
    assert_same_rows(feeds.read_daily_sales(store).drop("change_type"), expected_df)


def test_merged_prices_use_latest_version_of_each_scrape(
    awkward_shop, store, monkeypatch
):
    feed_df = awkward_shop.table("price_feed")
    feeds.init_lowest_prices(store, awkward_shop.scrapes())
    store = apply_batches_with_failure_and_replay(
        feeds.merge_price_batch, store, feed_df, monkeypatch
    )

    sent_times = collect_set("sent_at").over(Window.partitionBy("scrape_id"))
    versions_df = feed_df.distinct().withColumns(
        {"times": sent_times, "corrected": size(sent_times) > 1}
    )
    latest_df = parse_scrape_dates(
        versions_df.filter("sent_at = array_max(times)"), "scrape_id", "corrected"
    )
    assert_same_rows(
        feeds.read_latest_scrapes(store).select(latest_df.columns), latest_df
    )
    expected_df = aggregate_lowest_prices(
        awkward_shop.scrapes().union(latest_df.drop("scrape_id", "corrected"))
    )
    assert_same_rows(feeds.read_lowest_prices(store), expected_df)


def test_daily_sales_track_change_type(make_shop, store):
    shop = make_shop(
        raw_sales=[("P1", f"2024-01-0{day}", 1.0, 10.0) for day in (1, 2)],
        sales_feed=[
            (n, timestamp_at_hour(0), "P1", f"2024-01-0{2 + n % 2}", 1.0, 4.0)
            for n in range(4)
        ],
    )
    for _ in range(2):
        feeds.init_daily_sales(store, shop.sales())
        for batch_filter in ("msg_id < 2", "msg_id >= 2"):
            feeds.merge_sales_batch(
                store, shop.table("sales_feed").filter(batch_filter)
            )
        daily_df = feeds.read_daily_sales(store)
        assert collect_sorted_rows(
            daily_df, "date_order", "qty_order", "price", "change_type"
        ) == [
            (date(2024, 1, 1), 1.0, 10.0, "kept"),
            (date(2024, 1, 2), 3.0, 6.0, "updated"),
            (date(2024, 1, 3), 2.0, 4.0, "inserted"),
        ]


def test_corrections_increase_retract_and_reassign_prices(make_shop, store):
    def merge_and_read_prices(
        version: int, competitor: str, price: float | None
    ) -> list[tuple]:
        message = (
            1,
            timestamp_at_hour(version),
            "P1",
            "2024-01-01",
            competitor,
            price,
            2,
        )
        feeds.merge_price_batch(
            store, make_shop(price_feed=[message]).table("price_feed")
        )
        return collect_sorted_rows(
            feeds.read_lowest_prices(store), "competitor", "competitor_price"
        )

    initial_shop = make_shop(comp_prices=[("P1", "2024-01-01", "C1", 9.0, 2)])
    feeds.init_lowest_prices(store, initial_shop.scrapes())
    assert merge_and_read_prices(1, "C1", 5.0) == [("C1", 5.0)]
    assert merge_and_read_prices(3, "C1", 7.0) == [("C1", 7.0)]
    assert merge_and_read_prices(2, "C1", 1.0) == [("C1", 7.0)]
    assert merge_and_read_prices(4, "C2", 7.0) == [("C1", 9.0), ("C2", 7.0)]
    assert merge_and_read_prices(5, "C1", None) == [("C1", 9.0)]


def test_refresh_upserts_rows_affected_by_late_sale_and_is_idempotent(make_shop, store):
    mondays = ("2024-01-01", "2024-03-04", "2024-03-11")
    shop = make_shop(
        raw_sales=[
            (product, day, 1.0, 5.0) for product in ("P1", "P2") for day in mondays
        ],
        sales_feed=[(1, timestamp_at_hour(0), "P1", "2024-02-05", 4.0, 20.0)],
    )
    batches = shop.table("sales_feed"), shop.table("price_feed")
    feeds.init_features(store, shop.sales(), shop.scrapes())
    changed_df = feeds.refresh_features(store, *batches)
    assert collect_sorted_rows(
        changed_df, "prod_id", "date_order", "month", "qty_lag_1"
    ) == [
        ("P1", date(2024, 2, 5), 1, 1.0),
        ("P1", date(2024, 3, 4), 2, 4.0),
        ("P1", date(2024, 3, 11), 2, 1.0),
    ]
    assert feeds.refresh_features(store, *batches).isEmpty()
    assert store.read(FEATURES_TABLE).count() == 7


def test_merge_pushes_down_batch_id_range_and_does_not_scan_history(
    spark, make_shop, store
):
    sale = ("P1", "2024-01-01", 1.0, 5.0)
    scrape = ("P1", "2024-01-01", "C1", 4.0, 2)
    shop = make_shop(
        raw_sales=[sale],
        comp_prices=[scrape],
        sales_feed=[(msg_id, timestamp_at_hour(0), *sale) for msg_id in range(30)],
        price_feed=[
            (scrape_id, timestamp_at_hour(0), *scrape) for scrape_id in range(30)
        ],
    )

    def get_batches(min_id: int, max_id: int) -> list:
        id_columns = {"sales_feed": "msg_id", "price_feed": "scrape_id"}
        return [
            shop.table(table).filter(col(column).between(min_id, max_id))
            for table, column in id_columns.items()
        ]

    feeds.init_master(store, shop.sales(), shop.scrapes())
    for min_id in (0, 10):
        feeds.merge_both_feeds(store, *get_batches(min_id, min_id + 9))
    existing_folders = {
        f.rsplit("/", 2)[1]
        for name in store.names()
        for f in store.read(name).inputFiles()
    }
    with capture_scans(spark) as scans:
        feeds.merge_both_feeds(store, *get_batches(15, 29))
    existing_data_scans = [
        scan for scan in scans if any(folder in scan for folder in existing_folders)
    ]
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\((\w+),15\), LessThanOrEqual\(\1,29\)"
    )
    assert {re.search(pushdown_pattern, scan)[1] for scan in existing_data_scans} == {
        "msg_id",
        "scrape_id",
    }
