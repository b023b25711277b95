"""Tests that streaming results match batch results across failures and restarts."""

from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pricetide.models.linear import score_baseline
from pricetide.operators.daily import daily_sales
from pricetide.operators.offers import aggregate_lowest_prices
from pricetide.operators.records import parse_sales_dates
from pricetide.plans import feeds, warehouse
from pricetide.plans.demand import store_coefficients
from pricetide.queries.shop import open_store
from pricetide.sources.tables import stream_table
from pricetide.streaming import ingest, live_tables
from pricetide.streaming.sinks import STREAM_DEFAULTS
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.interruptions import Stopped, reopen_store, inject_commit_failure


@pytest.fixture
def as_stream(spark, awkward_shop, tmp_path):
    """Return a function that streams a table's rows in arbitrary order as three micro-batches."""

    def create_stream(table_name: str):
        awkward_shop.table(table_name).repartition(3).write.parquet(
            str(tmp_path / table_name)
        )
        return stream_table(
            spark, str(tmp_path / table_name), table_name, files_per_batch=1
        )

    return create_stream


@pytest.fixture
def run_with_stops(store, monkeypatch):
    """Run a streaming query to completion, restarting after a pre- and a post-commit failure."""

    def raise_stopped(*_):
        raise Stopped

    def run_with_restarts(start_query):
        inject_commit_failure(monkeypatch, store, 3)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(store).awaitTermination()
        reopened_store = reopen_store(store)
        monkeypatch.setattr(reopened_store.folder, "remove_created", raise_stopped)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(reopened_store).awaitTermination()
        start_query(reopen_store(store)).awaitTermination()
        return reopen_store(store)

    return run_with_restarts


def test_daily_sales_stream_matches_batch(awkward_shop, as_stream, run_with_stops):
    sales_stream = as_stream("raw_sales")
    store = run_with_stops(
        lambda store: live_tables.start_daily_sales_stream(store, sales_stream)
    )
    assert_same_rows(store.read(live_tables.DAILY_SALES_TABLE), awkward_shop.daily())


def test_lowest_prices_stream_matches_batch(awkward_shop, as_stream, run_with_stops):
    scrapes_stream = as_stream("comp_prices")
    store = run_with_stops(
        lambda store: live_tables.start_lowest_prices_stream(store, scrapes_stream)
    )
    actual_df = store.read(live_tables.LOWEST_PRICES_TABLE)
    assert_same_rows(
        actual_df.drop("scrape_count"), aggregate_lowest_prices(awkward_shop.scrapes())
    )
    eligible_scrapes_df = (
        awkward_shop.scrapes().filter("pay_type = 2").drop("competitor_price").dropna()
    )
    assert (
        actual_df.groupBy().sum("scrape_count").first()[0]
        == eligible_scrapes_df.count()
    )


def test_master_table_stream_matches_batch(awkward_shop, as_stream, run_with_stops):
    streams = as_stream("raw_sales"), as_stream("comp_prices")
    store = run_with_stops(
        lambda store: live_tables.start_master_table_stream(store, *streams)
    )
    assert_same_rows(store.read(live_tables.MASTER_TABLE), awkward_shop.master())


def test_demand_scores_stream_matches_batch(
    awkward_shop, as_stream, store, run_with_stops
):
    coefficients = store_coefficients(store, awkward_shop.features())
    feed_stream = as_stream("sales_feed")
    store = run_with_stops(
        lambda store: live_tables.start_demand_scores_stream(store, feed_stream)
    )
    actual_df = store.read(live_tables.DEMAND_SCORES_TABLE)
    daily_df = daily_sales(
        parse_sales_dates(awkward_shop.table("sales_feed").distinct())
    )
    assert_same_rows(
        actual_df, score_baseline(daily_df, coefficients).select(actual_df.columns)
    )


def test_late_scrape_does_not_overwrite_newer_price(spark, make_shop, store, tmp_path):
    landing_dir = str(tmp_path / "landing")

    def ingest_and_read_prices(*scrapes: tuple[str, float]) -> list[tuple]:
        rows = [("P1", f"2024-01-01 {time}", "C1", price, 2) for time, price in scrapes]
        make_shop(comp_prices=rows).table("comp_prices").write.mode("append").parquet(
            landing_dir
        )
        scrapes_stream = stream_table(spark, landing_dir, "comp_prices")
        live_tables.start_price_board_stream(
            reopen_store(store), scrapes_stream
        ).awaitTermination()
        prices_df = reopen_store(store).read(live_tables.PRICE_BOARD_TABLE)
        return collect_sorted_rows(
            prices_df.selectExpr("hour(scraped_at) AS hour", "competitor_price")
        )

    assert ingest_and_read_prices(("10:00:00", 8.0), ("09:00:00", 1.0)) == [(10, 8.0)]
    assert ingest_and_read_prices(
        ("08:00:00", 2.0), ("10:00:00", 7.0), ("25:00:00", 3.0)
    ) == [(10, 7.0)]
    assert ingest_and_read_prices(("11:00:00", 9.0), ("12:00:00", None)) == [(11, 9.0)]


def test_streaming_ingestion_matches_batch_load(spark, csv_folders, run_with_stops):
    store = run_with_stops(lambda store: ingest.ingest_files(store, *csv_folders, 1))
    batch_store = open_store(spark)
    warehouse.store_files(batch_store, *csv_folders)
    for table_name in warehouse.record_tables():
        assert_same_rows(store.read(table_name), batch_store.read(table_name))

    Path(csv_folders[0], "late.csv").write_text("header\nP3,1999-01-01,1,2.5\n")
    ingest.ingest_files(store, *csv_folders).awaitTermination()
    totals_df = ingest.compute_ingestion_totals(store)
    assert collect_sorted_rows(
        totals_df.filter("prod_id = 'P3'"), "row_count", "amount_sum"
    ) == [(1, 2.5)]
    assert totals_df.groupBy().sum("row_count").first()[0] == 81


def test_defaults_to_rocksdb_state_store_without_changing_session_config(
    spark, store, as_stream
):
    assert not any(spark.conf.get(key, None) for key in STREAM_DEFAULTS)
    query = live_tables.start_daily_sales_stream(store, as_stream("raw_sales"))
    assert not any(spark.conf.get(key, None) for key in STREAM_DEFAULTS)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_zero_net_quantity_yields_null_price_in_batch_feed_and_stream(
    spark, make_shop, store
):
    orderings = enumerate(permutations([0.1, 0.2, -0.1, -0.2]))
    rows = [
        (f"P{n}", "2024-01-01", quantity, 1.0)
        for n, ordering in orderings
        for quantity in ordering
    ]
    rows += [("tiny", "2024-01-01", quantity, 1e-9) for quantity in (1.0, -1.0, 1e-9)]
    shop = make_shop(
        raw_sales=rows, sales_feed=[(n, None, *row) for n, row in enumerate(rows)]
    )
    expected = [(0.0, None)] * 24 + [(pytest.approx(1e-9), pytest.approx(3))]
    assert collect_sorted_rows(shop.daily(), "qty_order", "price") == expected

    feeds.init_daily_sales(store, shop.sales().limit(0))
    for batch_filter in ("msg_id % 4 < 3", "msg_id % 4 = 3"):
        feeds.merge_sales_batch(store, shop.table("sales_feed").filter(batch_filter))
    assert (
        collect_sorted_rows(feeds.read_daily_sales(store), "qty_order", "price")
        == expected
    )

    sales_stream = stream_table(spark, f"{shop.folder}/raw_sales*", "raw_sales")
    live_tables.start_daily_sales_stream(store, sales_stream).awaitTermination()
    assert (
        collect_sorted_rows(
            store.read(live_tables.DAILY_SALES_TABLE), "qty_order", "price"
        )
        == expected
    )
