"""Incrementally update tables from batches of new, late, duplicate and corrected messages.

A message's effect depends only on its ID and version, so batches are idempotent and may arrive in
any order. After an interruption, it is safe to replay any batch that may not have been applied.

Processing cost scales with batch size, not history size. Daily sales and lowest prices are stored
as additive deltas, so each batch appends its deltas in one commit without reading those tables.
Processed IDs are stored sorted, and only the batch's ID range is scanned.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, max_by, struct, when

from pricetide.functions.cleaning import all_not_null
from pricetide.operators.daily import daily_sales, daily_sums
from pricetide.operators.features import prepare_features
from pricetide.operators.joins import broadcast_if_small
from pricetide.operators.offers import (
    join_offers,
    filter_immediate_payment,
    aggregate_lowest_prices,
)
from pricetide.operators.records import parse_sales_dates, parse_scrape_dates
from pricetide.operators.reshape import union_by_name
from pricetide.plans.demand import FEATURES_TABLE
from pricetide.runtime import run_concurrently
from pricetide.schemas import COMPETITORS, DAY_KEY, OFFER_KEY
from pricetide.sources.store import TableStore

MESSAGES_TABLE = "sales_messages"
DAILY_SUMS_TABLE = "daily_sales_sums"
LATEST_SCRAPES_TABLE = "latest_scrapes"
PRICE_COUNTS_TABLE = "competitor_price_counts"
PRICE_KEY = [*OFFER_KEY, "competitor_price"]


def init_daily_sales(store: TableStore, sales: DataFrame) -> None:
    """Initialize daily sales from the order history and clear the processed messages."""
    history = daily_sums(sales, lit("kept").alias("change_type"))
    with store.transaction():
        store.drop(MESSAGES_TABLE)
        store.replace(DAILY_SUMS_TABLE, history.sortWithinPartitions(DAY_KEY))


def merge_sales_batch(store: TableStore, messages: DataFrame) -> DataFrame:
    """Add order lines with a new ``msg_id`` to the daily sales and return the appended deltas."""
    order_lines = parse_sales_dates(messages, "msg_id").dropDuplicates(["msg_id"])
    with store.transaction():
        if MESSAGES_TABLE in store.names():
            processed_messages = _build_key_filter(messages, "msg_id")(
                store.read(MESSAGES_TABLE)
            )
            order_lines = order_lines.join(processed_messages, "msg_id", "left_anti")
        new_lines = store.append(
            MESSAGES_TABLE, order_lines.sortWithinPartitions("msg_id")
        )
        deltas = daily_sums(new_lines, lit("inserted").alias("change_type"))
        return store.append(DAILY_SUMS_TABLE, deltas.sortWithinPartitions(DAY_KEY))


def read_daily_sales(store: TableStore) -> DataFrame:
    """Return the current daily sales by aggregating the stored deltas.

    ``change_type`` is 'kept' for days found only in the history, 'inserted' for days found only
    in messages, and 'updated' for days found in both.
    """
    return daily_sales(store.read(DAILY_SUMS_TABLE), _change_type())


def upsert_scrape_batch(
    store: TableStore, messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest version of each ``scrape_id``, regardless of arrival order.

    Returns the stored rows for the batch's IDs before and after the upsert.
    """
    incoming = parse_scrape_dates(messages, "scrape_id", "sent_at")
    value_columns = [name for name in incoming.columns if name != "scrape_id"]
    incoming = incoming.withColumn("first_sent_at", col("sent_at"))
    existing = incoming.limit(0)
    if LATEST_SCRAPES_TABLE in store.names():
        existing = _build_key_filter(messages, "scrape_id")(
            store.read(LATEST_SCRAPES_TABLE)
        )
    latest = (
        union_by_name([incoming, existing])
        .groupBy("scrape_id")
        .agg(
            max_by(struct(*value_columns), "sent_at").alias("latest"),
            F.min("first_sent_at").alias("first_sent_at"),
        )
        .select("scrape_id", "latest.*", "first_sent_at")
        .sortWithinPartitions("scrape_id")
    )
    return existing, store.upsert(LATEST_SCRAPES_TABLE, latest, ["scrape_id"])


def read_latest_scrapes(store: TableStore) -> DataFrame:
    """Return the latest scrapes, flagging those received in multiple versions as ``corrected``."""
    is_corrected = col("sent_at") != col("first_sent_at")
    return store.read(LATEST_SCRAPES_TABLE).select(
        "scrape_id",
        *OFFER_KEY,
        "competitor_price",
        "pay_type",
        is_corrected.alias("corrected")
    )


def init_lowest_prices(store: TableStore, scrapes: DataFrame) -> None:
    """Initialize lowest prices from the scrape history and clear the processed messages."""
    history = aggregate_lowest_prices(
        scrapes, lit(1).cast("long").alias("scrape_count")
    )
    with store.transaction():
        store.drop(LATEST_SCRAPES_TABLE)
        store.replace(PRICE_COUNTS_TABLE, history.sortWithinPartitions(DAY_KEY))


def merge_price_batch(store: TableStore, messages: DataFrame) -> DataFrame:
    """Apply new and corrected scrapes to the lowest prices and return the appended deltas.

    A correction can raise a minimum or change a scrape's key, so scrapes are counted per price:
    a new version contributes +1, and the version it replaces is retracted with -1.
    """
    with store.transaction():
        previous, current = upsert_scrape_batch(store, messages)
        signed_counts = union_by_name(
            df.withColumn("scrape_count", lit(sign))
            for df, sign in ((previous, -1), (current, 1))
        )
        deltas = _aggregate_net_counts(
            filter_immediate_payment(signed_counts).filter(all_not_null(OFFER_KEY))
        )
        return store.append(PRICE_COUNTS_TABLE, deltas.sortWithinPartitions(DAY_KEY))


def read_lowest_prices(store: TableStore) -> DataFrame:
    """Return the current lowest price per product, day and competitor."""
    prices = _aggregate_net_counts(
        store.read(PRICE_COUNTS_TABLE).repartition(*OFFER_KEY)
    )
    return prices.groupBy(OFFER_KEY).agg(
        F.min("competitor_price").alias("competitor_price")
    )


def compact_changes(store: TableStore) -> None:
    """Compact the accumulated deltas to speed up reads without changing their results."""
    aggregators = {
        DAILY_SUMS_TABLE: lambda df: daily_sums(df, _change_type()),
        PRICE_COUNTS_TABLE: _aggregate_net_counts,
    }
    with store.transaction():
        for table_name in aggregators.keys() & store.names():
            store.replace(
                table_name,
                aggregators[table_name](store.read(table_name)).sortWithinPartitions(
                    DAY_KEY
                ),
            )


def init_master(store: TableStore, sales: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Initialize daily sales and lowest prices from historical data and return the master table."""
    with store.transaction():
        run_concurrently(
            store.spark,
            [
                lambda: init_daily_sales(store, sales),
                lambda: init_lowest_prices(store, scrapes),
            ],
        )
    return read_master(store)


def merge_both_feeds(
    store: TableStore, sales_messages: DataFrame, price_messages: DataFrame
) -> DataFrame:
    """Merge a batch from each feed in one commit and return the product and date of each delta."""
    merge_tasks = [
        lambda: merge_sales_batch(store, sales_messages),
        lambda: merge_price_batch(store, price_messages),
    ]
    with store.transaction():
        return union_by_name(run_concurrently(store.spark, merge_tasks)).select(DAY_KEY)


def read_master(
    store: TableStore, competitors: Sequence[str] = COMPETITORS
) -> DataFrame:
    """Return the stored daily sales joined with the stored competitor offers."""
    return _build_master(
        store.read(DAILY_SUMS_TABLE), store.read(PRICE_COUNTS_TABLE), competitors
    )


def init_features(store: TableStore, sales: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Initialize the feature table and its two upstream tables from historical data."""
    with store.transaction():
        return store.replace(
            FEATURES_TABLE, prepare_features(init_master(store, sales, scrapes))
        )


def refresh_features(
    store: TableStore, sales_messages: DataFrame, price_messages: DataFrame
) -> DataFrame:
    """Update the stored features with a batch from each feed and return the changed rows.

    A late-arriving sale can change the lags and calendar encodings of a product's other days, so
    features are fully recomputed for affected products. Only changed rows are upserted.
    """
    with store.transaction():
        filter_affected = _build_key_filter(
            merge_both_feeds(store, sales_messages, price_messages), "prod_id"
        )
        master = _build_master(
            filter_affected(store.read(DAILY_SUMS_TABLE)),
            filter_affected(store.read(PRICE_COUNTS_TABLE)),
        )
        changed_features = prepare_features(master).subtract(
            filter_affected(store.read(FEATURES_TABLE))
        )
        return store.upsert(
            FEATURES_TABLE, changed_features.sortWithinPartitions(DAY_KEY), DAY_KEY
        )


def _build_master(
    sales_sums: DataFrame,
    price_counts: DataFrame,
    competitors: Sequence[str] = COMPETITORS,
) -> DataFrame:
    prices = _aggregate_net_counts(price_counts.repartition(*DAY_KEY))
    return join_offers(daily_sales(sales_sums), prices, competitors)


def _change_type() -> Column:
    all_kept, all_inserted = (
        every(col("change_type") == change_type) for change_type in ("kept", "inserted")
    )
    return (
        when(all_kept, "kept")
        .when(all_inserted, "inserted")
        .otherwise("updated")
        .alias("change_type")
    )


def _aggregate_net_counts(price_counts: DataFrame) -> DataFrame:
    net_counts = price_counts.groupBy(PRICE_KEY).agg(
        F.sum("scrape_count").alias("scrape_count")
    )
    return net_counts.filter(col("scrape_count") != 0)


def _build_key_filter(
    batch: DataFrame, key_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a stored table to the keys present in ``batch``.

    The key range predicate is pushed down to the scan to skip row groups outside it. Small key
    sets are broadcast to avoid shuffling the remaining rows.
    """
    batch_keys = broadcast_if_small(batch.select(key_column).distinct())
    in_range = col(key_column).between(
        *batch.select(F.min(key_column), F.max(key_column)).first()
    )
    return lambda df: df.filter(in_range).join(batch_keys, key_column, "left_semi")
