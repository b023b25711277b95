"""Tables updated incrementally from streams of raw order lines and price scrapes.

The streams use the same operators as the batch jobs, so both produce the same rows. Late data
always counts toward its event date, so there is no watermark: the state holds one small entry
per output row. State is stored on disk in RocksDB unless the session configures another provider.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions.cleaning import all_not_null, parse_timestamp
from pricetide.models.linear import score_baseline
from pricetide.operators.daily import daily_sales
from pricetide.operators.offers import filter_immediate_payment, aggregate_lowest_prices
from pricetide.operators.records import parse_sales_dates, parse_scrape_dates
from pricetide.operators.reshape import min_per_code, union_by_name
from pricetide.plans.demand import COEFFICIENTS_TABLE
from pricetide.schemas import (
    COMPETITORS,
    DAY_KEY,
    PAY_TYPE_DEFERRED,
    PAY_TYPE_IMMEDIATE,
    OFFER_KEY,
    PAIR_KEY,
)
from pricetide.sources.store import TableStore
from pricetide.streaming.sinks import start_upsert_stream

DAILY_SALES_TABLE = "live_sales_agg"
LOWEST_PRICES_TABLE = "live_min_competitor_price"
MASTER_TABLE = "live_master_table"
PRICE_BOARD_TABLE = "live_price_board"
DEMAND_SCORES_TABLE = "live_demand_scores"


def start_daily_sales_stream(
    store: TableStore, raw_sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Aggregate order lines into daily sales and upsert them into ``live_sales_agg``."""
    agg_df = daily_sales(parse_sales_dates(raw_sales))
    return start_upsert_stream(agg_df, store, DAILY_SALES_TABLE, DAY_KEY, interval)


def start_lowest_prices_stream(
    store: TableStore, raw_scrapes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each day's lowest immediate-payment prices and their scrape counts."""
    agg_df = aggregate_lowest_prices(
        parse_scrape_dates(raw_scrapes), count("*").alias("scrape_count")
    )
    return start_upsert_stream(agg_df, store, LOWEST_PRICES_TABLE, OFFER_KEY, interval)


def start_master_table_stream(
    store: TableStore,
    raw_sales: DataFrame,
    raw_scrapes: DataFrame,
    interval: str | None = None,
    competitors: Sequence[str] = COMPETITORS,
) -> StreamingQuery:
    """Upsert daily sales and competitor offers from two streams into ``live_master_table``.

    A stream-stream join would keep every raw row in state. Instead, both streams are unioned
    into one aggregation, which holds a day's offers in state until its first sale arrives.
    """
    sales = parse_sales_dates(raw_sales).withColumn("is_sale", lit(True))
    scrapes = filter_immediate_payment(parse_scrape_dates(raw_scrapes)).filter(
        col("competitor").isin(*competitors)
    )
    agg_df = daily_sales(
        union_by_name([sales, scrapes]),
        *min_per_code("competitor", "competitor_price", competitors),
        bool_or("is_sale").alias("sold"),
    )
    return start_upsert_stream(
        agg_df.filter("sold").drop("sold"), store, MASTER_TABLE, DAY_KEY, interval
    )


def start_price_board_stream(
    store: TableStore, raw_scrapes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest price per product, competitor and pay type into ``live_price_board``.

    Scrapes are ordered by event time, not arrival time, with ties broken by the lowest price.
    Scrapes missing an exact timestamp or a price are filtered out.
    """
    key = [*PAIR_KEY, "pay_type"]
    scrapes = raw_scrapes.withColumn(
        "scraped_at", parse_timestamp(col("date_extraction_str"))
    )
    latest = F.max(struct("scraped_at", (-col("competitor_price")).alias("cheapness")))
    latest_prices = (
        parse_scrape_dates(scrapes, "scraped_at")
        .filter(col("pay_type").isin(PAY_TYPE_DEFERRED, PAY_TYPE_IMMEDIATE))
        .filter(all_not_null([*key, "scraped_at", "competitor_price"]))
        .groupBy(key)
        .agg(
            latest["scraped_at"].alias("scraped_at"),
            (-latest["cheapness"]).alias("competitor_price"),
        )
    )
    return start_upsert_stream(latest_prices, store, PRICE_BOARD_TABLE, key, interval)


def start_demand_scores_stream(
    store: TableStore, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert running daily sales and baseline predictions into ``live_demand_scores``.

    Messages are deduplicated by ``msg_id``, however late a duplicate arrives. Scoring uses the
    snapshot of ``linear_coefficients`` taken when the stream starts.
    """
    agg_df = daily_sales(parse_sales_dates(messages.dropDuplicates(["msg_id"])))
    scores = score_baseline(
        agg_df.select(*DAY_KEY, "qty_order", "price"), store.read(COEFFICIENTS_TABLE)
    )
    return start_upsert_stream(scores, store, DEMAND_SCORES_TABLE, DAY_KEY, interval)
