"""Competitor offers in long and wide format, and joins to the shop's daily sales.

An offer is a competitor's lowest immediate-payment price for a product on a day.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from pricetide.functions.cleaning import all_not_null
from pricetide.operators.reshape import build_column_names, pivot_min
from pricetide.runtime import materialize
from pricetide.schemas import (
    COMPETITORS,
    DAY_KEY,
    PAY_TYPE_IMMEDIATE,
    OFFER_KEY,
    PAIR_KEY,
)


def filter_immediate_payment(scrapes: DataFrame) -> DataFrame:
    """Keep only scrapes of immediate-payment prices."""
    return scrapes.filter(col("pay_type") == PAY_TYPE_IMMEDIATE)


def aggregate_lowest_prices(scrapes: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the lowest immediate-payment price per product, day and competitor.

    The price is null if none of the scraped prices could be parsed.
    """
    return (
        filter_immediate_payment(scrapes)
        .filter(all_not_null(OFFER_KEY))
        .groupBy(OFFER_KEY)
        .agg(F.min("competitor_price").alias("competitor_price"), *extra_aggregates)
    )


def build_daily_offers(scrapes: DataFrame) -> DataFrame:
    """Return the rows of ``aggregate_lowest_prices`` that have a non-null price."""
    return aggregate_lowest_prices(scrapes.filter(col("competitor_price").isNotNull()))


def pivot_offers(
    prices: DataFrame, competitors: Sequence[str] = COMPETITORS
) -> DataFrame:
    """Pivot offers or immediate-payment scrapes to one offer column per listed competitor."""
    return pivot_min(prices, DAY_KEY, "competitor", "competitor_price", competitors)


def join_offers(
    daily: DataFrame, prices: DataFrame, competitors: Sequence[str] = COMPETITORS
) -> DataFrame:
    """Build the master table by left joining daily sales to each listed competitor's offers.

    Both sides are aggregated by product and day, so the join needs no additional shuffle.
    """
    return daily.join(pivot_offers(prices, competitors), DAY_KEY, "left")


def join_all_offers(daily: DataFrame, offers: DataFrame) -> DataFrame:
    """Add a column to daily sales for every competitor that has an offer on a selling day.

    No competitor column is entirely null, so single-product input yields that product's own wide
    table. With several products, ``product_columns`` lists the populated columns for each. Each
    column's metadata holds the original competitor code.

    Offers are shuffled as one sparse map per product and day, then expanded into columns.
    """
    joined = materialize(daily.join(offers, DAY_KEY, "left"))
    competitor = col("competitor")
    codes = joined.select(competitor).dropna().distinct()
    names = build_column_names(sorted(row.competitor for row in codes.collect()))
    offer_cols = [
        try_element_at("offers", lit(code)).alias(name, metadata={"competitor": code})
        for code, name in names.items()
    ]
    offer = when(competitor.isNotNull(), struct(competitor, "competitor_price"))
    entries = collect_list(offer)
    offer_maps = joined.groupBy(daily.columns).agg(
        map_from_entries(entries).alias("offers")
    )

    code_to_name = map_from_arrays(
        _string_array_literal(names.keys()), _string_array_literal(names.values())
    )
    populated_cols = sort_array(collect_list(try_element_at(code_to_name, competitor)))
    products = joined.select(PAIR_KEY).distinct().groupBy("prod_id")
    offer_count = size("offers").cast("long").alias("offer_count")
    return offer_maps.join(
        products.agg(populated_cols.alias("product_columns")), "prod_id"
    ).select(*daily.columns, offer_count, *offer_cols, "product_columns")


def compute_coverage(daily: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the fraction of selling days with an offer, per product and competitor.

    Selling days are unioned with the offers as rows with a null competitor. Both inputs are
    already at daily grain, so a single shuffle by product covers both matching and counting.
    """
    is_sale = isnull("competitor")
    by_product = Window.partitionBy("prod_id")
    return (
        offers.select(OFFER_KEY)
        .unionByName(daily.select(DAY_KEY), allowMissingColumns=True)
        .withColumn("selling_days", count_if(is_sale).over(by_product))
        .withColumn(
            "sold", F.max(is_sale).over(by_product.orderBy(DAY_KEY).rangeBetween(0, 0))
        )
        .filter(col("sold") & ~is_sale)
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("priced_days"), F.max("selling_days").alias("selling_days")
        )
        .withColumn("coverage", col("priced_days") / col("selling_days"))
    )


def filter_listed_offers(offers: DataFrame, product_list: DataFrame) -> DataFrame:
    """Keep offers from the competitors that analysts have listed for each product."""
    listed_pairs = product_list.select(
        "prod_id", explode("competitors").alias("competitor")
    )
    return offers.join(listed_pairs, PAIR_KEY, "left_semi")


def get_listed_competitors(product_list: DataFrame) -> tuple[str, ...]:
    """Return the distinct competitors in the manually maintained list, for use as pivot values."""
    codes = product_list.select(
        explode(array_compact("competitors")).alias("code")
    ).distinct()
    return tuple(sorted(row.code for row in codes.collect()))


def filter_by_product_list(
    daily: DataFrame, offers: DataFrame, product_list: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter daily sales to listed products, and offers to each product's listed competitors."""
    return daily.join(product_list, "prod_id", "left_semi"), filter_listed_offers(
        offers, product_list
    )


def filter_days_with_listed_offer(
    daily: DataFrame, offers: DataFrame, product_list: DataFrame
) -> DataFrame:
    """Keep each listed product's selling days with an offer from one of its listed competitors."""
    offer_counts = (
        filter_listed_offers(offers, product_list)
        .groupBy(DAY_KEY)
        .agg(count("*").cast("int").alias("offer_count"))
    )
    return (
        daily.join(product_list, "prod_id", "left_semi")
        .join(offer_counts, DAY_KEY)
        .select(*DAY_KEY, "qty_order", "price", "offer_count")
    )


def _string_array_literal(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")
