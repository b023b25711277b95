"""Build the tables for exploratory charts of demand, own prices and competitor prices."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from pricetide.operators import cross_product, distributions, smoothing
from pricetide.operators.daily import monthly_means, weekday_means
from pricetide.operators.market import join_offers_with_sales
from pricetide.operators.offers import join_offers
from pricetide.operators.reshape import union_by_name
from pricetide.plans.warehouse import DAILY_SALES_TABLE
from pricetide.runtime import materialize, run_concurrently
from pricetide.sources.store import TableStore

FOCUS_PRODUCT = "P1"
COMPARED_PRODUCTS = ("P6", "P9")


def write_exploration_report(
    store: TableStore,
    daily_df: DataFrame,
    offers: DataFrame,
    products: DataFrame,
    focus_product: str = FOCUS_PRODUCT,
    compared_products: Sequence[str] = COMPARED_PRODUCTS,
) -> DataFrame:
    """Overwrite the twelve report tables in one commit and return their row counts.

    Daily sales and offers are materialized and reused, so the raw tables are scanned only once.
    ``price_pair_smooth`` uses the last product in ``compared_products``.
    """
    with store.transaction():
        daily_df, offers = run_concurrently(
            store.spark,
            [
                partial(store.replace, DAILY_SALES_TABLE, daily_df),
                partial(materialize, offers),
            ],
        )
        builders = {
            "competitor_density": lambda: distributions.estimate_densities(offers),
            "qty_price_smooth": lambda: smoothing.demand_curves(daily_df),
            "cross_price_smooth": lambda: smoothing.cross_demand_curves(
                daily_df, focus_product
            ),
            "price_pair_smooth": lambda: smoothing.price_pair_curves(
                daily_df, compared_products[-1]
            ),
            "cross_product_prices": lambda: cross_product.pair_with_all_prices(
                daily_df, products
            ),
            "cross_product_wide": lambda: cross_product.join_pivoted_prices(
                daily_df, compared_products
            ),
            "competitor_box_stats": lambda: distributions.compute_box_stats(offers),
            "qty_vs_competitor_price": lambda: join_offers_with_sales(daily_df, offers),
            "master_table": lambda: join_offers(daily_df, offers),
            "monthly_sales": lambda: monthly_means(daily_df),
            "weekday_sales": lambda: weekday_means(daily_df),
        }

        def write_table(table_name: str) -> None:
            store.replace(table_name, builders[table_name]())

        run_concurrently(
            store.spark, [partial(write_table, table_name) for table_name in builders]
        )
    return union_by_name(
        store.read(table_name).select(
            lit(table_name).alias("table_name"), count("*").alias("row_count")
        )
        for table_name in [DAILY_SALES_TABLE, *builders]
    )
