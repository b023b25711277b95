from collections import defaultdict

import pytest

from pricetide.operators.joins import join_lookup
from pricetide.operators.offers import join_all_offers
from pricetide.operators.reshape import build_column_names
from pricetide.plans.demand import IMPORTANCES_TABLE
from pricetide.queries.boosted import listed_demand_models
from pricetide.queries.daily import competitor_prices_wide_open
from pricetide.schemas import DAY_KEY
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.interruptions import reopen_store


def get_competitors_by_column(wide_df) -> dict[str, str]:
    return {
        c.name: c.metadata["competitor"]
        for c in wide_df.schema
        if "competitor" in c.metadata
    }


def test_competitor_codes_map_to_unique_valid_column_names():
    codes = ["C1", "c1", "C1", "price", "a.`b`", "箱", "灯"]
    expected_names = ["c1", "c1_2", "code_price", "code_a_b_", "code__", "code___2"]
    assert list(build_column_names(codes).values()) == expected_names


@pytest.fixture
def crowded_shop(make_shop):
    """Build a shop where P1 has 149 competitors and P2 has a single, different competitor."""
    days = [f"2024-01-{day:02}" for day in range(1, 16)]
    all_codes = [f"C{n}" for n in range(1, 151)]
    products = [("P1", all_codes[:-1]), ("P2", all_codes[-1:])]
    return make_shop(
        raw_sales=[
            (p, day, 1.0 + n % 4, 20.0)
            for p, _ in products
            for n, day in enumerate(days)
        ],
        comp_prices=[
            (p, day, code, 9.0, 2)
            for p, codes in products
            for code in codes
            for day in days
        ],
        product_list=products,
    )


def test_listed_demand_models_support_any_number_of_competitors(
    spark, crowded_shop, store
):
    report_df = listed_demand_models(spark, crowded_shop.folder, store.folder.path)
    assert collect_sorted_rows(report_df, "n_train", "n_test") == [(12, 3)] * 4
    features_by_product = (
        reopen_store(store)
        .read(IMPORTANCES_TABLE)
        .filter("feature RLIKE '^c[0-9]'")
        .groupBy("prod_id")
    )
    assert collect_sorted_rows(features_by_product.count()) == [("P1", 149), ("P2", 1)]


@pytest.mark.parametrize("tables", ["awkward_shop", "crowded_shop"])
def test_wide_table_contains_all_offers_for_days_with_sales(request, tables):
    shop = request.getfixturevalue(tables)
    daily_df, offers_df = shop.daily(), shop.offers()
    wide_df = join_all_offers(daily_df, offers_df)
    assert_same_rows(wide_df.select(daily_df.columns), daily_df)

    rows = wide_df.collect()
    actual_offers = []
    non_null_columns = defaultdict(set)
    competitors_by_column = get_competitors_by_column(wide_df)
    for row in rows:
        row_competitors = {
            name: code
            for name, code in competitors_by_column.items()
            if row[name] is not None
        }
        prices = [(code, row[name]) for name, code in row_competitors.items()]
        actual_offers += [(row.prod_id, row.date_order, *price) for price in prices]
        non_null_columns[row.prod_id] |= row_competitors.keys()
        assert row.offer_count == len(prices)
    assert sorted(actual_offers) == collect_sorted_rows(
        offers_df.join(daily_df, DAY_KEY, "left_semi")
    )
    assert all(
        row.product_columns == sorted(non_null_columns[row.prod_id]) for row in rows
    )


def test_product_wide_table_omits_competitors_without_offers(spark, awkward_shop):
    p2_competitors = get_competitors_by_column(
        competitor_prices_wide_open(spark, awkward_shop.folder, "P2")
    )
    p1_competitors = get_competitors_by_column(
        competitor_prices_wide_open(spark, awkward_shop.folder, "P1")
    )
    assert set(p2_competitors.values()) - set(p1_competitors.values()) == {"C4"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_plain_join(awkward_shop, how):
    daily_df = awkward_shop.daily()
    lookup_df = daily_df.filter("prod_id IN ('P1', 'P2') AND month = 12").selectExpr(
        "date_order", "prod_id AS other"
    )
    salted_df = join_lookup(
        daily_df, lookup_df, "date_order", "prod_id", how, max_bytes=0
    )
    assert_same_rows(salted_df, daily_df.join(lookup_df, "date_order", how))
