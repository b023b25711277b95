from datetime import date

import pytest
from pyspark.sql.functions import count, count_if

from pricetide.operators import features
from pricetide.operators.features import SplitConfig
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_daily_price_is_quantity_weighted_and_null_for_zero_net_quantity(make_shop):
    shop = make_shop(
        raw_sales=[
            ("P1", "2024-01-01", 3.0, 30.0),
            (" P1", "2024/01/01", 1.0, 20.0),
            ("P1", "2024-01-02", 1.0, 10.0),
            ("P1", "2024-01-02", -1.0, -9.0),
        ]
    )
    assert collect_sorted_rows(shop.daily()) == [
        ("P1", date(2024, 1, 1), 4.0, 50.0, 12.5, "monday", 1),
        ("P1", date(2024, 1, 2), 0.0, 1.0, None, "tuesday", 1),
    ]


def test_lags_count_sales_days_and_backfill_with_first_quantity(make_shop):
    qty_by_date = {
        "2024-01-01": 5.0,
        "2024-01-20": None,
        "2024-03-01": 7.0,
        "2024-03-02": 8.0,
    }
    shop = make_shop(
        raw_sales=[("P1", day, quantity, 1.0) for day, quantity in qty_by_date.items()]
    )
    columns = "date_order", "qty_lag_1", "qty_lag_2", "qty_lag_3", "cumsum_lag_3"
    assert [
        row[1:]
        for row in collect_sorted_rows(features.add_lags(shop.daily()), *columns)
    ] == [
        (5.0, 5.0, 5.0, 10.0),
        (5.0, 5.0, 5.0, 10.0),
        (None, 5.0, 5.0, 10.0),
        (7.0, None, 5.0, 5.0),
    ]
    no_backfill_df = features.prepare_features(shop.master(), backfill=False)
    assert [lag for _, lag in collect_sorted_rows(no_backfill_df, *columns[:2])] == [
        None,
        5.0,
        None,
        7.0,
    ]


def test_missing_offers_are_mean_imputed_unless_competitor_has_no_offers(spark):
    master_df = spark.createDataFrame(
        [
            ("P1", 1, 10.0, None, 20.0, None),
            ("P1", 2, None, 8.0, None, None),
            ("P1", 3, None, None, None, None),
        ],
        "prod_id string, day int, a double, b double, c double, d double",
    )
    assert collect_sorted_rows(
        features.impute_offers(master_df, ["a", "b", "c", "d"])
    ) == [
        ("P1", 1, 10.0, 15.0, 20.0, None, 1),
        ("P1", 2, 8.0, 8.0, 8.0, None, 2),
    ]


def test_calendar_encoding_reproduces_features_of_source_data(awkward_shop):
    encoding_df = features.build_calendar_encoding(awkward_shop.daily())
    encoded_df = features.prepare_features_with_encoding(
        awkward_shop.master(), encoding_df
    )
    assert_same_rows(
        encoded_df.drop("unseen_day_week", "unseen_month"), awkward_shop.features()
    )
    assert encoded_df.filter("unseen_day_week OR unseen_month").isEmpty()


def test_calendar_encoding_is_stable_when_new_dates_are_added(make_shop):
    history = [("P1", "2023-05-01", 1.0, 1.0), ("P1", "2023-11-01", 1.0, 1.0)]
    encoding_df = features.build_calendar_encoding(make_shop(raw_sales=history).daily())
    updated_master_df = make_shop(
        raw_sales=[*history, ("P1", "2024-01-03", 1.0, 1.0)]
    ).master()
    encoded_df = features.prepare_features_with_encoding(updated_master_df, encoding_df)
    may, november, january = collect_sorted_rows(
        encoded_df, "date_order", "day_week", "month", "unseen_month"
    )
    assert [may[1:], november[1:], january[1:]] == [
        (0, 0, False),
        (1, 1, False),
        (1, 1, True),
    ]


def test_split_has_exact_sizes_and_is_independent_of_partitioning_and_other_products(
    awkward_shop,
):
    features_df = awkward_shop.features()
    split_config = SplitConfig(fraction=0.6, seed=1)
    split_df = features.assign_train_test_split(features_df, split_config)
    counts_df = split_df.groupBy("prod_id").agg(
        count("*"), count_if(features.is_training())
    )
    assert all(
        n_train == round(0.6 * n_total) for _, n_total, n_train in counts_df.collect()
    )

    single_product_df = features.assign_train_test_split(
        features_df.filter("prod_id = 'P1'").repartition(7), split_config
    )
    assert_same_rows(single_product_df, split_df.filter("prod_id = 'P1'"))
    reseeded_df = features.assign_train_test_split(
        features_df, SplitConfig(fraction=0.6, seed=2)
    )
    assert not split_df.subtract(reseeded_df).isEmpty()


def test_split_config_rejects_zero_training_fraction():
    with pytest.raises(ValueError):
        SplitConfig(fraction=0)


def test_drop_list_takes_precedence_and_target_is_excluded_from_features(spark):
    df = spark.createDataFrame(
        [], "price int, month int, qty_order int, split_set string"
    )
    assert features.resolve_feature_columns(df, keep=["qty_order", "month"]) == [
        "month"
    ]
    assert features.resolve_feature_columns(df, keep=["month"], drop=["month"]) == [
        "price"
    ]
    for invalid_kwargs in ({}, {"keep": ["colour"]}):
        with pytest.raises(ValueError):
            features.resolve_feature_columns(df, **invalid_kwargs)
