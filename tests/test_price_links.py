import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pricetide.operators import price_links
from pricetide.operators.price_links import find_top_price_correlations
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_result_is_independent_of_block_and_chunk_size(awkward_shop, monkeypatch):
    daily_df = awkward_shop.daily()
    expected = find_top_price_correlations(daily_df).toArrow()
    monkeypatch.setattr(price_links, "CHUNK_SIZE", 2)
    assert_same_rows(find_top_price_correlations(daily_df, block_size=4), expected)


def test_correlates_overlapping_days_and_breaks_ties_by_product_id(spark):
    weekly = np.arange(80) % 7.0
    missing = np.full(80, np.nan)
    series = {
        "own": (np.concatenate([weekly[:40], missing[40:]]), weekly),
        "b": (missing, 100 - weekly),
        "a": (missing, 100 + weekly),
        "flat while shared": (
            missing,
            np.concatenate([np.full(40, 0.1), 900 + weekly[40:]]),
        ),
        "barely moving": (
            missing,
            np.concatenate([5 + weekly[:40] * 1e-5, 900 + weekly[40:]]),
        ),
        "too short": (missing, np.concatenate([missing[:11], weekly[11:]])),
    }
    days = pd.date_range("2024-01-01", periods=80).date
    daily_pdf = pd.concat(
        pd.DataFrame(
            {
                "prod_id": prod_id,
                "date_order": days,
                "qty_order": quantities,
                "price": prices,
            }
        )
        for prod_id, (quantities, prices) in series.items()
    )
    daily_df = spark.createDataFrame(
        pa.Table.from_pandas(daily_pdf, preserve_index=False)
    )
    pairs_df = find_top_price_correlations(daily_df)
    assert collect_sorted_rows(
        pairs_df, "pair_rank", "prod_id", "other_prod_id", "day_count", "correlation"
    ) == [
        (1, "own", "a", 40, pytest.approx(1)),
        (2, "own", "b", 40, pytest.approx(-1)),
        (3, "own", "barely moving", 40, pytest.approx(1)),
    ]


def test_series_are_shuffled_once_regardless_of_block_count(awkward_shop, capsys):
    find_top_price_correlations(awkward_shop.daily(), block_size=2).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Generate" not in plan
