import math
from datetime import date, datetime

from pyspark.sql.functions import col

from pricetide.functions.cleaning import (
    clean_code,
    finite_or_null,
    parse_date,
    parse_timestamp,
)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_clean_code_trims_only_spaces(spark):
    cases = {
        " P1  ": "P1",
        "p1": "p1",
        "\tP1": "\tP1",
        "箱 灯": "箱 灯",
        "  ": None,
        None: None,
    }
    assert apply(spark, clean_code, cases) == list(cases.values())


def test_nan_and_infinities_are_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.0, -1e308]
    assert apply(spark, finite_or_null, values, "double") == [
        None,
        None,
        None,
        None,
        0.0,
        -1e308,
    ]


def test_parse_date_requires_valid_date_in_first_ten_characters(spark):
    valid_dates = ["2024-02-29", "2024/02/29", "2024-02-29 25:61:00", "2024-02-291"]
    invalid_dates = [
        "2023-02-29",
        "2024-02/29",
        "2024-2-29 ",
        "2024-02-2 ",
        "2024-02-2T",
        " 2024-02-29",
    ]
    invalid_dates += ["29/02/2024", "20240229", "0000-01-01", "", None]
    assert apply(spark, parse_date, valid_dates) == [date(2024, 2, 29)] * len(
        valid_dates
    )
    assert apply(spark, parse_date, invalid_dates) == [None] * len(invalid_dates)


def test_parse_timestamp_is_strict_and_ignores_daylight_saving(spark):
    cases = {
        "2023/09/24 02:30:00": datetime(2023, 9, 24, 2, 30),
        "2023-09-24 23:59:59": datetime(2023, 9, 24, 23, 59, 59),
        "2023-09-24 24:00:00": None,
        "2023-09-24 2:30:00": None,
        "2023-09-24 02:30:00\n": None,
        "2023-09-31 02:30:00": None,
        "2023-09-24": None,
    }
    assert apply(spark, parse_timestamp, cases) == list(cases.values())
