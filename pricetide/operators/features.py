"""Feature engineering and train/test splitting for the master table.

The transformations use windows partitioned by product, so chaining them needs only one shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    first,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    md5,
    month,
    row_number,
    struct,
    try_element_at,
    when,
)

from pricetide.functions.calendar import weekday_alphabetical_index, weekday_name
from pricetide.functions.cleaning import all_not_null, evaluate_once
from pricetide.functions.numeric import count_non_null, mean_non_null, sum_non_null
from pricetide.operators.cross_product import add_lead_prices
from pricetide.operators.reshape import build_column_names
from pricetide.schemas import COMPETITOR_COLUMNS, COMPETITORS, DAY_KEY

TARGET = "qty_order"
SPLIT_COLUMNS = ("split_rank", "n_train", "split_set")

# Columns of the prepared features that identify a row or leak the target.
NON_FEATURE_COLUMNS = ("prod_id", "revenue", "date_order")


@dataclass(frozen=True)
class SplitConfig:
    """Configuration for row eligibility and the train/test split.

    A day is eligible if it has an offer from one of ``competitors``. ``fraction`` of each
    product's eligible days are sampled for training, using ``seed``.
    """

    fraction: float = 0.8
    seed: int = 200
    competitors: tuple[str, ...] = COMPETITORS

    def __post_init__(self):
        if not 0 < self.fraction <= 1:
            raise ValueError(
                f"the training fraction must be in (0, 1], not {self.fraction}"
            )

    @property
    def offer_columns(self) -> list[str]:
        return list(build_column_names(self.competitors).values())


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature selection. ``drop`` overrides ``keep``; the default is all features."""

    keep: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop unselected features, always retaining the key, revenue, target and split columns."""
        if not (self.keep or self.drop):
            return df
        selected = resolve_feature_columns(df, self.keep, self.drop)
        if set(selected).isdisjoint(feature_columns(df)):
            raise ValueError(f"{self} leaves no feature")
        return df.drop(*(name for name in feature_columns(df) if name not in selected))


def is_training() -> Column:
    return col("split_set") == "train"


def lagged_quantity(steps: int, backfill: bool = True) -> Column:
    """Return the quantity lagged by ``steps`` selling days.

    Where the history is too short, ``backfill`` uses the product's first quantity, which leaks
    the target on the first day. Without it the value is null and the day is not a model row.
    """
    by_date = Window.partitionBy("prod_id").orderBy("date_order")
    if backfill:
        return first("qty_order").over(by_date.rowsBetween(-steps, Window.currentRow))
    return lag("qty_order", steps).over(by_date)


def add_lags(daily: DataFrame, backfill: bool = True) -> DataFrame:
    """Add quantity lags for the previous three selling days, and the sum of lags 2 and 3."""
    lags = {f"qty_lag_{steps}": lagged_quantity(steps, backfill) for steps in (1, 2, 3)}
    older_lags_sum = sum_non_null(["qty_lag_2", "qty_lag_3"])
    return daily.withColumns(lags).withColumn("cumsum_lag_3", older_lags_sum)


def prepare_features(master: DataFrame, backfill: bool = True) -> DataFrame:
    """Ordinal-encode weekday and month, and add the previous selling day's quantity.

    Each code is the value's zero-based dense rank within the product, with weekdays ordered
    alphabetically and months numerically.
    """
    codes = {
        name: _dense_rank_in_product(ordinal)
        for name, ordinal in _calendar_ordinals().items()
    }
    return master.withColumn("qty_lag_1", lagged_quantity(1, backfill)).withColumns(
        codes
    )


def prepare_extended_features(master: DataFrame) -> DataFrame:
    """Extend ``prepare_features`` with the lead products' prices and the sum of lags 2 and 3."""
    lagged = add_lags(prepare_features(add_lead_prices(master)))
    return lagged.drop("qty_lag_2", "qty_lag_3").fillna(0, "cumsum_lag_3")


def build_calendar_encoding(daily: DataFrame) -> DataFrame:
    """Build a lookup of the weekday and month codes ``prepare_features`` assigns per product."""
    fields = [
        struct(
            lit(name).alias("field_name"),
            _calendar_value(name, steps=0).alias("field_value"),
            ordinal.alias("place"),
        )
        for name, ordinal in _calendar_ordinals().items()
    ]
    code = (
        row_number().over(Window.partitionBy("prod_id", "field_name").orderBy("place"))
        - 1
    )
    return (
        daily.select("prod_id", inline(array(*fields)))
        .groupBy("prod_id", "field_name", "field_value", "place")
        .agg(count("*").alias("day_count"))
        .select("prod_id", "field_name", "field_value", code.alias("code"), "day_count")
    )


def prepare_features_with_encoding(master: DataFrame, encoding: DataFrame) -> DataFrame:
    """Like ``prepare_features``, but use the encoding that a stored model was trained with.

    New data must not change a fitted model's codes. A weekday or month missing from a product's
    encoding takes the code of the nearest known value, preferring the earlier on ties, and is
    flagged in ``unseen_day_week`` or ``unseen_month``. For a product with no encoding, both codes
    and both flags are null.
    """
    entries = collect_list(struct(concat_ws("=", "field_name", "field_value"), "code"))
    encoding_maps = encoding.groupBy("prod_id").agg(
        map_from_entries(entries).alias("book")
    )
    columns = {}
    for name, max_offset in {"day_week": 3, "month": 6}.items():
        codes = [
            try_element_at(
                "book", concat_ws("=", lit(name), _calendar_value(name, steps))
            )
            for steps in sorted(range(-max_offset, max_offset + 1), key=abs)
        ]
        columns[name] = coalesce(*codes)
        columns[f"unseen_{name}"] = when(isnotnull("book"), codes[0].isNull())
    lagged = master.withColumn("qty_lag_1", lagged_quantity(1))
    return (
        lagged.join(encoding_maps, "prod_id", "left").withColumns(columns).drop("book")
    )


def impute_offers(
    master: DataFrame, columns: Sequence[str] = COMPETITOR_COLUMNS
) -> DataFrame:
    """Keep days with at least one offer, and impute missing offers with the row mean.

    A competitor that never offers a product stays null for that product. ``filled_count`` is the
    number of values imputed in each row.
    """
    by_product = Window.partitionBy("prod_id")
    imputed = {
        name: coalesce(name, when(count(name).over(by_product) > 0, col("mean_offer")))
        for name in columns
    }
    return (
        _filter_days_with_offer(master, columns)
        .withColumns(
            {"mean_offer": mean_non_null(columns), "present": count_non_null(columns)}
        )
        .withColumns(imputed)
        .withColumn("filled_count", count_non_null(columns) - col("present"))
        .drop("mean_offer", "present")
    )


def filter_model_rows(
    features: DataFrame, columns: Sequence[str] = COMPETITOR_COLUMNS
) -> DataFrame:
    """Keep the rows a model can use: those with a price, a lagged quantity and an offer."""
    return _filter_days_with_offer(
        features.filter(all_not_null(["price", "qty_lag_1"])), columns
    )


def assign_train_test_split(
    features: DataFrame, split: SplitConfig = SplitConfig()
) -> DataFrame:
    """Assign each product's model rows to 'train' or 'test' in exact proportion.

    Rows are ranked by a hash of product, day and seed, so the split depends neither on
    partitioning nor on other products. Adds ``split_rank``, ``n_train`` and ``split_set``.
    """
    row_hash = md5(concat_ws("|", *DAY_KEY, lit(split.seed)))
    by_hash = Window.partitionBy("prod_id").orderBy("ticket", "date_order")
    full_partition = by_hash.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_train = floor(count("*").over(full_partition) * split.fraction + 0.5)
    split_set = when(col("split_rank") <= col("n_train"), "train").otherwise("test")
    return (
        filter_model_rows(features, split.offer_columns)
        .withColumn("ticket", row_hash)
        .withColumns({"split_rank": row_number().over(by_hash), "n_train": n_train})
        .withColumn("split_set", split_set)
        .drop("ticket")
    )


def filled_split_rows(
    features: DataFrame, split: SplitConfig = SplitConfig()
) -> DataFrame:
    """Return the same rows and split as ``assign_train_test_split``, with offers imputed."""
    return assign_train_test_split(
        impute_offers(features, split.offer_columns).drop("filled_count"), split
    )


def resolve_feature_columns(
    df: DataFrame,
    keep: Sequence[str] = (),
    drop: Sequence[str] = (),
    target: str = TARGET,
) -> list[str]:
    """Return the feature column names: all except ``drop`` if given, otherwise those in ``keep``.

    The target and split columns are always excluded.
    """
    requested = drop or keep
    if not requested:
        raise ValueError("name the columns to keep or the columns to drop")
    if unknown := [name for name in requested if name not in df.columns]:
        raise ValueError(f"no such columns: {unknown}")
    selected = [name for name in df.columns if name not in drop] if drop else keep
    return [name for name in selected if name != target and name not in SPLIT_COLUMNS]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the names of all columns that a model may use as features."""
    return resolve_feature_columns(
        df, drop=[name for name in NON_FEATURE_COLUMNS if name in df.columns]
    )


def select_feature_matrix(
    df: DataFrame, keep: Sequence[str] = (), drop: Sequence[str] = ()
) -> DataFrame:
    """Select the key columns, ``split_set``, the requested features and the target."""
    features = [
        name for name in resolve_feature_columns(df, keep, drop) if name not in DAY_KEY
    ]
    return df.select(*DAY_KEY, "split_set", *features, TARGET)


def _filter_days_with_offer(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep days with at least one non-null offer.

    Filtering directly on many columns makes the optimizer infer exponentially many constraints.
    """
    has_offer = evaluate_once(coalesce(*columns).isNotNull())
    return df.withColumn("has_offer", has_offer).filter("has_offer").drop("has_offer")


def _calendar_ordinals() -> dict[str, Column]:
    """Return the sort keys for ordinal encoding: weekdays by name, months by number."""
    return {
        "day_week": weekday_alphabetical_index("date_order"),
        "month": month("date_order"),
    }


def _calendar_value(name: str, steps: int) -> Column:
    """Return the weekday ``steps`` days, or the month ``steps`` months, after the row's date."""
    if name == "day_week":
        return weekday_name(date_add("date_order", steps))
    return month(add_months("date_order", steps)).cast("string")


def _dense_rank_in_product(ordinal: Column) -> Column:
    """Return the zero-based dense rank within each product, using a bitmask to avoid a sort."""
    bit = call_function("shiftleft", lit(1), ordinal)
    seen_mask = bit_or(bit).over(Window.partitionBy("prod_id"))
    return bit_count(seen_mask.bitwiseAND(bit - 1))
