"""Score price scenarios and new dates with stored boosted models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from pricetide.functions.numeric import mean_non_null
from pricetide.models import boosted
from pricetide.models.boosted import SEED
from pricetide.models.trees import BoostingSettings
from pricetide.operators.features import (
    TARGET,
    SplitConfig,
    prepare_features_with_encoding,
)
from pricetide.plans.demand import (
    BOOSTED_MODELS_TABLE,
    CALENDAR_ENCODING_TABLE,
    COMPETITORS_METADATA_KEY,
    KNOWN_DAYS_TABLE,
)
from pricetide.runtime import materialize
from pricetide.schemas import COMPETITORS, DAY_KEY
from pricetide.sources.store import TableStore

SCENARIO_MODELS_TABLE = "scenario_models"
PRICE_PERCENTAGES = (90, 95, 100, 105, 110)


def store_scenario_models(
    store: TableStore,
    split_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Fit and store per-product boosted models with fixed settings, leaving tuned models intact."""
    return store.replace(SCENARIO_MODELS_TABLE, boosted.fit(split_df, settings, seed))


def score_price_scenarios(
    store: TableStore,
    features: DataFrame,
    percentages: Sequence[int] = PRICE_PERCENTAGES,
) -> DataFrame:
    """Predict quantity and revenue per price scenario with the stored models, without refitting."""
    return boosted.predict_price_scenarios(
        features, store.read(SCENARIO_MODELS_TABLE), percentages
    )


def get_fitted_competitors(store: TableStore) -> tuple[str, ...]:
    """Return the competitors whose offers were used to fit the tuned models."""
    return tuple(store.note(COMPETITORS_METADATA_KEY, COMPETITORS))


def score_new_days(store: TableStore, master: DataFrame) -> DataFrame:
    """Score each product and date in ``master`` that the stored tuned models have not seen.

    ``master`` should include earlier dates so the lagged quantity can be computed. Rows that
    cannot be scored have a null ``y_pred`` and the first applicable ``reason``: 'no_model',
    'no_price', 'no_previous_quantity' or 'no_offer'. ``unseen_day_week`` and ``unseen_month`` flag
    rows that fell back to the nearest weekday or month in the product's sales history.
    """
    offer_columns = SplitConfig(competitors=get_fitted_competitors(store)).offer_columns
    models = store.read(BOOSTED_MODELS_TABLE)
    skip_reason = (
        when(isnull("n_estimators"), "no_model")
        .when(isnull("price"), "no_price")
        .when(isnull("qty_lag_1"), "no_previous_quantity")
        .when(coalesce(*offer_columns).isNull(), "no_offer")
    )
    imputed_offers = {
        name: coalesce(name, mean_non_null(offer_columns)) for name in offer_columns
    }
    new_days = materialize(
        prepare_features_with_encoding(master, store.read(CALENDAR_ENCODING_TABLE))
        .join(store.read(KNOWN_DAYS_TABLE), DAY_KEY, "left_anti")
        .join(models.select("prod_id", "n_estimators"), "prod_id", "left")
        .withColumns(imputed_offers | {"reason": skip_reason})
    )
    scorable_df = new_days.filter(isnull("reason")).select(*master.columns, "qty_lag_1")
    predictions = boosted.predict(scorable_df, models).select(*DAY_KEY, "y_pred")
    return new_days.join(predictions, DAY_KEY, "left").select(
        *DAY_KEY,
        "price",
        col(TARGET).alias("y_test"),
        "y_pred",
        "reason",
        "unseen_day_week",
        "unseen_month",
    )
