"""Cold-start forecasts for store-item pairs with no history, learned from the forecasts of similar pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandcast.functions.target import to_log, to_units
from demandcast.models.baselines import forecast_baseline, promo_mean_log
from demandcast.models.boosting import LABEL, BoostingParams, fit_trees
from demandcast.models.tree_inputs import FeatureColumns
from demandcast.operators.attributes import add_attributes
from demandcast.operators.encoding import PRODUCT_INDICATORS, STORE_INDICATORS
from demandcast.operators.ordering import split_in_order
from demandcast.periods import TRAIN, VALIDATION, Period
from demandcast.sources.tables import TableCatalog

COLD_START_BOOSTING = BoostingParams(rounds=100)
_INPUTS = FeatureColumns(
    indicators=(*PRODUCT_INDICATORS, *STORE_INDICATORS),
    numbers=("perishable", "onpromotion"),
)


def baseline_with_attributes(tables: TableCatalog, period: Period) -> DataFrame:
    """Return the horizon rows of known items and stores, with their attributes and the promotion-aware baseline."""
    forecast_df = forecast_baseline(
        promo_mean_log, tables.sales(period), tables["horizon"]
    )
    return add_attributes(forecast_df, tables["products"], tables["stores"])


def forecast_from_attributes(
    labeled_df: DataFrame,
    cold_start_df: DataFrame,
    params: BoostingParams = COLD_START_BOOSTING,
) -> DataFrame:
    """Predict ``unit_sales`` for ``cold_start_df`` with boosted trees trained on ``labeled_df``.

    Both inputs need item and store attributes. The first 70% of labeled rows by id are used for training
    and the rest for early stopping.
    """
    split_df = split_in_order(
        labeled_df.withColumn(LABEL, to_log(col("unit_sales"))), ["id"]
    )
    train_df, validation_df = (
        split_df.filter(col("role") == role) for role in (TRAIN, VALIDATION)
    )
    predictions_df = fit_trees(train_df, _INPUTS, params, validation_df).predict(
        cold_start_df
    )
    return predictions_df.withColumn("unit_sales", to_units(col("prediction"))).drop(
        "prediction"
    )
