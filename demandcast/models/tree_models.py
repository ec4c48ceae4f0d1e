"""Boosted-tree model definitions. Each model uses the same features for backtesting, refitting and forecasting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandcast.models.boosting import BoostingParams, FittedTrees, fit_trees
from demandcast.models.tree_inputs import FeatureColumns
from demandcast.operators.attributes import ATTRIBUTES
from demandcast.operators.encoding import (
    CODED_PRODUCT_COLUMNS,
    CODED_STORE_COLUMNS,
    code_column_name,
    label_encode,
)
from demandcast.operators.history import HistoryFeatures, mean_encodings
from demandcast.periods import ONE_WEEK_BLOCKS
from demandcast.sources.schemas import CELL_KEY
from demandcast.workspace import broadcast_if_small, run_concurrently

# Key, label and weight columns of a training row.
EXAMPLE_COLUMNS = (*CELL_KEY, "log_sales", "weight")

# Lags start at 12 days so that they are available for most days of a half-month forecast horizon.
SEVEN_LAGS = tuple(range(12, 19))
THREE_LAGS = SEVEN_LAGS[:3]
PAIR_PROMOTION_KEYS = ("store_nbr", "item_nbr", "onpromotion")
MEAN_KEYS = (("item_nbr",), ("store_nbr", "item_nbr"), PAIR_PROMOTION_KEYS)
TWO_WEEK_MEANS = mean_encodings(MEAN_KEYS)
ONE_WEEK_MEANS = mean_encodings(MEAN_KEYS, ONE_WEEK_BLOCKS)
# Largely redundant given an item's class and a store's cluster and state.
MINOR_ATTRIBUTES = ("perishable", "family", "city", "type")


@dataclass(frozen=True)
class TreeModel:
    """A model's feature set and boosting hyperparameters.

    ``zero_filled`` fills missing lags and means with 0. ``ordinal`` treats attributes as numeric rather than
    categorical, label-encoding strings and filling nulls with 0.
    """

    boosting: BoostingParams
    history: HistoryFeatures = field(default_factory=HistoryFeatures)
    attributes: tuple[str, ...] = ("onpromotion", *ATTRIBUTES)
    zero_filled: bool = False
    ordinal: bool = False

    @property
    def attribute_columns(self) -> tuple[str, ...]:
        """The attribute column names in the feature table."""
        encoded_cols = (
            (*CODED_PRODUCT_COLUMNS, *CODED_STORE_COLUMNS) if self.ordinal else ()
        )
        return tuple(
            code_column_name(name) if name in encoded_cols else name
            for name in self.attributes
        )

    @property
    def inputs(self) -> FeatureColumns:
        """The feature columns, grouped by split type."""
        if self.ordinal:
            return FeatureColumns(
                numbers=(*self.attribute_columns, *self.history.names)
            )
        return FeatureColumns(
            categories=self.attribute_columns, numbers=tuple(self.history.names)
        )

    def without(self, *features: str) -> TreeModel:
        """Return a copy without the given attributes, lags or means, preserving the order of the rest."""
        available_features = {*self.attributes, *self.history.names}
        if not set(features) < available_features:
            raise ValueError(
                f"only some of these features can be left out: {sorted(available_features)}"
            )
        attributes = tuple(name for name in self.attributes if name not in features)
        return replace(
            self, attributes=attributes, history=self.history.without(features)
        )

    def adjusted(self, rounds: int, exclude: Sequence[str] = ()) -> TreeModel:
        """Return a copy with the given number of ``rounds`` and without the features in ``exclude``."""
        return replace(
            self.without(*exclude), boosting=replace(self.boosting, rounds=rounds)
        )

    def dimensions(
        self,
        products_df: DataFrame,
        stores_df: DataFrame,
        reference_dfs: tuple[DataFrame, DataFrame] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the item and store dimension tables, label-encoded if the model is ordinal."""
        if not self.ordinal:
            return products_df, stores_df
        reference_products_df, reference_stores_df = reference_dfs or (
            products_df,
            stores_df,
        )
        encoded_products_df, encoded_stores_df = run_concurrently(
            products_df.sparkSession,
            lambda: broadcast_if_small(
                label_encode(
                    products_df, CODED_PRODUCT_COLUMNS, reference_products_df
                ).fillna(0)
            ),
            lambda: broadcast_if_small(
                label_encode(
                    stores_df, CODED_STORE_COLUMNS, reference_stores_df
                ).fillna(0)
            ),
        )
        return encoded_products_df, encoded_stores_df

    def feature_table(
        self, df: DataFrame, passthrough_cols: Sequence[str] = EXAMPLE_COLUMNS
    ) -> DataFrame:
        """Select ``passthrough_cols`` and this model's features. ``df`` must have the attribute and history columns."""
        features_df = df.select(
            *passthrough_cols, *self.attribute_columns, *self.history.names
        )
        if self.ordinal:
            features_df = features_df.withColumns(
                {name: col(name).cast("int") for name in self.attribute_columns}
            )
        return (
            features_df.fillna(0.0, self.history.names)
            if self.zero_filled
            else features_df
        )

    def fit(
        self, train_df: DataFrame, validation_df: DataFrame | None = None
    ) -> FittedTrees:
        """Train on a feature table, with early stopping if ``validation_df`` is given."""
        return fit_trees(train_df, self.inputs, self.boosting, validation_df)


ATTRIBUTE_MODEL = TreeModel(BoostingParams(rounds=200))
UNPROMOTED_MODEL = TreeModel(BoostingParams(rounds=100)).without("onpromotion")
LAG_MODEL = TreeModel(
    BoostingParams(rounds=150),
    HistoryFeatures(SEVEN_LAGS, mean_encodings([PAIR_PROMOTION_KEYS])),
).without(*MINOR_ATTRIBUTES)
FINAL_LAG_MODEL = LAG_MODEL.adjusted(rounds=100)
ENCODED_MODEL = TreeModel(
    BoostingParams(rounds=150),
    HistoryFeatures(THREE_LAGS, TWO_WEEK_MEANS + ONE_WEEK_MEANS),
    zero_filled=True,
)
ORDINAL_MODEL = TreeModel(
    BoostingParams(rounds=150, depth=6, rate=0.3),
    HistoryFeatures(SEVEN_LAGS, TWO_WEEK_MEANS),
    zero_filled=True,
    ordinal=True,
)
