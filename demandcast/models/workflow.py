"""Build feature tables, backtests and forecasts for a tree model from the input tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from demandcast.functions.target import to_units
from demandcast.models.boosting import FittedTrees
from demandcast.models.tree_models import EXAMPLE_COLUMNS, TreeModel
from demandcast.operators.attributes import add_attributes
from demandcast.operators.folds import mark_periods, period_cells
from demandcast.operators.forecasts import complete
from demandcast.operators.panel import UNITS, Panel
from demandcast.periods import TRAIN, VALIDATION, Fold, Period, Schedule, span_of_folds
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import (
    broadcast_if_small,
    checkpoint,
    map_concurrently,
    materialize_lookup,
)


@dataclass(frozen=True)
class FoldFit:
    """A fold's fitted trees and the validation table used for early stopping."""

    trees: FittedTrees
    validation: DataFrame

    def predictions(self) -> DataFrame:
        """Return each validation cell with its ``prediction`` and the fold's best ``rounds`` and ``error``."""
        metrics = {
            "rounds": lit(self.trees.rounds),
            "error": lit(self.trees.error).cast("double"),
        }
        return (
            self._predicted()
            .select(*EXAMPLE_COLUMNS, "prediction")
            .withColumns(metrics)
        )

    def _predicted(self) -> DataFrame:
        """Score the validation table. With no numeric features, score each distinct feature combination only once."""
        inputs = self.trees.inputs
        if inputs.numbers:
            return self.trees.predict(self.validation)
        # A struct join key makes the join null-safe.
        join_key = struct(*inputs.names).alias("_features")
        scores_df = self.trees.predict(
            self.validation.select(*inputs.names).distinct()
        ).select(join_key, "prediction")
        return self.validation.select("*", join_key).join(
            broadcast_if_small(scores_df), "_features"
        )


@dataclass(frozen=True)
class ModelData(ABC):
    """A model's folds and the time series of known items and stores, with the attributes that ``model`` needs."""

    model: TreeModel
    panel: Panel
    folds: list[Fold]

    @abstractmethod
    def fold_examples(self, fold: Fold, role: str) -> DataFrame:
        """Return the feature table for a fold's training or validation cells."""

    def fold_tables(self, fold: Fold) -> list[DataFrame]:
        """Return a fold's training and validation tables, prepared for repeated reads during fitting."""
        return [
            self.fold_examples(fold, TRAIN),
            materialize_lookup(self.fold_examples(fold, VALIDATION)),
        ]

    def checkpointed(self) -> Self:
        """Return a copy with log sales and promotions checkpointed for reuse across feature tables."""
        return replace(
            self,
            panel=replace(self.panel, series=checkpoint(self.panel.series.drop(UNITS))),
        )

    def fit_folds(self, folds: list[Fold] | None = None) -> dict[int, FoldFit]:
        """Fit the given folds concurrently, defaulting to all folds."""
        data = self.checkpointed()

        def fit_fold(fold: Fold) -> tuple[int, FoldFit]:
            train_df, validation_df = data.fold_tables(fold)
            return fold.number, FoldFit(
                self.model.fit(train_df, validation_df), validation_df
            )

        return dict(
            map_concurrently(
                self.panel.series.sparkSession, fit_fold, folds or self.folds
            )
        )


@dataclass(frozen=True)
class SharedGrid(ModelData):
    """Data for models with lag and mean features. All periods share the grid of the modelling window."""

    schedule: Schedule
    dimensions: tuple[DataFrame, DataFrame]

    @classmethod
    def load(
        cls,
        tables: TableCatalog,
        model: TreeModel,
        schedule: Schedule,
        period: Period | None = None,
        coded_like: tuple[DataFrame, DataFrame] | None = None,
    ) -> SharedGrid:
        """Lazily build the series for the modelling window, or only the days that ``period`` and future rows need."""
        dimensions = model.dimensions(tables["products"], tables["stores"], coded_like)
        required_days = period and model.history.days_read(period, schedule.as_of)
        panel = Panel.grid(
            tables.sales(schedule.modelling), required_days
        ).with_attributes(*dimensions)
        return cls(model, panel, schedule.long_folds, schedule, dimensions)

    def examples(self, period: Period, cutoff: date | None = None) -> DataFrame:
        """Return the feature table for the cells in ``period``, using no sales after ``cutoff``."""
        return self.model.feature_table(
            self.model.history.for_cells(
                self.panel, period, self.schedule.as_of, cutoff
            )
        )

    def fold_examples(self, fold: Fold, role: str) -> DataFrame:
        """Return a fold's training or validation features, using the last training date as the cutoff for both."""
        return self.examples(fold.roles[role], cutoff=fold.train.last)

    def fold_tables(self, fold: Fold) -> list[DataFrame]:
        """Build the training and validation tables by exploding one materialized table of series and their means."""
        return self._for_rereading(
            [fold.roles[TRAIN], fold.roles[VALIDATION]], cutoff=fold.train.last
        )

    def refit(self) -> FittedTrees:
        """Train on the latest three half-months for the model's full number of boosting rounds."""
        [train_df] = self._for_rereading([self.schedule.refit])
        return self.model.fit(train_df)

    def future_examples(self, horizon: DataFrame) -> DataFrame:
        """Return the ``id`` and features of the horizon rows for known items and stores."""
        matched_df = add_attributes(horizon, *self.dimensions)
        return self.model.feature_table(
            self.model.history.for_future(matched_df, self.panel, self.schedule.as_of),
            ["id"],
        )

    def forecast(self, trees: FittedTrees, horizon: DataFrame) -> DataFrame:
        """Predict ``unit_sales`` for each horizon id. Unknown items or stores get 0, with ``modelled`` set to false."""
        units = to_units(col("prediction")).alias("unit_sales")
        modelled_df = trees.predict(self.future_examples(horizon)).select(
            "id", units, lit(True).alias("modelled")
        )
        return complete(horizon, modelled_df).fillna({"modelled": False})

    def _for_rereading(
        self, periods: list[Period], cutoff: date | None = None
    ) -> list[DataFrame]:
        tables = self.model.history.for_rereading(
            self.panel, periods, self.schedule.as_of, cutoff
        )
        return list(map(self.model.feature_table, tables))


@dataclass(frozen=True)
class SeparateGrids(ModelData):
    """Data for attribute-only models. Each period has its own grid of dates, stores and items."""

    @classmethod
    def load(
        cls, tables: TableCatalog, model: TreeModel, schedule: Schedule
    ) -> SeparateGrids:
        """Lazily build the series for all folds."""
        folds = schedule.attribute_folds
        sales = tables.sales(span_of_folds(folds))
        panel = Panel.grid(sales).with_attributes(
            *model.dimensions(tables["products"], tables["stores"])
        )
        return cls(model, mark_periods(panel, sales, folds), folds)

    def examples(self) -> DataFrame:
        """Return the feature table for all periods, labelled by ``fold`` and ``role``."""
        return self.model.feature_table(
            period_cells(self.panel, self.folds), ["fold", "role", *EXAMPLE_COLUMNS]
        )

    def fold_examples(self, fold: Fold, role: str) -> DataFrame:
        """Filter the feature table to one fold and role. Spark pushes the predicate down below the explode."""
        return self.examples().filter(
            (col("fold") == fold.number) & (col("role") == role)
        )
