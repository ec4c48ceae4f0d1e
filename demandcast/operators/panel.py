"""Sales panel: one time series per store-item pair, with one element per trading day.

Storing a series in a single row makes a lag an array lookup and a window a slice. Attributes
and means are joined once per pair rather than once per cell, and series are exploded into cells last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    get,
    inline,
    lit,
    log1p,
    struct,
    when,
    zip_with,
)

from demandcast.functions.arrays import array_literal, array_sum
from demandcast.operators.attributes import add_attributes
from demandcast.operators.grid import (
    SPAN_TYPE,
    TradingDays,
    collect_daily_records,
    fill_gaps,
    grid_pairs,
)
from demandcast.operators.reshape import create_literal_table
from demandcast.periods import Period
from demandcast.sources.schemas import PAIR_KEY
from demandcast.workspace import checkpoint, run_concurrently

UNITS, LOGS, PROMOTIONS = SERIES_COLUMNS = (
    "daily_units",
    "daily_log_sales",
    "daily_promotions",
)


@dataclass(frozen=True)
class Panel:
    """``series`` has one row per pair, with arrays of units, log sales and promotions aligned with ``days``.

    Missing, null and negative sales are treated as 0, and missing or null promotions as false.
    """

    series: DataFrame
    days: TradingDays

    @classmethod
    def of(cls, sales: DataFrame, pairs: DataFrame | None = None) -> Panel:
        """Build a panel for ``pairs``, defaulting to the pairs in ``sales``."""
        return cls._along(TradingDays.of(sales), sales, pairs)

    @classmethod
    def grid(cls, sales: DataFrame, period: Period | None = None) -> Panel:
        """Build a panel for the cross product of stores and items in ``sales``, optionally limited to ``period``."""
        filtered = sales if period is None else sales.filter(period.contains())
        days, pairs = run_concurrently(
            sales.sparkSession,
            lambda: TradingDays.of(filtered),
            lambda: grid_pairs(sales),
        )
        return cls._along(days, filtered, pairs)

    @classmethod
    def _along(
        cls, days: TradingDays, sales: DataFrame, pairs: DataFrame | None
    ) -> Panel:
        cleaned = sales.withColumns(
            _entry_fields(col("unit_sales"), col("onpromotion"))
        )
        defaults = {"position": lit(None), **_entry_fields(lit(0.0), lit(False))}
        filled = fill_gaps(col("records"), days, absent=_struct(defaults))
        records = collect_daily_records(
            cleaned, days, SERIES_COLUMNS, pairs
        ).withColumn("records", filled)
        arrays = _struct({name: col("records")[name] for name in SERIES_COLUMNS})
        # Emit the arrays from a generator so they are evaluated once. Catalyst would inline a plain
        # column's expression into any lambda that references it, rebuilding the arrays for every element.
        return cls(records.select(*PAIR_KEY, inline(array(arrays))), days)

    def with_attributes(
        self, products: DataFrame, stores: DataFrame | None = None
    ) -> Panel:
        """Join item and store attributes, dropping pairs with an unknown item or store."""
        return replace(self, series=add_attributes(self.series, products, stores))

    def checkpointed(self) -> Panel:
        """Checkpoint the series to avoid recomputing them on repeated reads."""
        return replace(self, series=checkpoint(self.series))

    def spans(self, periods: Sequence[Period]) -> Column:
        """Return an array literal with the ``start`` and ``length`` of each period within the series."""
        return array_literal(map(self.days.span, periods), SPAN_TYPE)

    def span(self, period: Period) -> Column:
        """Return the ``start`` and ``length`` of ``period`` within the series."""
        return self.spans([period])[0]

    def unroll(
        self,
        series: DataFrame,
        span: Column,
        date_columns: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Explode each row of ``series`` into one row per day of ``span``, with date, log_sales and onpromotion.

        ``date_columns`` adds columns derived only from the date. They are computed once per day, not
        once per cell. The arrays are retained for lookups; drop them before a shuffle or a write.
        """
        cells = series.select(
            "*", inline(within(self._day_table(date_columns or {}), span))
        )
        values = {
            "log_sales": get(LOGS, "position"),
            "onpromotion": get(PROMOTIONS, "position"),
        }
        return cells.withColumns(values).drop("position")

    def _day_table(self, date_columns: Mapping[str, Column]) -> Column:
        days = create_literal_table(
            self.series.sparkSession,
            enumerate(self.days.days),
            "position int, date date",
        )
        days = days.withColumns(date_columns)
        return array_literal(
            (day.asDict() for day in sorted(days.collect())), days.schema.simpleString()
        )


def within(series: Column | str, span: Column) -> Column:
    """Slice a series array to ``span``."""
    return F.slice(series, span["start"] + 1, span["length"])


def totals_of(span: Column) -> Column:
    """Return a struct of ``n_cells`` and ``total`` log sales for a series over ``span``."""
    return struct(
        span["length"].alias("n_cells"), array_sum(within(LOGS, span)).alias("total")
    )


def totals_by_promotion(span: Column) -> Column:
    """Return ``n_cells`` and ``total`` log sales over ``span`` as a (regular, promoted) array of structs."""
    n_promoted = array_size(array_remove(within(PROMOTIONS, span), False))

    def compute_totals(promoted: bool, n_cells: Column) -> Column:
        def mask_sales(log_sales: Column, onpromotion: Column) -> Column:
            return when(onpromotion == promoted, log_sales).otherwise(0.0)

        total = array_sum(
            zip_with(within(LOGS, span), within(PROMOTIONS, span), mask_sales)
        )
        return struct(n_cells.alias("n_cells"), total.alias("total"))

    split_totals = array(
        compute_totals(False, span["length"] - n_promoted),
        compute_totals(True, n_promoted),
    )
    regular_only_totals = array(
        totals_of(span), struct(lit(0).alias("n_cells"), lit(0.0).alias("total"))
    )
    return when(n_promoted > 0, split_totals).otherwise(regular_only_totals)


def select_by_promotion(values: Column | str) -> Column:
    """Select the element of a (regular, promoted) array that matches the row's ``onpromotion``."""
    return get(values, col("onpromotion").cast("int"))


def _entry_fields(unit_sales: Column, onpromotion: Column) -> dict[str, Column]:
    units = when(unit_sales > 0, unit_sales).otherwise(0.0)
    return {UNITS: units, LOGS: log1p(units), PROMOTIONS: onpromotion.eqNullSafe(True)}


def _struct(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
