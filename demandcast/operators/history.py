"""Historical features: sales lags and mean encodings.

The same :class:`HistoryFeatures` builds features for historical cells and future rows, which keeps
training and inference consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    transform,
    try_divide,
)

from demandcast.functions.dates import calendar_columns
from demandcast.operators.panel import (
    LOGS,
    SERIES_COLUMNS,
    Panel,
    totals_by_promotion,
    totals_of,
)
from demandcast.operators.reshape import unpivot_as_strings
from demandcast.periods import ALL_TIME, TWO_WEEK_BLOCKS, Blocks, Period
from demandcast.sources.schemas import PAIR_KEY
from demandcast.workspace import checkpoint, materialize_lookup


def lag_name(days: int) -> str:
    """Return the column name for log sales lagged by ``days`` days."""
    return f"unit_sales_lag_{days}"


@dataclass(frozen=True)
class MeanEncoding:
    """Mean log sales grouped by ``keys``, computed over the history window of each row's block.

    Keys can be ``onpromotion`` or any column of the panel's series: store, item and their attributes.
    No smoothing is applied, and the mean is null for empty groups.
    """

    keys: tuple[str, ...]
    blocks: Blocks = TWO_WEEK_BLOCKS

    @property
    def name(self) -> str:
        """The output column name."""
        return f"{self.blocks.prefix}mean_unit_sales_by_{'_'.join(self.keys)}"

    @property
    def series_keys(self) -> tuple[str, ...]:
        """The grouping keys that are constant within a series."""
        return tuple(key for key in self.keys if key != "onpromotion")

    @property
    def by_promotion(self) -> bool:
        """Whether regular and promoted cells are averaged separately."""
        return "onpromotion" in self.keys

    @property
    def per_series(self) -> bool:
        """Whether each mean covers a single series and therefore needs no aggregation or join."""
        return set(PAIR_KEY) <= set(self.keys)


def mean_encodings(
    key_sets: Iterable[Sequence[str]], blocks: Blocks = TWO_WEEK_BLOCKS
) -> tuple[MeanEncoding, ...]:
    """Create one mean encoding per set of grouping keys."""
    return tuple(MeanEncoding(tuple(keys), blocks) for keys in key_sets)


@dataclass(frozen=True)
class HistoryFeatures:
    """A set of lags (in calendar days) and mean encodings. Features are null where the panel has no data."""

    lags: tuple[int, ...] = ()
    means: tuple[MeanEncoding, ...] = ()

    @property
    def names(self) -> list[str]:
        """The feature column names."""
        return [*map(lag_name, self.lags), *(mean.name for mean in self.means)]

    def without(self, names: Collection[str]) -> HistoryFeatures:
        """Return a copy that excludes the named features."""
        lags = tuple(lag for lag in self.lags if lag_name(lag) not in names)
        return HistoryFeatures(
            lags, tuple(mean for mean in self.means if mean.name not in names)
        )

    def days_read(self, period: Period, anchor: date) -> Period:
        """Return the date range a panel must cover to build features for ``period`` and for future rows."""
        required = [
            period,
            self._scoring_lags(anchor),
            Period.ending(period.first, max(self.lags, default=0) + 1),
        ]
        for blocks in (mean.blocks for mean in self.means):
            required.append(Period.ending(anchor, blocks.scoring_days))
            required += [
                blocks.history(anchor, block)
                for block in blocks.touching(anchor, period)
            ]
        return Period.covering(required)

    def for_cells(
        self, panel: Panel, period: Period, anchor: date, cutoff: date | None = None
    ) -> DataFrame:
        """Return the panel's cells in ``period`` with calendar and feature columns.

        Blocks are numbered backwards from ``anchor``. Features ignore dates after ``cutoff``, which
        prevents leakage from a fold's validation sales.
        """
        series, date_columns = self._along_series(panel, period, anchor, cutoff)
        return self._look_up(panel.unroll(series, panel.span(period), date_columns))

    def for_rereading(
        self,
        panel: Panel,
        periods: Sequence[Period],
        anchor: date,
        cutoff: date | None = None,
    ) -> list[DataFrame]:
        """Return the ``for_cells`` result for each of ``periods``, optimised for repeated reads.

        The means are computed once and checkpointed with their series, so each read only explodes the cells.
        """
        series, date_columns = self._along_series(
            panel, Period.covering(periods), anchor, cutoff
        )
        series = checkpoint(series)
        return [
            self._look_up(panel.unroll(series, panel.span(period), date_columns))
            for period in periods
        ]

    def for_future(
        self, df: DataFrame, panel: Panel, anchor: date, lag_days: Period | None = None
    ) -> DataFrame:
        """Add calendar and feature columns to the forecast rows in ``df``.

        Means and lags use trailing windows ending on ``anchor``. ``lag_days`` overrides the window for lags.
        """
        tables = _MeanTables(
            panel,
            self.means,
            lambda blocks: [Period.ending(anchor, blocks.scoring_days)],
        )
        series = tables.series().select(
            *PAIR_KEY, LOGS, *(mean.name for mean in self.means if mean.per_series)
        )
        indices = self._indices(
            panel, lag_days or self._scoring_lags(anchor), lambda _: lit(0)
        )
        # Join the series last to avoid shuffling a copy of the arrays with every row.
        joined = tables.join_shared(df).join(series, PAIR_KEY, "left")
        return self._look_up(joined.withColumns(calendar_columns() | indices))

    def _along_series(
        self, panel: Panel, period: Period, anchor: date, cutoff: date | None
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the series with the mean arrays needed for ``period``, and the date-derived column expressions."""

        def get_history_periods(blocks: Blocks) -> list[Period]:
            return [
                blocks.history(anchor, block).until(cutoff)
                for block in blocks.touching(anchor, period)
            ]

        def get_history_index(blocks: Blocks) -> Column:
            return blocks.number(anchor) - blocks.touching(anchor, period).start

        tables = _MeanTables(panel, self.means, get_history_periods)
        indices = self._indices(panel, ALL_TIME.until(cutoff), get_history_index)
        return tables.join_shared(tables.series()), calendar_columns() | indices

    def _scoring_lags(self, anchor: date) -> Period:
        """Return the lookback window for the lags of future rows, independent of the panel's length."""
        return Period.ending(anchor, max((TWO_WEEK_BLOCKS.scoring_days, *self.lags)))

    def _indices(
        self, panel: Panel, lag_period: Period, get_index: Callable[[Blocks], Column]
    ) -> dict[str, Column]:
        """Build the array index expression for each feature. Indices depend only on the row's date."""
        days = panel.days.within(lag_period)
        start = panel.days.span(lag_period)["start"]
        indices = [start + days.position(date_sub("date", lag)) for lag in self.lags]
        indices += [get_index(mean.blocks) for mean in self.means]
        return dict(zip(map(_index_name, self.names), indices))

    def _look_up(self, df: DataFrame) -> DataFrame:
        features = {
            name: get(LOGS, _index_name(name)) for name in map(lag_name, self.lags)
        }
        for mean in self.means:
            history_index = col(_index_name(mean.name))
            index = (
                2 * history_index + col("onpromotion").cast("int")
                if mean.by_promotion
                else history_index
            )
            features[mean.name] = get(mean.name, index)
        passthrough_columns = df.drop(
            *SERIES_COLUMNS, *self.names, *map(_index_name, self.names)
        ).columns
        return df.select(
            *passthrough_columns,
            *(value.alias(name) for name, value in features.items()),
        )


def means_by_attribute(
    panel: Panel, period: Period, attributes: Sequence[str]
) -> DataFrame:
    """Compute the cell count and mean log sales in ``period`` for each value of each attribute."""
    totals = panel.series.select(
        "*",
        posexplode(totals_by_promotion(panel.span(period))).alias("promoted", "days"),
    )
    values = unpivot_as_strings(
        totals.withColumn("onpromotion", col("promoted") == 1),
        attributes,
        keep=["days"],
    )
    n_cells = F.sum("days.n_cells")
    means = values.groupBy(col("column_name").alias("attribute"), "value").agg(
        n_cells.alias("n_cells"),
        try_divide(F.sum("days.total"), n_cells).alias("mean_log_sales"),
    )
    return means.filter(col("n_cells") > 0)


@dataclass(frozen=True)
class _MeanTables:
    """Computes each encoding as an array with one element per history window, or two if split by promotion."""

    panel: Panel
    means: Sequence[MeanEncoding]
    histories: Callable[[Blocks], list[Period]]

    def series(self) -> DataFrame:
        """Return the panel's series with the per-series means added."""
        series_means = {
            mean.name: _means_from_totals(self._totals(mean))
            for mean in self.means
            if mean.per_series
        }
        return self.panel.series.withColumns(series_means)

    def join_shared(self, df: DataFrame) -> DataFrame:
        """Join the means that are aggregated across multiple series.

        An item has at most one series per store, so item-level means are joined directly. Coarser
        keys can be heavily skewed, so their means come from a materialised lookup table of known size.
        """
        shared_means = [mean for mean in self.means if not mean.per_series]
        if item_means := [mean for mean in shared_means if "item_nbr" in mean.keys]:
            df = self._join_pooled(df, self._series_totals(item_means), item_means)
        if coarse_means := [mean for mean in shared_means if mean not in item_means]:
            subtotals = self._pool(
                self._series_totals(coarse_means),
                _distinct_series_keys(coarse_means),
                coarse_means,
            )
            df = self._join_pooled(df, materialize_lookup(subtotals), coarse_means)
        return df

    def _join_pooled(
        self, df: DataFrame, totals: DataFrame, means: Sequence[MeanEncoding]
    ) -> DataFrame:
        for keys in dict.fromkeys(mean.series_keys for mean in means):
            key_means = [mean for mean in means if mean.series_keys == keys]
            mean_columns = (
                _means_from_totals(col(self._totals_name(mean))).alias(mean.name)
                for mean in key_means
            )
            lookup = self._pool(totals, keys, key_means).select(*keys, *mean_columns)
            if not keys:
                df = df.withColumns(
                    {mean.name: lookup.select(mean.name).scalar() for mean in key_means}
                )
            else:
                # Rebalancing adds a shuffle, which lets Spark split skewed keys if the lookup turns out to be large.
                df = df.join(
                    lookup if "item_nbr" in keys else lookup.hint("rebalance"),
                    list(keys),
                    "left",
                )
        return df

    def _series_totals(self, means: Sequence[MeanEncoding]) -> DataFrame:
        return self.panel.series.withColumns(
            {name: self._totals(mean) for name, mean in self._kinds(means).items()}
        )

    def _pool(
        self, totals: DataFrame, keys: Sequence[str], means: Sequence[MeanEncoding]
    ) -> DataFrame:
        """Sum the totals arrays element-wise, grouped by ``keys``."""

        def sum_arrays(name: str, mean: MeanEncoding) -> Column:
            n_elements = len(self.histories(mean.blocks)) * (
                2 if mean.by_promotion else 1
            )
            sums = (
                f"struct(sum({name}[{i}].n_cells), sum({name}[{i}].total))"
                for i in range(n_elements)
            )
            return expr(f"array({', '.join(sums)})").cast(
                "array<struct<n_cells: bigint, total: double>>"
            )

        return totals.groupBy(*keys).agg(
            *(
                sum_arrays(name, mean).alias(name)
                for name, mean in self._kinds(means).items()
            )
        )

    def _totals(self, mean: MeanEncoding) -> Column:
        spans = self.panel.spans(self.histories(mean.blocks))
        if mean.by_promotion:
            return flatten(transform(spans, totals_by_promotion))
        return transform(spans, totals_of)

    def _totals_name(self, mean: MeanEncoding) -> str:
        """Return the totals column name, which is shared by encodings that differ only in their series keys."""
        signatures = [(other.blocks, other.by_promotion) for other in self.means]
        return f"totals_{signatures.index((mean.blocks, mean.by_promotion))}"

    def _kinds(self, means: Sequence[MeanEncoding]) -> dict[str, MeanEncoding]:
        return {self._totals_name(mean): mean for mean in means}


def _distinct_series_keys(means: Sequence[MeanEncoding]) -> list[str]:
    return list(dict.fromkeys(key for mean in means for key in mean.series_keys))


def _means_from_totals(totals: Column) -> Column:
    return transform(totals, lambda entry: try_divide(entry["total"], entry["n_cells"]))


def _index_name(feature: str) -> str:
    return f"{feature}_index"
