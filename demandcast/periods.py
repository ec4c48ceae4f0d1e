"""Date ranges: periods, backtest folds, feature blocks and the schedule of date windows used by jobs."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, floor, lit, when

from demandcast.functions.dates import EPOCH

ONE_DAY = timedelta(days=1)
TRAIN = "train"
VALIDATION = "validation"


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def ending(cls, end: date, n_days: int) -> Period:
        """Return the period of ``n_days`` days ending on ``end``."""
        return cls(end - timedelta(days=n_days - 1), end)

    @classmethod
    def between(
        cls, start: date, end: date, *, include_start: bool, include_end: bool
    ) -> Period:
        """Create a period from an open, half-open or closed date range."""
        return cls(
            start if include_start else start + ONE_DAY,
            end if include_end else end - ONE_DAY,
        )

    @classmethod
    def half_month(cls, day: date) -> Period:
        """Return the half-month containing ``day``: days 1 to 15, or day 16 to the end of the month."""
        if day.day <= 15:
            return cls(day.replace(day=1), day.replace(day=15))
        _, n_days = calendar.monthrange(day.year, day.month)
        return cls(day.replace(day=16), day.replace(day=n_days))

    @classmethod
    def half_months_ending(cls, end: date, count: int) -> Period:
        """Return the latest ``count`` half-months through ``end``. The final half-month may be incomplete."""
        start = end + ONE_DAY
        for _ in range(count):
            start = cls.half_month(start - ONE_DAY).first
        return cls(start, end)

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period containing all of ``periods``."""
        periods = list(periods)
        return cls(
            min(period.first for period in periods),
            max(period.last for period in periods),
        )

    def until(self, cutoff: date | None) -> Period:
        """Return this period truncated to end no later than ``cutoff``."""
        return self if cutoff is None else Period(self.first, min(self.last, cutoff))

    def contains(self, column: str = "date") -> Column:
        """Return a range predicate on a date column that Spark can push down to the scan."""
        return col(column).between(self.first, self.last)


ALL_TIME = Period(date.min, date.max)


@dataclass(frozen=True)
class Fold:
    """A backtest fold: fit on ``train``, then evaluate on the following ``validation`` period."""

    number: int
    train: Period
    validation: Period

    @classmethod
    def validating(
        cls, number: int, validation: Period, train_half_months: int
    ) -> Fold:
        """Create a fold that trains on the half-months immediately before ``validation``."""
        train = Period.half_months_ending(validation.first - ONE_DAY, train_half_months)
        return cls(number, train, validation)

    @property
    def roles(self) -> dict[str, Period]:
        """The training and validation periods, keyed by role."""
        return {TRAIN: self.train, VALIDATION: self.validation}


def half_month_folds(end: date, count: int, train_half_months: int) -> list[Fold]:
    """Create folds 1 to ``count``, oldest first, that validate on the latest half-months through ``end``."""
    folds = []
    for number in range(count, 0, -1):
        validation = Period.half_months_ending(end, 1)
        folds.append(Fold.validating(number, validation, train_half_months))
        end = validation.first - ONE_DAY
    return folds[::-1]


def span_of_folds(folds: Iterable[Fold]) -> Period:
    """Return the period covering all training and validation dates of ``folds``."""
    return Period.covering(period for fold in folds for period in fold.roles.values())


@dataclass(frozen=True)
class Blocks:
    """``count`` blocks of ``days`` days, numbered from 0 backwards from an anchor date.

    A row's features may use only its block's history window: the ``history_days`` days ending ``gap`` days
    before the block starts. Forecast rows, which fall after the anchor, use the last ``scoring_days``
    days instead. ``prefix`` is prepended to the resulting feature names.
    """

    days: int
    count: int
    history_days: int
    scoring_days: int
    gap: int = 0
    prefix: str = ""

    def span(self, anchor: date) -> Period:
        """Return the period covering all blocks."""
        return Period.ending(anchor, self.days * self.count)

    def touching(self, anchor: date, period: Period) -> range:
        """Return the numbers of the blocks that overlap ``period``."""
        newest, oldest = (
            (anchor - day).days // self.days for day in (period.last, period.first)
        )
        return range(max(newest, 0), min(oldest + 1, self.count))

    def history(self, anchor: date, block: int) -> Period:
        """Return the history window used to compute features for ``block``."""
        return Period.ending(
            anchor - timedelta(days=(block + 1) * self.days + self.gap),
            self.history_days,
        )

    def number(self, anchor: date, column: str = "date") -> Column:
        """Return the block number for a date column, or null for dates outside all blocks."""
        block = floor(datediff(lit(anchor), column) / self.days).cast("int")
        return when(self.span(anchor).contains(column), block)

    def in_history(self, anchor: date, block: Column, day: Column) -> Column:
        """Check whether ``day`` falls within the history window of ``block``."""
        offset_days = datediff(lit(anchor), day) - (block + 1) * self.days - self.gap
        return offset_days.between(0, self.history_days - 1)


TWO_WEEK_BLOCKS = Blocks(days=14, count=8, history_days=14, scoring_days=22)
ONE_WEEK_BLOCKS = Blocks(
    days=7, count=16, history_days=7, scoring_days=7, gap=7, prefix="week1_"
)
LONG_HISTORY_BLOCKS = Blocks(days=14, count=8, history_days=22, scoring_days=22)


@dataclass(frozen=True)
class Schedule:
    """The date windows used by jobs, relative to ``as_of``, the last date with known sales."""

    as_of: date = date(2017, 8, 15)
    modelling_days: int = 134

    @property
    def history(self) -> Period:
        """The full range of valid sales dates."""
        return Period(EPOCH, self.as_of)

    @property
    def modelling(self) -> Period:
        """The period loaded for the ML models: their folds, plus a warm-up for lags and means."""
        return Period.ending(self.as_of, self.modelling_days)

    @property
    def recent(self) -> Period:
        """The latest half-month, used to fit the baseline forecasts."""
        return Period.half_months_ending(self.as_of, 1)

    @property
    def refit(self) -> Period:
        """The latest three half-months, used to fit the final tree models."""
        return Period.half_months_ending(self.as_of, 3)

    @property
    def short_folds(self) -> list[Fold]:
        """Three folds that train on one half-month, for baselines and nearest neighbours."""
        return half_month_folds(self.as_of, count=3, train_half_months=1)

    @property
    def long_folds(self) -> list[Fold]:
        """Three folds that train on three half-months, for tree models with history features."""
        return half_month_folds(self.as_of, count=3, train_half_months=3)

    @property
    def attribute_folds(self) -> list[Fold]:
        """Four folds that train on three half-months, for tree models that need no warm-up."""
        return half_month_folds(self.as_of, count=4, train_half_months=3)


DEFAULT_SCHEDULE = Schedule()
