"""Tests for date periods, validation folds and time blocks."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandcast.periods import (
    DEFAULT_SCHEDULE,
    LONG_HISTORY_BLOCKS,
    ONE_DAY,
    ONE_WEEK_BLOCKS,
    TWO_WEEK_BLOCKS,
    Period,
    Schedule,
    half_month_folds,
)
from tests.support import august

any_day = st.dates(date(2000, 1, 1), date(2100, 1, 1))


def days(start: str, end: str) -> Period:
    return Period(
        date.fromisoformat(f"2017-{start}"), date.fromisoformat(f"2017-{end}")
    )


def test_default_schedule_windows():
    assert DEFAULT_SCHEDULE.modelling == days("04-04", "08-15")
    assert DEFAULT_SCHEDULE.recent == days("08-01", "08-15")
    assert DEFAULT_SCHEDULE.refit == days("07-01", "08-15")
    assert [
        (fold.number, fold.train, fold.validation)
        for fold in DEFAULT_SCHEDULE.attribute_folds
    ] == [
        (1, days("05-01", "06-15"), days("06-16", "06-30")),
        (2, days("05-16", "06-30"), days("07-01", "07-15")),
        (3, days("06-01", "07-15"), days("07-16", "07-31")),
        (4, days("06-16", "07-31"), days("08-01", "08-15")),
    ]


def test_schedule_supports_partial_final_half_month():
    last_fold = Schedule(date(2017, 3, 4)).short_folds[-1]
    assert (last_fold.train, last_fold.validation) == (
        days("02-16", "02-28"),
        days("03-01", "03-04"),
    )


def test_period_between_supports_exclusive_bounds():
    assert Period.between(
        august(1), august(9), include_start=False, include_end=False
    ) == days("08-02", "08-08")
    assert Period.between(
        august(1), august(9), include_start=True, include_end=False
    ) == days("08-01", "08-08")


@pytest.mark.parametrize(
    ("blocks", "history"),
    [
        (TWO_WEEK_BLOCKS, days("07-19", "08-01")),
        (ONE_WEEK_BLOCKS, days("07-26", "08-01")),
        (LONG_HISTORY_BLOCKS, days("07-11", "08-01")),
    ],
)
def test_latest_block_history_window(blocks, history):
    assert blocks.history(august(15), 0) == history
    assert blocks.span(august(15)) == days("04-26", "08-15")


@given(any_day)
def test_half_months_have_no_gaps_or_overlaps(day):
    period = Period.half_month(day)
    assert period.first <= day <= period.last
    assert period.first.day in (1, 16)
    assert Period.half_month(period.last + ONE_DAY).first == period.last + ONE_DAY


@given(any_day, st.integers(1, 6), st.integers(1, 4))
def test_validation_starts_the_day_after_training_ends(
    end_date, n_folds, train_half_months
):
    folds = half_month_folds(end_date, n_folds, train_half_months)
    assert [fold.number for fold in folds] == list(range(1, n_folds + 1))
    assert folds[-1].validation.last == end_date
    assert all(fold.train.last + ONE_DAY == fold.validation.first for fold in folds)


@given(st.integers(-30, 150), st.integers(1, 60))
def test_touching_returns_blocks_overlapping_period(days_ago, length):
    period = Period.ending(august(15) - timedelta(days=days_ago), length)
    expected = {
        offset // 14
        for offset in range(days_ago, days_ago + length)
        if 0 <= offset < 112
    }
    assert set(TWO_WEEK_BLOCKS.touching(august(15), period)) == expected
