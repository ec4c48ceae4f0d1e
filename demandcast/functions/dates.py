"""Day indices and calendar features, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, dayofmonth, lit, trunc

# Day index 0.
EPOCH = date(2013, 1, 1)
# Days of the month on or just after which wages are paid.
PAYDAYS = (1, 15, 16, 30, 31)
SATURDAY = 5


def day_index(day: Column | str) -> Column:
    """Return the number of days since ``EPOCH``, negative for earlier dates."""
    return datediff(day, lit(EPOCH))


def date_of_index(index: Column | str) -> Column:
    """Convert a day index back to a date."""
    return date_add(lit(EPOCH), index)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_columns(day: Column | str = "date") -> dict[str, Column]:
    """Return ``weekday`` (Monday is 0), ``weekend`` and ``salary`` (payday flag) expressions for ``withColumns``."""
    weekday = F.weekday(day)
    return {
        "weekday": weekday,
        "weekend": weekday >= SATURDAY,
        "salary": dayofmonth(day).isin(*PAYDAYS),
    }


def weekday_indicators(day: Column | str = "date") -> dict[str, Column]:
    """One-hot encode the weekday as boolean columns ``weekday_0`` to ``weekday_6``."""
    return {f"weekday_{weekday}": F.weekday(day) == weekday for weekday in range(7)}
