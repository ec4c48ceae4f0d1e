"""Validation and parsing of the sales feed, which has one row per raw line of the incoming files.

Every line is a header, a valid record or a rejected line. Fields are neither trimmed nor unquoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, split, when

from demandcast.periods import Period
from demandcast.sources.sales_table import SalesTable
from demandcast.sources.stored_table import VersionedTable
from demandcast.workspace import checkpoint, run_concurrently

_LINE_KEY = ["line_id", "file_name"]
_ID_PATTERN = "[0-9]{1,18}"
# Validation regex for each field, in the order the fields appear in a line.
_FIELD_PATTERNS = {
    "id": _ID_PATTERN,
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "store_nbr": _ID_PATTERN,
    "item_nbr": _ID_PATTERN,
    "unit_sales": r"(?:-?[0-9]{1,18}(?:\.[0-9]+)?)?",
    "onpromotion": "(?:True|False)?",
}
HEADER = ",".join(_FIELD_PATTERNS)


def valid_lines(feed_df: DataFrame, valid_period: Period) -> DataFrame:
    """Parse valid lines dated within ``valid_period`` into typed columns, keeping ``line_id`` and ``received_at``."""
    fields = _split_fields()
    return feed_df.filter(_is_valid(valid_period)).select(
        "line_id",
        fields["id"].try_cast("bigint").alias("id"),
        fields["date"].try_cast("date").alias("date"),
        fields["store_nbr"].try_cast("bigint").alias("store_nbr"),
        fields["item_nbr"].try_cast("bigint").alias("item_nbr"),
        fields["unit_sales"].try_cast("double").alias("unit_sales"),
        (fields["onpromotion"] == "True").alias("onpromotion"),
        "received_at",
    )


def rejected_lines(feed_df: DataFrame, valid_period: Period) -> DataFrame:
    """Return invalid non-header lines unchanged, with a rejection reason.

    ``reason`` is ``blank``, ``field_count`` or the name of the first invalid field.
    """
    line = col("raw_line")
    reason = when(line.isNull() | (line == ""), "blank")
    reason = reason.when(size(split(line, ",")) != len(_FIELD_PATTERNS), "field_count")
    for name, field in _split_fields().items():
        is_valid_field = _matches(field, _FIELD_PATTERNS[name])
        if name == "date":
            is_valid_field &= _is_date_in_range(field, valid_period)
        reason = reason.when(~is_valid_field, name)
    rejected_df = feed_df.filter(~_is_valid(valid_period) & ~line.eqNullSafe(HEADER))
    return rejected_df.select(
        "line_id", "file_name", "raw_line", reason.alias("reason")
    )


def merge_feed(
    feed_df: DataFrame,
    valid_period: Period,
    sales_table: SalesTable,
    quarantine_table: VersionedTable,
) -> None:
    """Upsert valid lines into ``sales_table`` and append rejected lines to ``quarantine_table``.

    Each write is atomic and idempotent, so the same lines can safely be replayed
    after an interruption.
    """

    def quarantine_rejected_lines() -> None:
        rejected_df = rejected_lines(feed_df, valid_period).dropDuplicates(_LINE_KEY)
        if quarantine_table.exists():
            rejected_df = checkpoint(
                rejected_df.join(quarantine_table.read(), _LINE_KEY, "left_anti")
            )
            if rejected_df.isEmpty():
                return
        quarantine_table.append(rejected_df)

    run_concurrently(
        feed_df.sparkSession,
        quarantine_rejected_lines,
        lambda: sales_table.upsert(valid_lines(feed_df, valid_period)),
    )


def _split_fields() -> dict[str, Column]:
    parts = split("raw_line", ",")
    return {name: get(parts, index) for index, name in enumerate(_FIELD_PATTERNS)}


def _is_valid(valid_period: Period) -> Column:
    """Check a line's format and date range. Uses a single regex so that per-field checks run only on rejected lines."""
    line = col("raw_line")
    is_well_formed = line.isNotNull() & _matches(
        line, ",".join(_FIELD_PATTERNS.values())
    )
    return is_well_formed & _is_date_in_range(_split_fields()["date"], valid_period)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _is_date_in_range(raw_date: Column, period: Period) -> Column:
    return coalesce(
        raw_date.try_cast("date").between(period.first, period.last), lit(False)
    )
