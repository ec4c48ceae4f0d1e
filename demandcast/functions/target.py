"""Conversions between unit sales and the model target, ln(1 + units). Nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expm1, log1p, when


def non_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def to_log(units: Column) -> Column:
    """Compute ln(1 + units), treating negative units (product returns) as zero sales."""
    return log1p(non_negative(units))


def to_units(log_sales: Column) -> Column:
    """Invert :func:`to_log`, treating negative predictions as zero sales."""
    return expm1(non_negative(log_sales))
