"""Array literals and aggregations over array columns."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    from_json,
    greatest,
    lit,
    size,
    sort_array,
    try_divide,
)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from numbers, strings, dates or dicts (as structs).

    The values are sent to the JVM as a single JSON string that Catalyst constant-folds. Using ``lit``
    would cost one Py4J call and one expression per element.
    """
    return from_json(
        lit(json.dumps(list(values), default=str)),
        f"array<{element_type}>",
        {"mode": "FAILFAST"},
    )


def array_sum(values: Column) -> Column:
    """Return the sum of a null-free array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of a null-free array, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def array_median(values: Column) -> Column:
    """Return the exact median of a null-free array, or null if it is empty.

    For an even-length array, the two middle values are averaged.
    """
    count = size(values)
    lower_middle = greatest(ceil(count / 2).cast("int"), lit(1))
    return array_mean(F.slice(sort_array(values), lower_middle, 2 - count % 2))
