"""Label and one-hot encoding of categorical columns. Strings are compared exactly, without normalization."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode

from demandcast.functions.arrays import array_literal
from demandcast.operators.ordering import number_rows
from demandcast.operators.reshape import union_with_label, unpivot_as_strings

# Stays within the default column limit of Spark's CSV reader.
MAX_WIDE_COLUMNS = 20_000
_MAX_NAME_LENGTH = 60

CODED_PRODUCT_COLUMNS = ("family",)
CODED_STORE_COLUMNS = ("city", "state", "type")
PRODUCT_INDICATORS = ("family", "class")
STORE_INDICATORS = ("city", "type", "cluster")


def code_column_name(column: str) -> str:
    """Return the name of the label-encoded version of ``column``."""
    return f"{column}_code"


def label_encode(
    df: DataFrame, columns: Sequence[str], reference_df: DataFrame | None = None
) -> DataFrame:
    """Replace each column with zero-based codes assigned in ascending value order, preserving nulls.

    If ``reference_df`` is given, the codes come from its values, and unseen values become null.
    """
    source_df = df if reference_df is None else reference_df
    values_df = union_with_label(
        {
            name: source_df.select(name).filter(col(name).isNotNull())
            for name in columns
        },
        "_column",
    )
    indexed_df = number_rows(values_df.distinct(), columns, within=["_column"])
    encoded_df = df
    for name in columns:
        code = (col("position") - 1).cast("int").alias(code_column_name(name))
        encoded_df = encoded_df.join(
            indexed_df.filter(col("_column") == name).select(name, code), name, "left"
        )
    return encoded_df.select(
        *(code_column_name(name) if name in columns else name for name in df.columns)
    )


@dataclass(frozen=True)
class CategoryLevel:
    """One value of a categorical column, as a string, and its column name in a wide table."""

    column: str
    value: str
    wide_name: str

    @property
    def label(self) -> str:
        """The unsanitized ``<column>_<value>`` label."""
        return f"{self.column}_{self.value}"


def levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_WIDE_COLUMNS
) -> list[CategoryLevel]:
    """Collect the distinct non-null values of ``columns``, in column order and then code point order.

    Each value becomes a column of a wide table, so exceeding ``max_levels`` raises ``ValueError``.
    """
    rows = unpivot_as_strings(df, columns).distinct().limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(
            f"{', '.join(columns)}: over {max_levels} values are too many for one column each"
        )
    rows.sort(key=lambda row: (columns.index(row.column_name), row.value))
    names = sanitize_column_names(f"{row.column_name}_{row.value}" for row in rows)
    return [
        CategoryLevel(row.column_name, row.value, name)
        for row, name in zip(rows, names)
    ]


def sanitize_column_names(labels: Iterable[str]) -> list[str]:
    """Return a unique lowercase identifier for each label, since Spark column names are case-insensitive."""
    names: dict[str, None] = {}
    for label in labels:
        ascii_label = (
            unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
        )
        name = base_name = re.sub("[^a-z0-9]+", "_", ascii_label.lower())[
            :_MAX_NAME_LENGTH
        ].strip("_")
        suffixes = count(2)
        while name in names:
            name = f"{base_name}_{next(suffixes)}"
        names[name] = None
    return list(names)


def one_hot(
    df: DataFrame, indicators: Sequence[CategoryLevel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and one boolean column per level. No level is dropped, and nulls encode as all false."""
    flags = (
        col(level.column).cast("string").eqNullSafe(level.value).alias(level.wide_name)
        for level in indicators
    )
    return df.select(*keep_cols, *flags)


def one_hot_to_sparse(
    wide_df: DataFrame, indicators: Sequence[CategoryLevel], keep_cols: Sequence[str]
) -> DataFrame:
    """Convert a one-hot table to sparse form: one row per true flag, with ``indicator``, ``position`` and ``width``."""
    flags = array(*(level.wide_name for level in indicators)).cast("array<boolean>")
    labels = array_literal((level.label for level in indicators), "string")
    active_df = wide_df.select(
        *keep_cols, posexplode(flags).alias("position", "flag")
    ).filter("flag")
    return active_df.select(
        *keep_cols,
        get(labels, "position").alias("indicator"),
        "position",
        lit(len(indicators)).alias("width"),
    )
