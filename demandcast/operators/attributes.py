"""Enrich sales rows with item, store and calendar attributes.

The product catalogue grows with the data, so these joins have no broadcast hint. Spark broadcasts a
table while its size is below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles it and
splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from demandcast.functions.dates import calendar_columns

CALENDAR_ATTRIBUTES = ("weekday", "weekend", "salary")
ITEM_ATTRIBUTES = ("class", "perishable", "family")
STORE_ATTRIBUTES = ("city", "type", "cluster", "state")
ATTRIBUTES = (*CALENDAR_ATTRIBUTES, *ITEM_ATTRIBUTES, *STORE_ATTRIBUTES)

# The narrowest data type for each day number and category code.
NARROW_TYPES = dict.fromkeys(
    (
        "day_index",
        "weekday",
        "class",
        "cluster",
        "family_code",
        "city_code",
        "state_code",
        "type_code",
    ),
    "smallint",
)


def add_weights(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's item ``weight``, dropping rows with unknown items."""
    return df.join(products.select("item_nbr", "weight"), "item_nbr")


def add_attributes(
    df: DataFrame, products: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Join ``products`` and optionally ``stores``, dropping rows with unknown items or stores."""
    df = df.join(products.withColumn("perishable", col("perishable") == 1), "item_nbr")
    return df if stores is None else df.join(stores, "store_nbr")


def enrich(df: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Append the ten calendar, item and store attributes to the existing columns."""
    return (
        add_attributes(df, products, stores)
        .withColumns(calendar_columns())
        .select(*df.columns, *ATTRIBUTES)
    )


def flag_members(
    df: DataFrame, members: DataFrame, join_keys: list[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose ``join_keys`` occur in ``members``, without duplicating rows."""
    lookup_df = members.select(join_keys).distinct().withColumn(flag_col, lit(True))
    return df.join(lookup_df, join_keys, "left").select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def narrow_types(df: DataFrame, types: Mapping[str, str] = NARROW_TYPES) -> DataFrame:
    """Downcast the columns listed in ``types``, skipping any that are absent.

    A value that does not fit its target type fails the job, whether or not the session is in ANSI mode.
    """

    def downcast(name: str) -> Column:
        value = col(name)
        cast_value = col(name).try_cast(types[name])
        message = concat(
            lit(f"{name} does not fit {types[name]}: "), value.cast("string")
        )
        return when(
            value.isNotNull() & cast_value.isNull(), raise_error(message)
        ).otherwise(cast_value)

    return df.select(
        *(downcast(name).alias(name) if name in types else name for name in df.columns)
    )
