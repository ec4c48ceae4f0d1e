"""History coverage, forecast coverage and sales statistics for store-item pairs.

Any recorded row counts as history, regardless of its sales. Do not pass a densified grid: it adds unobserved pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from demandcast.functions.arrays import array_mean, array_median
from demandcast.operators.reshape import union_with_label

ITEM_AND_STORE = ["item_nbr", "store_nbr"]


def pair_coverage(sales: DataFrame, horizon: DataFrame) -> DataFrame:
    """Compute ``has_history`` and ``horizon_rows`` for every pair in either table, with one shuffle and no join."""
    combined = union_with_label(
        {True: sales.select(ITEM_AND_STORE), False: horizon.select(ITEM_AND_STORE)},
        "sold",
    )
    return combined.groupBy(ITEM_AND_STORE).agg(
        bool_or("sold").alias("has_history"),
        count_if(~col("sold")).alias("horizon_rows"),
    )


def filter_new_pairs(coverage: DataFrame) -> DataFrame:
    """Return pairs that are in the forecast horizon but have no history."""
    return coverage.filter(_is_new()).select(ITEM_AND_STORE)


def filter_retired_pairs(coverage: DataFrame) -> DataFrame:
    """Return pairs that have history but are not in the forecast horizon."""
    return coverage.filter(_is_retired()).select(ITEM_AND_STORE)


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Return a single row with pair counts by category and the number of horizon rows without history."""
    total_rows = F.sum("horizon_rows")
    unseen_rows = F.sum(when(_is_new(), col("horizon_rows")).otherwise(0))
    return coverage.agg(
        count_if(~_is_new()).alias("history_pairs"),
        count_if(~_is_retired()).alias("horizon_pairs"),
        count_if(_is_new()).alias("new_pairs"),
        count_if(_is_retired()).alias("retired_pairs"),
        coalesce(total_rows, lit(0)).alias("horizon_rows"),
        coalesce(unseen_rows, lit(0)).alias("unseen_rows"),
        try_divide(unseen_rows, total_rows).alias("unseen_share"),
    )


def pair_statistics(sales: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of each pair's recorded, non-null sales.

    Partial aggregation removes duplicates before the shuffle, leaving at most one value per pair and day.
    """
    records = sales.withColumn(
        "sale", when(col("unit_sales").isNotNull(), struct("date", "unit_sales"))
    )
    by_pair = records.groupBy(ITEM_AND_STORE).agg(
        collect_set("sale")["unit_sales"].alias("units")
    )
    return by_pair.select(
        *ITEM_AND_STORE,
        size("units").cast("bigint").alias("n_days"),
        array_mean(col("units")).alias("mean_sales"),
        array_median(col("units")).alias("median_sales"),
    )


def _is_new() -> Column:
    return ~col("has_history")


def _is_retired() -> Column:
    return col("horizon_rows") == 0
