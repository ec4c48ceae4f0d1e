"""Store-level holiday flags and metrics. Location names must match exactly, and nulls never match.

All windows are partitioned by store after deduplication, so a partition has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    try_divide,
    when,
)

from demandcast.operators.attributes import flag_members
from demandcast.sources.schemas import CELL_KEY

KINDS = ("local", "region", "national")
ORDINARY = "ordinary"
_STORE_DAY = ["date", "store_nbr"]


def flag_holidays(
    store_days: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add ``local``, ``region`` and ``national`` holiday flags, dropping rows for unknown stores.

    A holiday is local or regional if ``locale_name`` matches the store's city or state, regardless of ``locale``.
    """
    df = store_days.join(stores.select("store_nbr", "city", "state"), "store_nbr")
    for kind, location_key in (("local", "city"), ("region", "state")):
        df = flag_members(
            df,
            holidays.withColumnRenamed("locale_name", location_key),
            ["date", location_key],
            kind,
        )
    df = flag_members(
        df, holidays.filter(col("locale") == "National"), ["date"], "national"
    )
    return df.select(*store_days.columns, *KINDS)


def holiday_markers(
    transactions: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return daily transactions with a ``<kind>_marker`` column per holiday kind, for plotting on one chart.

    The marker is the store's maximum transaction count in the input on holidays, and 0 otherwise.
    """
    daily = transactions.dropDuplicates(_STORE_DAY).fillna({"transactions": 0})
    daily = daily.withColumn(
        "peak", F.max("transactions").over(Window.partitionBy("store_nbr"))
    )
    markers = (
        when(col(kind), col("peak")).otherwise(0).alias(f"{kind}_marker")
        for kind in KINDS
    )
    return flag_holidays(daily, stores, holidays).select(
        *_STORE_DAY, "transactions", *markers
    )


def holiday_lift(sales: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute mean daily sales per store and kind of day, and their ratio to the store's non-holiday mean."""
    units = coalesce(F.sum("unit_sales"), lit(0.0))
    daily = flag_holidays(
        sales.dropDuplicates(CELL_KEY).groupBy(_STORE_DAY).agg(units.alias("total")),
        stores,
        holidays,
    )
    kinds = array_compact(array(*(when(col(kind), kind) for kind in KINDS)))
    by_kind = (
        daily.withColumn("kind", explode_outer(kinds))
        .fillna({"kind": ORDINARY})
        .groupBy("store_nbr", "kind")
    )
    means = by_kind.agg(count("*").alias("n_days"), avg("total").alias("mean_sales"))
    baseline = F.max(when(col("kind") == ORDINARY, col("mean_sales"))).over(
        Window.partitionBy("store_nbr")
    )
    return means.withColumn("lift", try_divide("mean_sales", baseline))
