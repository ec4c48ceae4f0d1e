"""Runs of zero-sales trading days per store-item pair, computed without gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    get,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from demandcast.operators.grid import TradingDays
from demandcast.operators.pairs import ITEM_AND_STORE


def zero_runs(sales: DataFrame) -> DataFrame:
    """Count each pair's days with positive sales and its leading, inner and trailing zero-sales days.

    If a pair never sold, all its days are trailing. ``item_trailing_zeros`` counts the days since the item last sold
    in any store. Duplicates are removed before the shuffle, so each group has at most one entry per day.
    """
    days = TradingDays.of(sales)
    sale_position = when(col("unit_sales") > 0, days.position(col("date")))
    series = sales.groupBy(ITEM_AND_STORE).agg(
        sort_array(collect_set(sale_position)).alias("sold")
    )

    first = array_min("sold")
    last = array_max("sold")
    n_selling_days = size("sold")
    counts = {
        "selling_days": n_selling_days,
        "leading_zeros": first,
        "inner_zeros": last - first + 1 - n_selling_days,
        "trailing_zeros": len(days.days) - zeroifnull(last + 1),
        "longest_gap": array_max(
            transform("sold", lambda day, i: day - get("sold", i - 1) - 1)
        ),
    }
    runs = series.select(
        *ITEM_AND_STORE,
        get(days.as_array(), first).alias("first_sale"),
        get(days.as_array(), last).alias("last_sale"),
        *(
            zeroifnull(count).cast("bigint").alias(name)
            for name, count in counts.items()
        ),
    )
    return runs.withColumn(
        "item_trailing_zeros",
        F.min("trailing_zeros").over(Window.partitionBy("item_nbr")),
    )
