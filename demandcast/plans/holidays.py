"""Jobs that measure the effect of holidays on each store's sales and transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.operators.holidays import holiday_lift, holiday_markers
from demandcast.periods import Period
from demandcast.sources.tables import TableCatalog

OVERLAY_PERIOD = Period.between(
    date(2016, 2, 1), date(2016, 9, 1), include_start=True, include_end=False
)
WINTER_PERIOD = Period.between(
    date(2016, 12, 1), date(2017, 1, 31), include_start=False, include_end=False
)


def holiday_overlay(
    spark: SparkSession, data_dir: str, period: Period = OVERLAY_PERIOD
) -> DataFrame:
    """Add local, regional and national holiday markers, set to each store's peak transactions in ``period``."""
    tables = TableCatalog(spark, data_dir)
    return holiday_markers(
        tables["store_transactions"].filter(period.contains()),
        tables["stores"],
        tables["holidays"],
    )


def city_holiday_marker(
    spark: SparkSession, data_dir: str, period: Period = WINTER_PERIOD
) -> DataFrame:
    """Add local holiday markers in ``period``, set to each store's all-time peak daily transactions."""
    tables = TableCatalog(spark, data_dir)
    markers_df = holiday_markers(
        tables["store_transactions"], tables["stores"], tables["holidays"]
    )
    marker_col = col("local_marker").alias("marker")
    return markers_df.filter(period.contains()).select(
        "date", "store_nbr", "transactions", marker_col
    )


def holiday_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's mean sales on local, regional and national holidays with its non-holiday mean."""
    tables = TableCatalog(spark, data_dir)
    return holiday_lift(tables.sales(), tables["stores"], tables["holidays"])
