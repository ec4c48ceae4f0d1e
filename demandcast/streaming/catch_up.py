"""Streaming jobs that process all available input and return the resulting table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files or table versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators.attributes import flag_members
from demandcast.operators.pairs import ITEM_AND_STORE
from demandcast.periods import DEFAULT_SCHEDULE, Period, Schedule
from demandcast.sources.schemas import SALES_COLUMNS
from demandcast.sources.tables import TableCatalog
from demandcast.streaming import live_tables
from demandcast.streaming.arrivals import read_table_stream
from demandcast.streaming.runner import StreamWorkspace
from demandcast.workspace import resolve_output_path


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Ingest feed lines, keeping the latest record per date, store and item regardless of arrival order."""
    workspace = StreamWorkspace(
        spark, resolve_output_path(spark, output_dir, "stream_ingest_feed")
    )
    feed = read_table_stream(TableCatalog(spark, data_dir), "sales_feed", workspace)
    return (
        live_tables.start_sales_upsert_stream(feed, schedule.history, workspace)
        .final()
        .select(*SALES_COLUMNS, "line_id")
    )


def stream_distinct_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the distinct item-store pairs with sales history, and flag those in the forecast horizon."""
    tables = TableCatalog(spark, data_dir)
    workspace = StreamWorkspace(
        spark, resolve_output_path(spark, output_dir, "stream_distinct_pairs")
    )
    pairs = live_tables.start_distinct_pairs_stream(
        read_table_stream(tables, "daily_sales", workspace), workspace
    ).final()
    return flag_members(pairs, tables["horizon"], ITEM_AND_STORE, "in_horizon")


def stream_family_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily totals for each item family as sales arrive."""
    tables = TableCatalog(spark, data_dir)
    workspace = StreamWorkspace(
        spark, resolve_output_path(spark, output_dir, "stream_family_daily_sales")
    )
    sales = read_table_stream(tables, "daily_sales", workspace)
    return live_tables.start_family_totals_stream(
        sales, tables["products"], workspace
    ).final()


def stream_forecast_mean_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_SCHEDULE.recent,
) -> DataFrame:
    """Refresh the mean-log baseline forecast as sales arrive."""
    tables = TableCatalog(spark, data_dir)
    workspace = StreamWorkspace(
        spark, resolve_output_path(spark, output_dir, "stream_forecast_mean_log")
    )
    sales = read_table_stream(tables, "daily_sales", workspace)
    return live_tables.start_mean_log_forecast_stream(
        sales, tables["horizon"], period, workspace
    ).final()


def stream_forecast_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each stored forecast's daily error as the actual sales arrive."""
    tables = TableCatalog(spark, data_dir)
    workspace = StreamWorkspace(
        spark, resolve_output_path(spark, output_dir, "stream_forecast_error")
    )
    sales = read_table_stream(tables, "daily_sales", workspace)
    errors = live_tables.start_forecast_errors_stream(
        sales, tables["stored_forecasts"], tables["products"], workspace
    ).final()
    return errors.drop("total_weight")
