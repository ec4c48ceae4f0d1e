"""Job that merges new sales feed lines, then recomputes, validates and republishes the forecast."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from demandcast.models.baselines import forecast_baseline, promo_mean_log
from demandcast.operators.forecasts import complete, require_valid_forecast
from demandcast.periods import DEFAULT_SCHEDULE, Schedule
from demandcast.sources.feed import merge_feed
from demandcast.sources.forecast_files import write_forecast
from demandcast.sources.sales_table import SalesTable
from demandcast.sources.stored_table import VersionedTable
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import materialize_lookup, resolve_output_path

_NEGLIGIBLE_UNITS = 1e-6


def reissue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Publish a forecast, upsert the feed's corrections, republish the forecast and flag the revised ids.

    The initial forecast is saved before the upsert, so reruns and resumed runs compare against the same snapshot.
    """
    catalog = TableCatalog(spark, data_dir)
    job_dir = resolve_output_path(spark, output_dir, "reissue_forecast")
    sales_table = SalesTable(spark, posixpath.join(job_dir, "daily_sales"))
    first_forecast_table, quarantine_table = (
        VersionedTable(spark, posixpath.join(job_dir, name))
        for name in ("first_forecast", "quarantine")
    )

    def publish_forecast() -> DataFrame:
        baseline_df = forecast_baseline(
            promo_mean_log, sales_table.read(schedule.recent), catalog["horizon"]
        )
        forecast_df = materialize_lookup(
            complete(
                catalog["forecast_template"], baseline_df.select("id", "unit_sales")
            )
        )
        require_valid_forecast(forecast_df, catalog["forecast_template"])
        return write_forecast(
            forecast_df, posixpath.join(job_dir, "forecast"), kept=True
        )

    if not first_forecast_table.exists():
        sales_table.replace(catalog.sales())
        first_forecast_table.replace(publish_forecast())
    merge_feed(catalog["sales_feed"], schedule.history, sales_table, quarantine_table)
    comparison_df = (
        first_forecast_table.read()
        .withColumnRenamed("unit_sales", "previous_sales")
        .join(publish_forecast(), "id")
    )
    return comparison_df.withColumn(
        "revised", F.abs(col("unit_sales") - col("previous_sales")) > _NEGLIGIBLE_UNITS
    )
