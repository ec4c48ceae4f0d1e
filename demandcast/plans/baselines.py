"""Baseline forecasting and backtesting jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, row_number

from demandcast.functions.arrays import array_literal
from demandcast.models.baselines import (
    BASELINES,
    Baseline,
    backtest_baselines,
    forecast_baseline,
    mean_log,
    median,
    promo_mean_log,
)
from demandcast.models.cold_start import baseline_with_attributes
from demandcast.operators.folds import cell_error, fold_summary, score_cells
from demandcast.operators.forecasts import complete
from demandcast.operators.panel import Panel
from demandcast.operators.reshape import unpivot_as_strings
from demandcast.periods import DEFAULT_SCHEDULE, Fold, Period, Schedule, span_of_folds
from demandcast.sources.forecast_files import write_forecast
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import resolve_output_path

SEGMENTS = ("family", "store_nbr", "lead_day")


def forecast_promo_mean_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_SCHEDULE.recent,
) -> DataFrame:
    """Write a forecast based on recent mean log sales per store-item pair and promotion status.

    This is the main end-to-end forecasting job. Combinations not seen in ``period`` default to 0.
    """
    forecast_df = _forecast(TableCatalog(spark, data_dir), promo_mean_log, period)
    return write_forecast(
        forecast_df, resolve_output_path(spark, output_dir, "forecast_promo_mean_log")
    )


def forecast_mean_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_SCHEDULE.recent,
) -> DataFrame:
    """Write a forecast based on recent mean log sales per store-item pair, rounded to three decimals."""
    forecast_df = _forecast(TableCatalog(spark, data_dir), mean_log, period)
    return write_forecast(
        forecast_df,
        resolve_output_path(spark, output_dir, "forecast_mean_log"),
        decimals=3,
    )


def forecast_median(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_SCHEDULE.recent,
) -> DataFrame:
    """Write an uncompressed CSV forecast based on recent median daily unit sales per store-item pair."""
    forecast_df = _forecast(TableCatalog(spark, data_dir), median, period)
    return write_forecast(
        forecast_df,
        resolve_output_path(spark, output_dir, "forecast_median"),
        compressed=False,
    )


def forecast_known_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_SCHEDULE.recent,
) -> DataFrame:
    """Write the promotion-aware baseline for catalogued pairs with history, and 0 for other template ids."""
    tables = TableCatalog(spark, data_dir)
    # Pairs without history already have a baseline of 0, so there is no need to scan older sales.
    baseline_df = baseline_with_attributes(tables, period).select("id", "unit_sales")
    forecast_df = complete(tables["forecast_template"], baseline_df)
    return write_forecast(
        forecast_df,
        resolve_output_path(spark, output_dir, "forecast_known_pairs"),
        decimals=3,
    )


def backtest_promo_mean_log(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Backtest the promotion-aware mean log sales baseline on three half-month folds."""
    return _backtest(TableCatalog(spark, data_dir), promo_mean_log, schedule)


def backtest_median(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Backtest the median baseline on three half-month folds."""
    return _backtest(TableCatalog(spark, data_dir), median, schedule)


def baseline_leaderboard(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Rank the three baselines by error within each fold, in a single pass over the sales data."""
    predictions_df = _predictions(TableCatalog(spark, data_dir), BASELINES, schedule)
    errors_df = predictions_df.groupBy("fold").agg(
        *(cell_error(name).alias(name) for name in BASELINES)
    )
    rank_col = row_number().over(
        Window.partitionBy("fold").orderBy(F.round("error", 9), "model")
    )
    model_errors_df = errors_df.unpivot("fold", list(BASELINES), "model", "error")
    return model_errors_df.select("model", "fold", "error", rank_col.alias("position"))


def backtest_error_by_segment(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute the promotion-aware baseline's error by family, by store and by lead day."""
    predictions_df = _predictions(
        TableCatalog(spark, data_dir), {"prediction": promo_mean_log}, schedule
    )
    unpivoted_df = unpivot_as_strings(
        predictions_df, SEGMENTS, keep=["fold", "log_sales", "prediction", "weight"]
    )
    segments_df = unpivoted_df.withColumnsRenamed(
        {"column_name": "dimension", "value": "segment"}
    )
    return score_cells(segments_df, "fold", "dimension", "segment")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mean log sales baseline on every half-month whose preceding half-month has sales."""
    tables = TableCatalog(spark, data_dir)
    panel = Panel.grid(tables.sales()).with_attributes(tables["products"])
    sales_periods = sorted({Period.half_month(day) for day in panel.days.days})
    folds = [
        Fold.validating(number, period, train_half_months=1)
        for number, period in enumerate(sales_periods[1:], 1)
    ]
    predictions_df = backtest_baselines(
        {"prediction": mean_log},
        panel,
        [fold for fold in folds if fold.train in sales_periods],
    )
    start_col = get(
        array_literal((period.first for period in sales_periods), "date"), "fold"
    )
    return score_cells(predictions_df, "fold").select(
        start_col.alias("period_start"), "n_cells", "error"
    )


def _forecast(tables: TableCatalog, baseline: Baseline, period: Period) -> DataFrame:
    return forecast_baseline(baseline, tables.sales(period), tables["horizon"]).select(
        "id", "unit_sales"
    )


def _predictions(
    tables: TableCatalog, baselines: Mapping[str, Baseline], schedule: Schedule
) -> DataFrame:
    panel = Panel.grid(
        tables.sales(span_of_folds(schedule.short_folds))
    ).with_attributes(tables["products"])
    return backtest_baselines(baselines, panel, schedule.short_folds)


def _backtest(
    tables: TableCatalog, baseline: Baseline, schedule: Schedule
) -> DataFrame:
    predictions_df = _predictions(tables, {"prediction": baseline}, schedule)
    return fold_summary(score_cells(predictions_df, "fold"), schedule.short_folds)
