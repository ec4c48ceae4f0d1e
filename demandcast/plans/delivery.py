"""Jobs that validate, score, compare, blend and export stored forecasts."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.models import blend
from demandcast.operators.correlation import correlate_series
from demandcast.operators.forecasts import (
    align_by_id,
    check_runs,
    complete,
    clean_forecast_units,
    join_actuals,
    score_runs,
)
from demandcast.operators.ordering import number_rows_in_stored_order
from demandcast.operators.reshape import create_literal_table
from demandcast.sources import forecast_files
from demandcast.sources.csv_files import write_csv
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import checkpoint, map_concurrently, resolve_output_path


def validate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored forecast for duplicate, missing or extra ids and null or negative values."""
    tables = TableCatalog(spark, data_dir)
    return check_runs(tables["stored_forecasts"], tables["forecast_template"])


def complete_forecast(
    spark: SparkSession, data_dir: str, run: str = "gamma"
) -> DataFrame:
    """Align a partial forecast to exactly the template ids, replacing missing or invalid values with 0."""
    tables = TableCatalog(spark, data_dir)
    return complete(tables["forecast_template"], tables.forecast(run))


def score_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored forecast against actual sales using weighted RMSLE."""
    tables = TableCatalog(spark, data_dir)
    forecasts_df, actuals_df = align_by_id(tables["stored_forecasts"], tables.sales())
    return score_runs(forecasts_df, actuals_df, tables["products"], ["run_name"])


def forecast_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of stored forecasts on shared ids. Less correlated runs blend better."""
    correlations_df = correlate_series(
        TableCatalog(spark, data_dir)["stored_forecasts"],
        "id",
        "run_name",
        "unit_sales",
    )
    return correlations_df.filter(col("a") < col("b")).toDF(
        "run_a", "run_b", "n_ids", "correlation", "dot_product"
    )


def fit_blend_weight(
    spark: SparkSession, data_dir: str, runs: tuple[str, str] = ("trial_1", "trial_2")
) -> DataFrame:
    """Find the first run's blend weight, to the nearest 0.001, that minimizes error against actual sales."""
    tables = TableCatalog(spark, data_dir)
    forecasts_df, actuals_df = align_by_id(
        tables["stored_forecasts"].filter(col("run_name").isin(*runs)), tables.sales()
    )
    paired_df = blend.side_by_side(
        *(forecasts_df.filter(col("run_name") == run) for run in runs)
    ).filter("both")
    fit_result = blend.fit_share(
        join_actuals(paired_df, actuals_df, tables["products"])
    )
    schema = "n_rows bigint, default_error double, best_share double, best_error double"
    return create_literal_table(spark, [astuple(fit_result)], schema)


def blend_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: tuple[str, str] = ("alpha", "beta"),
    share: float = blend.DEFAULT_SHARE,
) -> DataFrame:
    """Write two runs and the weighted average of their unit sales, with weight ``share`` on the first.

    Ids missing a value in either run are written to ``blend_rejected_ids`` rather than filled with 0.
    """
    tables = TableCatalog(spark, data_dir)

    def write_and_reload(run_output: tuple[str, str]) -> DataFrame:
        run, output_name = run_output
        path = resolve_output_path(spark, output_dir, output_name)
        forecast_files.write_forecast(tables.forecast(run), path)
        return forecast_files.read_forecast(spark, path)

    forecast_dfs = map_concurrently(
        spark, write_and_reload, zip(runs, ("blend_first", "blend_second"))
    )
    paired_df = checkpoint(blend.side_by_side(*forecast_dfs))
    write_csv(
        paired_df.filter(~col("both")).drop("both"),
        resolve_output_path(spark, output_dir, "blend_rejected_ids"),
    )
    blended_df = paired_df.filter("both").select(
        "id", blend.blended(share).alias("unit_sales")
    )
    return forecast_files.write_forecast(
        blended_df, resolve_output_path(spark, output_dir, "blend"), decimals=3
    )


def restore_forecast_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str = "delta_log",
) -> DataFrame:
    """Write a log-scale run, then atomically replace the file with the forecast converted to units."""
    path = resolve_output_path(spark, output_dir, "restored_forecast")
    forecast_files.write_forecast(TableCatalog(spark, data_dir).forecast(run), path)
    return forecast_files.convert_to_units(spark, path)


def export_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run as a sorted gzip file with four decimals, and return the rows with their file positions."""
    tables = TableCatalog(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "exported_forecasts")
    folders_df = forecast_files.run_folders(tables["stored_forecasts"])
    forecasts_df = (
        tables.forecasts()
        .withColumn("unit_sales", clean_forecast_units(col("unit_sales")))
        .join(folders_df, "run_name")
    )
    forecast_files.write_runs(forecasts_df, path, decimals=4)
    exported_df = number_rows_in_stored_order(
        forecast_files.read_runs(spark, path), chunk=col("file"), within=["run"]
    )
    return exported_df.join(folders_df, "run").select(
        "run_name", "id", "unit_sales", "position"
    )
