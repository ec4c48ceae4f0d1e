"""Jobs that ingest CSV files and the sales feed into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl

from demandcast.functions.dates import day_index
from demandcast.operators.reshape import deduplicate_by_key
from demandcast.periods import DEFAULT_SCHEDULE, Period, Schedule
from demandcast.sources.csv_files import read_cell_csv, read_csv_by_name, write_csv
from demandcast.sources.feed import merge_feed, rejected_lines, valid_lines
from demandcast.sources.forecast_files import read_forecast
from demandcast.sources.sales_table import SalesTable
from demandcast.sources.schemas import (
    HORIZON_SCHEMA,
    PLAIN_TABLE_KEYS,
    SALES_SCHEMA,
    SALES_COLUMNS,
    TABLE_SCHEMAS,
)
from demandcast.sources.stored_table import VersionedTable, store
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import MAX_ROWS_PER_TASK, resolve_output_path


def load_sales_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: bool = True,
    day_numbers: bool = False,
) -> DataFrame:
    """Load a directory of sales CSV files into the processed ``daily_sales`` table and return it.

    Rows are deduplicated and null promotion flags default to false. A malformed line fails the job and leaves
    the existing table unchanged. Downstream jobs can read the table by using ``output_dir`` as their input.
    """
    table = SalesTable(spark, resolve_output_path(spark, output_dir, "daily_sales"))
    table.replace(
        read_cell_csv(
            spark, data_dir, SALES_SCHEMA, header=header, day_numbers=day_numbers
        )
    )
    return table.read().select(*SALES_COLUMNS, "day_index")


def load_horizon_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: bool = True,
    day_numbers: bool = False,
) -> DataFrame:
    """Load a directory of forecast horizon CSV files into the ``horizon`` table, adding ``day_index``."""
    horizon_df = read_cell_csv(
        spark, data_dir, HORIZON_SCHEMA, header=header, day_numbers=day_numbers
    )
    return store(
        horizon_df.withColumn("day_index", day_index("date")),
        resolve_output_path(spark, output_dir, "horizon"),
    )


def load_table_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "products",
) -> DataFrame:
    """Load CSV files of products, stores, store_transactions, holidays, oil_prices or forecast_template.

    Columns are matched by header name. Conflicting rows with the same key fail the job,
    since duplicate keys would fan out downstream joins.
    """
    if table not in PLAIN_TABLE_KEYS:
        raise ValueError(
            f"table must be one of {', '.join(PLAIN_TABLE_KEYS)}, not {table}"
        )
    df = read_csv_by_name(spark, data_dir, TABLE_SCHEMAS[table])
    key_columns = PLAIN_TABLE_KEYS[table]
    return store(
        deduplicate_by_key(df, key_columns) if key_columns else df,
        resolve_output_path(spark, output_dir, table),
    )


def load_forecast_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str = "latest",
) -> DataFrame:
    """Load an external or job-generated forecast into ``stored_forecasts`` for validation, scoring or blending.

    Overwrites any existing run with the same name. Other runs' partitions are not rewritten.
    """
    forecasts_table = VersionedTable(
        spark,
        resolve_output_path(spark, output_dir, "stored_forecasts"),
        partition_by="run_name",
    )
    forecast_df = deduplicate_by_key(read_forecast(spark, data_dir), ["id"])
    unit_sales = nanvl("unit_sales", lit(None)).alias("unit_sales")
    forecasts_table.replace_partitions(
        forecast_df.select("id", lit(run).alias("run_name"), unit_sales)
    )
    return forecasts_table.read().filter(col("run_name") == run)


def prepare_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw sales as gzip CSV files and load them into the processed sales table."""
    csv_dir = resolve_output_path(spark, output_dir, "sales_files")
    write_csv(
        TableCatalog(spark, data_dir).sales(),
        csv_dir,
        compressed=True,
        rows_per_file=MAX_ROWS_PER_TASK,
    )
    return load_sales_files(spark, csv_dir, output_dir)


def prepare_horizon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the forecast horizon as CSV files and load them into the processed horizon table."""
    csv_dir = resolve_output_path(spark, output_dir, "horizon_files")
    write_csv(TableCatalog(spark, data_dir)["horizon"], csv_dir)
    return load_horizon_files(spark, csv_dir, output_dir)


def load_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_SCHEDULE.modelling,
) -> DataFrame:
    """Write the sales with ``day_index``, partitioned by month, and read ``period`` back with partition pruning."""
    table = SalesTable(spark, resolve_output_path(spark, output_dir, "daily_sales"))
    table.replace(TableCatalog(spark, data_dir).sales())
    return table.read(period).select(*SALES_COLUMNS, "day_index")


def quarantine_feed_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Quarantine invalid feed lines unchanged, with a rejection reason so that the sender can fix them."""
    rejected_df = rejected_lines(
        TableCatalog(spark, data_dir)["sales_feed"], schedule.history
    )
    return store(rejected_df, resolve_output_path(spark, output_dir, "rejected_lines"))


def ingest_sales_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Store every valid feed line as a typed row, skip the headers and quarantine all other lines."""
    quarantine_feed_lines(spark, data_dir, output_dir, schedule)
    valid_df = valid_lines(
        TableCatalog(spark, data_dir)["sales_feed"], schedule.history
    )
    output_df = valid_df.select(
        "line_id", *SALES_COLUMNS, day_index("date").alias("day_index")
    )
    return store(output_df, resolve_output_path(spark, output_dir, "valid_lines"))


def upsert_sales_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert the feed into the sales table, keeping the latest record per date, store and item.

    The first run initialises the table from the sales history. Later runs merge into the existing table.
    """
    catalog = TableCatalog(spark, data_dir)
    sales_table = SalesTable(
        spark, resolve_output_path(spark, output_dir, "daily_sales")
    )
    if not sales_table.exists():
        sales_table.replace(catalog.sales())
    quarantine_table = VersionedTable(
        spark, resolve_output_path(spark, output_dir, "quarantine")
    )
    merge_feed(catalog["sales_feed"], schedule.history, sales_table, quarantine_table)
    return sales_table.read().select(SALES_COLUMNS)
