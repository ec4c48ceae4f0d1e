"""Jobs that densify, enrich, union and split the sales history and forecast horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from demandcast.functions.dates import (
    calendar_columns,
    date_of_index,
    day_index,
    weekday_indicators,
)
from demandcast.functions.target import to_log
from demandcast.operators.attributes import (
    CALENDAR_ATTRIBUTES,
    add_weights,
    enrich,
    flag_members,
    narrow_types,
)
from demandcast.operators.folds import assign_to_folds
from demandcast.operators.grid import densify
from demandcast.operators.ordering import split_in_order
from demandcast.operators.reshape import union_with_label
from demandcast.periods import (
    DEFAULT_SCHEDULE,
    VALIDATION,
    Period,
    Schedule,
    span_of_folds,
)
from demandcast.sources.schemas import CELL_KEY, PAIR_KEY, SALES_COLUMNS
from demandcast.sources.stored_table import store
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import resolve_output_path


def densify_grid(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_SCHEDULE.modelling
) -> DataFrame:
    """Return one row per store, item and trading day in ``period``, filling missing sales with 0.

    Fails if a (date, store, item) key has conflicting duplicate rows.
    """
    return densify(TableCatalog(spark, data_dir).sales(period))


def densify_horizon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify sales over all historical trading days for each store-item pair in the horizon."""
    tables = TableCatalog(spark, data_dir)
    return densify(tables.sales(), pairs=tables["horizon"])


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar, item and store attributes to deduplicated sales, dropping unknown items and stores."""
    tables = TableCatalog(spark, data_dir)
    sales_df = tables.sales().dropDuplicates(CELL_KEY).fillna({"onpromotion": False})
    return enrich(sales_df, tables["products"], tables["stores"])


def normalize_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downcast the enriched sales columns and write the result. Fails on out-of-range values."""
    numeric_df = enrich_sales(spark, data_dir).select(
        day_index("date").alias("day_index"),
        *PAIR_KEY,
        "unit_sales",
        "onpromotion",
        *CALENDAR_ATTRIBUTES,
        "class",
        "perishable",
        "cluster",
    )
    return store(
        narrow_types(numeric_df), resolve_output_path(spark, output_dir, "narrow_sales")
    )


def weighted_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-scale target and item weight for each deduplicated sale of a known item."""
    tables = TableCatalog(spark, data_dir)
    targets_df = (
        tables.sales()
        .dropDuplicates(CELL_KEY)
        .withColumn("log_sales", to_log(col("unit_sales")))
    )
    return add_weights(targets_df, tables["products"]).select(
        *CELL_KEY, "log_sales", "weight"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine with calendar features, from the first sale to the end of the horizon."""
    bounds_df = history_horizon_union(spark, data_dir).agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    day_indices_df = bounds_df.select(
        explode(sequence(day_index("first"), day_index("last"))).alias("day_index")
    )
    dates_df = day_indices_df.select(
        date_of_index("day_index").alias("date"), "day_index"
    )
    return dates_df.withColumns(calendar_columns() | weekday_indicators())


def history_horizon_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sales history and forecast horizon, labelling rows by source and keeping duplicates."""
    tables = TableCatalog(spark, data_dir)
    return union_with_label(
        {"history": tables.sales(), "horizon": tables["horizon"]}, "source"
    )


def assign_folds(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Assign deduplicated sales to the training and validation sets of each of the three long folds."""
    folds = schedule.long_folds
    return assign_to_folds(
        TableCatalog(spark, data_dir)
        .sales(span_of_folds(folds))
        .dropDuplicates(CELL_KEY),
        folds,
    )


def extract_validation_folds(
    spark: SparkSession, data_dir: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return deduplicated sales for the last three half-months, labelled by validation fold."""
    folds = schedule.short_folds
    sales_df = TableCatalog(spark, data_dir).sales(
        Period.covering(fold.validation for fold in folds)
    )
    return assign_to_folds(
        sales_df.dropDuplicates(CELL_KEY), folds, [VALIDATION]
    ).select(*SALES_COLUMNS, "fold")


def split_known_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each horizon row's store-item pair has any sales history."""
    tables = TableCatalog(spark, data_dir)
    return flag_members(tables["horizon"], tables.sales(), PAIR_KEY, "known")


def split_ordered_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split horizon rows with sales history 70/30 into training and validation sets, ordered by id."""
    return split_in_order(
        split_known_unknown(spark, data_dir).filter("known").select("id"), ["id"]
    )
