"""Jobs that aggregate daily sales by item family. Totals are net of returns; families with no sales get 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from demandcast.functions.arrays import array_literal
from demandcast.operators.encoding import levels
from demandcast.operators.families import (
    correlate_families,
    deduplicate_cells,
    family_totals,
    fill_totals,
    pivot_totals,
    refresh_totals,
)
from demandcast.sources.stored_table import VersionedTable, store
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import checkpoint, resolve_output_path


def family_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the full sales history by date and family in resumable quarterly batches.

    A rerun recomputes quarters with corrected or late-arriving rows. If any batch fails, the job
    fails without returning partial totals.
    """
    tables = TableCatalog(spark, data_dir)
    totals_table = VersionedTable(
        spark, resolve_output_path(spark, output_dir, "family_daily_sales")
    )
    return refresh_totals(totals_table, tables.sales, tables["products"])


def family_sales_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily totals pivoted by family, and return parallel arrays of families and totals per date."""
    tables = TableCatalog(spark, data_dir)
    families = levels(tables["products"], ["family"])
    pivoted_df = store(
        pivot_totals(_totals(tables), families),
        resolve_output_path(spark, output_dir, "family_sales_pivot"),
    )
    families_col = array_literal((family.value for family in families), "string")
    totals_col = array(*(family.wide_name for family in families)).cast("array<double>")
    return pivoted_df.select(
        "date", families_col.alias("families"), totals_col.alias("totals")
    )


def family_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily totals to find families whose sales move together."""
    tables = TableCatalog(spark, data_dir)
    return correlate_families(
        fill_totals(checkpoint(_totals(tables)), tables["products"])
    )


def _totals(tables: TableCatalog) -> DataFrame:
    return family_totals(deduplicate_cells(tables.sales()), tables["products"])
