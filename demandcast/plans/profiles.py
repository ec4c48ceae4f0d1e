"""Profiling and data quality jobs for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import pairs, profiling
from demandcast.operators.ordering import take_first_rows
from demandcast.operators.reshape import union_with_label
from demandcast.operators.zero_runs import zero_runs
from demandcast.sources.csv_files import write_csv
from demandcast.sources.schemas import CELL_KEY
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import checkpoint, resolve_output_path

PROFILED_TABLES = (
    "daily_sales",
    "horizon",
    "products",
    "stores",
    "store_transactions",
    "holidays",
    "oil_prices",
)
COUNTED_COLUMNS = {
    "horizon": ["onpromotion", "date"],
    "stores": ["city", "state"],
    "products": ["family", "perishable"],
    "holidays": ["locale_name"],
}


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every source column, plus the range of each date column."""
    catalog = TableCatalog(spark, data_dir)
    return union_with_label(
        {name: profiling.profile_columns(catalog[name]) for name in PROFILED_TABLES},
        "table_name",
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of the main categorical columns by frequency."""
    catalog = TableCatalog(spark, data_dir)
    return profiling.count_values(
        {
            name: catalog[name].select(columns)
            for name, columns in COUNTED_COLUMNS.items()
        }
    )


def first_last_rows(
    spark: SparkSession, data_dir: str, first: int = 25, last: int = 5
) -> DataFrame:
    """Return the first and last rows of the sales history, ordered by date, item and store."""
    sales_df = TableCatalog(spark, data_dir).sales()
    sort_columns = ["date", "item_nbr", "store_nbr"]
    head_and_tail = {
        "first": take_first_rows(sales_df, sort_columns, first),
        "last": take_first_rows(sales_df, sort_columns, last, descending=True),
    }
    return union_with_label(head_and_tail, "side")


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of all possible store-item pairs that have a sales record on each day."""
    catalog = TableCatalog(spark, data_dir)
    return profiling.coverage_by_day(
        catalog.sales(), catalog["products"], catalog["stores"]
    )


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, negative sales, missing dates and unknown keys in the sales and the horizon."""
    catalog = TableCatalog(spark, data_dir)
    return profiling.count_quality_issues(
        catalog.sales(), catalog["horizon"], catalog["products"], catalog["stores"]
    )


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of items, pairs and cells in one scan, typically to within 1%."""
    return profiling.estimate_monthly_counts(TableCatalog(spark, data_dir).sales())


def approx_median_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median recorded sales per store and family, with a rank error of at most 0.1%."""
    catalog = TableCatalog(spark, data_dir)
    sales_df = (
        catalog.sales().dropDuplicates(CELL_KEY).join(catalog["products"], "item_nbr")
    )
    return profiling.estimate_medians(sales_df, ["store_nbr", "family"])


def pair_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and exact median of recorded daily sales per store-item pair."""
    return pairs.pair_statistics(TableCatalog(spark, data_dir).sales())


def zero_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure runs of consecutive zero-sales days per store-item pair to find products that have stopped selling."""
    return zero_runs(TableCatalog(spark, data_dir).sales())


def new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store-item pairs in the forecast horizon that have no sales history."""
    return pairs.filter_new_pairs(_compute_pair_coverage(TableCatalog(spark, data_dir)))


def retired_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store-item pairs that have sales history but are not in the forecast horizon."""
    return pairs.filter_retired_pairs(
        _compute_pair_coverage(TableCatalog(spark, data_dir))
    )


def pair_coverage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how much of the horizon has sales history, and write the new and retired pairs as CSV."""
    coverage_df = checkpoint(_compute_pair_coverage(TableCatalog(spark, data_dir)))
    write_csv(
        pairs.filter_new_pairs(coverage_df),
        resolve_output_path(spark, output_dir, "new_pairs"),
    )
    write_csv(
        pairs.filter_retired_pairs(coverage_df),
        resolve_output_path(spark, output_dir, "retired_pairs"),
    )
    return pairs.coverage_summary(coverage_df)


def _compute_pair_coverage(catalog: TableCatalog) -> DataFrame:
    return pairs.pair_coverage(catalog.sales(), catalog["horizon"])
