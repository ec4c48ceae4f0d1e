"""Data profiling: counts, value frequencies, coverage and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from demandcast.functions.dates import month_start
from demandcast.operators.ordering import number_rows
from demandcast.operators.reshape import union_with_label, unpivot_as_strings
from demandcast.sources.schemas import CELL_KEY, PAIR_KEY
from demandcast.workspace import repartition_by_keys, rows_per_task

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14
# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, and the range of each date column.

    Columns are scanned separately because multiple distinct counts in one aggregate would expand every
    row once per column, at full table width. A column whose cardinality exceeds the per-task limit is
    repartitioned before counting. Approximate counts are used only for that decision.
    """
    n_rows = df.count()
    limit, estimates = rows_per_task(df.sparkSession, n_rows), {}
    if n_rows > limit:
        approx_counts = (
            approx_count_distinct(name, rsd=0.2).alias(name) for name in df.columns
        )
        estimates = df.agg(*approx_counts).first().asDict()

    def profile_column(name: str, data_type: str) -> DataFrame:
        value, frequency = col("value"), col("count")
        date_value = value if data_type == "date" else lit(None).cast("date")
        values = df.select(col(name).alias("value"))
        if estimates.get(name, 0) > limit:
            values = repartition_by_keys(values, ["value"], n_rows)
        frequencies = values.groupBy("value").count()
        return frequencies.agg(
            zeroifnull(F.sum(frequency)).alias("n_rows"),
            zeroifnull(F.sum(when(value.isNull(), frequency))).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.min(date_value).alias("min_date"),
            F.max(date_value).alias("max_date"),
        )

    return union_with_label(
        {name: profile_column(name, data_type) for name, data_type in df.dtypes},
        "column_name",
    )


def count_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each non-null value per table and column, ranked by frequency."""
    group_keys = ["table_name", "column_name"]
    values = union_with_label(
        {name: unpivot_as_strings(df, df.columns) for name, df in tables.items()},
        "table_name",
    )
    counts = values.groupBy(*group_keys, "value").agg(F.count("*").alias("n_rows"))
    ranked = number_rows(counts, [desc("n_rows"), "value"], within=group_keys)
    return ranked.select(*counts.columns, col("position").cast("int"))


def coverage_by_day(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compare each day's distinct recorded cells with the number of possible store-item combinations."""
    n_possible = products.agg(F.count("*")).scalar() * stores.agg(F.count("*")).scalar()
    daily = (
        sales.select(CELL_KEY)
        .distinct()
        .groupBy("date")
        .agg(F.count("*").alias("n_cells"))
    )
    return daily.withColumn("possible_cells", n_possible).withColumn(
        "coverage", try_divide("n_cells", "possible_cells")
    )


def count_quality_issues(
    sales: DataFrame, horizon: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return ``check_name`` and ``n_found`` for each data quality issue that gap filling and joins would hide."""

    def run_checks(
        prefix: str, df: DataFrame, checks: Mapping[str, Column]
    ) -> DataFrame:
        df = df.join(
            products.select("item_nbr", lit(True).alias("item")), "item_nbr", "left"
        )
        df = df.join(
            stores.select("store_nbr", lit(True).alias("store")), "store_nbr", "left"
        )
        key_checks = {
            f"unknown_{dimension}": count_if(col(dimension).isNull())
            for dimension in ("item", "store")
        }
        issue_counts = df.agg(
            *(
                coalesce(count, lit(0)).alias(f"{prefix}_{name}")
                for name, count in {**checks, **key_checks}.items()
            )
        )
        return issue_counts.unpivot([], issue_counts.columns, "check_name", "n_found")

    distinct_sales = sales.groupBy(sales.columns).agg(F.count("*").alias("copies"))
    sales_checks = {
        "repeated": F.sum(col("copies") - 1),
        "null_units": count_if(col("unit_sales").isNull()),
        "negative_units": count_if(col("unit_sales") < 0),
        "null_promotion": count_if(col("onpromotion").isNull()),
        "missing_days": datediff(F.max("date"), F.min("date"))
        + 1
        - count_distinct("date"),
    }
    return run_checks("sales", distinct_sales, sales_checks).unionByName(
        run_checks("horizon", horizon, {})
    )


def estimate_monthly_counts(sales: DataFrame) -> DataFrame:
    """Count rows and estimate distinct items, pairs and cells per month. Only sketches are shuffled."""
    metric_keys = {"n_items": ["item_nbr"], "n_pairs": PAIR_KEY, "n_cells": CELL_KEY}
    # Hash in a separate projection to benefit from codegen, which does not apply inside the sketch aggregate.
    hashes = sales.withColumns(
        {name: xxhash64(*columns) for name, columns in metric_keys.items()}
    )
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS)).alias(name)
        for name in metric_keys
    )
    return hashes.groupBy(month_start("date").alias("month_start")).agg(
        F.count("*").alias("n_rows"), *estimates
    )


def estimate_medians(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count and approximate median of non-null sales by ``keys``, using bounded memory per group."""
    median = percentile_approx("unit_sales", 0.5, _QUANTILE_ACCURACY)
    non_null_sales = sales.dropna(subset=[*keys, "unit_sales"])
    return non_null_sales.groupBy(*keys).agg(
        F.count("*").alias("n_values"), median.alias("median_sales")
    )
