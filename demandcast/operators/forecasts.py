"""Post-process, validate and score forecasts, which are tables of ``id`` and ``unit_sales``.

Rows are always joined on id, never matched by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    inline,
    lit,
    sqrt,
    struct,
)

from demandcast.functions.metrics import weighted_log_error, weighted_mean
from demandcast.functions.target import non_negative
from demandcast.operators.attributes import add_weights
from demandcast.operators.running import RunningAggregate
from demandcast.sources.schemas import CELL_KEY
from demandcast.workspace import materialize_lookup, repartition_by_keys

_RUN_ROW = ["run_name", "id"]


def clean_forecast_units(units: Column) -> Column:
    """Replace null or negative forecast units with 0."""
    return coalesce(non_negative(units), lit(0.0))


def complete(template: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return the forecast for exactly the ids in ``template``, replacing missing or negative values with 0."""
    return (
        template.select("id")
        .join(forecast, "id", "left")
        .withColumn("unit_sales", clean_forecast_units(col("unit_sales")))
    )


def check_runs(runs: DataFrame, template: DataFrame) -> DataFrame:
    """For each ``run_name``, count distinct ids, duplicate rows, missing or extra ids, and null or negative values."""
    ids_df = runs.groupBy("run_name", "id").agg(
        count("*").alias("copies"), first("unit_sales").alias("unit_sales")
    )
    flagged_df = ids_df.join(
        template.select("id", lit(True).alias("required")), "id", "left"
    )
    counts_df = flagged_df.groupBy("run_name").agg(
        count("*").alias("n_ids"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count("required").alias("required_ids"),
        count_if(col("unit_sales").isNull()).alias("null_ids"),
        count_if(col("unit_sales") < 0).alias("negative_ids"),
    )
    n_missing = template.agg(count("*")).scalar() - col("required_ids")
    n_extra = col("n_ids") - col("required_ids")
    return counts_df.select(
        "run_name",
        "n_ids",
        "repeated_rows",
        n_missing.alias("missing_ids"),
        n_extra.alias("extra_ids"),
        "null_ids",
        "negative_ids",
    )


def require_valid_forecast(forecast: DataFrame, template: DataFrame) -> None:
    """Raise unless the forecast has exactly the ids in ``template``, with no duplicates, nulls or negative values."""
    counts = (
        check_runs(forecast.withColumn("run_name", lit("forecast")), template)
        .drop("run_name", "n_ids")
        .first()
    )
    violations = counts.asDict() if counts else {"missing_ids": template.count()}
    if any(violations.values()):
        raise ValueError(f"the forecast cannot be delivered: {violations}")


def filter_to_forecast_id_range(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return non-null sales in the id range of ``forecasts``. Predicate pushdown skips most of the history."""
    min_id, max_id = forecasts.agg(F.min("id"), F.max("id")).first()
    return sales.filter(
        col("id").between(min_id or 0, max_id or 0) & col("unit_sales").isNotNull()
    )


def align_by_id(runs: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filter ``runs`` and ``sales`` to non-null rows in each other's id range and deduplicate both.

    Duplicates share an id, so one shuffle into partitions of bounded size serves both deduplication and the join.
    """
    runs, sales = filter_to_forecast_id_range(runs, sales), filter_to_forecast_id_range(
        sales, runs
    ).select("id", *CELL_KEY, "unit_sales")
    n_rows = runs.count() + sales.count()
    runs, sales = (repartition_by_keys(df, ["id"], n_rows) for df in (runs, sales))
    return runs.dropDuplicates(_RUN_ROW), sales.dropDuplicates(["id", *CELL_KEY])


def join_actuals(
    forecasts: DataFrame, cells: DataFrame, products: DataFrame
) -> DataFrame:
    """Join forecasts to sales cells on id, adding ``date``, ``actual`` units and item ``weight``.

    Rows with no matching cell or with an unknown item are dropped.
    """
    actuals = cells.select("id", "date", "item_nbr", col("unit_sales").alias("actual"))
    return add_weights(actuals.join(forecasts, "id"), products).drop("item_nbr")


def score_runs(
    runs: DataFrame, cells: DataFrame, products: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``total_weight`` and the weighted log ``error`` by ``run_name``, ``date`` or both.

    ``runs`` and ``cells`` must already be deduplicated. Null forecasts and null sales are not scored.
    """
    matched_df = join_actuals(runs, cells, products).dropna(
        subset=["actual", "unit_sales"]
    )
    return matched_df.groupBy(*group_keys).agg(
        count("*").alias("n_rows"),
        F.sum("weight").alias("total_weight"),
        weighted_log_error(col("actual"), col("unit_sales"), col("weight")).alias(
            "error"
        ),
    )


def pool_scores(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge partial scores by ``group_keys``, giving the same result as scoring the underlying rows together."""
    error = sqrt(weighted_mean(col("error") ** 2, col("total_weight")))
    totals = (F.sum(name).alias(name) for name in ("n_rows", "total_weight"))
    return scores.groupBy(*group_keys).agg(*totals, error.alias("error"))


class RunningErrors(RunningAggregate):
    """Incremental scores of forecast ``runs`` by sales date, in ``<path>/errors``. The runs may contain duplicates."""

    _KEYS = ("run_name", "date")

    def __init__(self, path: str, runs: DataFrame, products: DataFrame):
        super().__init__(runs.sparkSession, path, "errors")
        self._runs = runs
        self._products = products

    def merge(self, batch: DataFrame) -> None:
        """Join forecasts before merging, so unmatched cells are shuffled only once and never recorded as processed."""
        runs, cells = align_by_id(self._runs, batch)
        matched_df = cells.join(
            runs.select("id", struct("run_name", "unit_sales").alias("forecast")), "id"
        )
        super().merge(
            materialize_lookup(
                matched_df.groupBy(cells.columns).agg(
                    collect_list("forecast").alias("forecasts")
                )
            )
        )

    def summarise(self, cells: DataFrame) -> DataFrame:
        runs = (
            cells.select("id", inline("forecasts"))
            .repartition("id")
            .dropDuplicates(_RUN_ROW)
        )
        return score_runs(runs, cells, self._products, self._KEYS)

    def combine(self, summaries: DataFrame) -> DataFrame:
        return pool_scores(summaries, self._KEYS)
