"""The processed sales table: one row per day index, store and item, partitioned by month."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc_nulls_last, lit, pmod, row_number

from demandcast.functions.dates import date_of_index, day_index, month_start
from demandcast.operators.reshape import create_literal_table
from demandcast.periods import Period
from demandcast.sources.schemas import CELL_KEY, PAIR_KEY, SALES_COLUMNS
from demandcast.sources.stored_table import VersionedTable
from demandcast.workspace import MAX_BROADCAST_ROWS, materialize_lookup, rows_per_task

_STORED_CELL = ["day_index", *PAIR_KEY]
# Arrival metadata of a row's source feed line, in sort priority order; null for bulk-loaded rows.
_ARRIVAL = {"received_at": "timestamp_ntz", "line_id": "bigint"}


class SalesTable:
    """Sales history table that supports bulk loads, upserts from the feed and date range reads."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, partition_by="month")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._table.exists()

    def replace(self, sales_df: DataFrame) -> None:
        """Overwrite the table with raw ``sales_df``, deduplicating rows and filling null promotion flags with false."""
        null_arrival_columns = {
            name: lit(None).cast(data_type) for name, data_type in _ARRIVAL.items()
        }
        deduped_df = _repartition_by_month_slice(
            sales_df.select(SALES_COLUMNS)
        ).dropDuplicates(["slice", *CELL_KEY])
        self._table.replace(
            _to_storage_schema(deduped_df.withColumns(null_arrival_columns)),
            rebalance=False,
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert parsed feed lines, rewriting only the month partitions that change.

        The latest record per key is stored with its arrival metadata, so upserts are idempotent and
        order-independent. Only keys present in ``updates_df`` are ranked.
        """
        incoming_df = _get_latest_records(_to_storage_schema(updates_df))
        if not self.exists():
            self._table.replace(incoming_df)
            return
        incoming_df = materialize_lookup(incoming_df)
        existing_df = self._table.read()
        # Any line with arrival metadata supersedes a bulk-loaded row, so those rows need not be looked up.
        has_arrival = col("received_at").isNotNull() | col("line_id").isNotNull()
        candidates_df = (
            existing_df.filter(has_arrival)
            if incoming_df.filter(~has_arrival).isEmpty()
            else existing_df
        )
        matched_df = _join_affected_months(candidates_df, incoming_df, "left_semi")
        combined_df = matched_df.withColumn("new", lit(False)).unionByName(
            incoming_df.withColumn("new", lit(True))
        )
        changes_df = materialize_lookup(
            _get_latest_records(combined_df, "new").filter("new").drop("new")
        )
        if not changes_df.isEmpty():
            unchanged_df = _join_affected_months(existing_df, changes_df, "left_anti")
            self._table.replace_partitions(
                changes_df.hint("rebalance", "month").unionByName(unchanged_df),
                rebalance=False,
            )

    def read(
        self, period: Period | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the sales, deriving ``date`` from ``day_index``. ``period`` and ``folders`` limit the files scanned."""
        df = self._table.read(folders)
        if period is not None:
            start_date = lit(period.first)
            end_date = lit(period.last)
            df = df.filter(col("month").between(month_start(start_date), end_date))
            df = df.filter(
                col("day_index").between(day_index(start_date), day_index(end_date))
            )
        return df.withColumn("date", date_of_index("day_index")).select(
            *SALES_COLUMNS, "day_index", *_ARRIVAL
        )


def _repartition_by_month_slice(sales_df: DataFrame) -> DataFrame:
    """Hash-partition each month into slices, so that one shuffle both co-locates duplicates and balances file sizes."""
    spark = sales_df.sparkSession
    month = month_start("date")
    rows_by_month = dict(sales_df.groupBy(month).count().collect())
    rows_per_slice = rows_per_task(spark, sum(rows_by_month.values()))
    slice_counts = [
        math.ceil(row_count / rows_per_slice) for row_count in rows_by_month.values()
    ]
    months_df = create_literal_table(
        spark,
        zip(rows_by_month, accumulate(slice_counts, initial=0), slice_counts),
        "month date, start int, slices int",
    )
    slice_id = (col("start") + pmod(F.hash(*PAIR_KEY), "slices")).alias("slice")
    sliced_df = sales_df.join(
        broadcast(months_df), month.eqNullSafe(col("month"))
    ).select(*sales_df.columns, slice_id)
    return sliced_df.repartitionById(max(sum(slice_counts), 1), "slice")


def _join_affected_months(
    existing_df: DataFrame, updates_df: DataFrame, how: str
) -> DataFrame:
    """Join on the cell key within the months in ``updates_df``. Only months beyond the broadcast limit are shuffled."""
    rows_by_month = dict(
        sorted(
            updates_df.groupBy("month").count().collect(), key=lambda row: row["count"]
        )
    )
    broadcast_months = [
        month
        for month, running_total in zip(
            rows_by_month, accumulate(rows_by_month.values())
        )
        if running_total <= MAX_BROADCAST_ROWS
    ]
    months_by_strategy = {"broadcast": broadcast_months} | (
        {"merge": list(rows_by_month)[len(broadcast_months) :]}
        if len(broadcast_months) < len(rows_by_month)
        else {}
    )

    def join_with_strategy(strategy: str) -> DataFrame:
        month_filter = col("month").isin(months_by_strategy[strategy])
        return existing_df.filter(month_filter).join(
            updates_df.filter(month_filter).hint(strategy), _STORED_CELL, how
        )

    return reduce(DataFrame.unionByName, map(join_with_strategy, months_by_strategy))


def _get_latest_records(rows: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the latest record per cell key by arrival, resolving ties by ``tiebreakers`` in ascending order."""
    window = Window.partitionBy(_STORED_CELL).orderBy(
        *map(desc_nulls_last, _ARRIVAL), *tiebreakers
    )
    return (
        rows.withColumn("age", row_number().over(window))
        .filter(col("age") == 1)
        .drop("age")
    )


def _to_storage_schema(sales_df: DataFrame) -> DataFrame:
    return sales_df.fillna({"onpromotion": False}).select(
        "id",
        day_index("date").alias("day_index"),
        *PAIR_KEY,
        "unit_sales",
        "onpromotion",
        *_ARRIVAL,
        month_start("date").alias("month"),
    )
