"""Versioned tables maintained by streaming queries.

No query uses a watermark: late rows are always processed, and duplicates count once across batches.
Writes are atomic, and a batch with no changes, such as one replayed after a restart, writes nothing.
Spark's state store holds at most one row per item-store pair. Anything tracked per date, store and item
goes to a ledger table instead, so that state does not grow with the sales history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, inline, struct
from pyspark.sql.streaming import StreamingQuery

from demandcast.models.baselines import forecast_baseline, mean_log
from demandcast.operators.families import RunningTotals
from demandcast.operators.forecasts import RunningErrors, filter_to_forecast_id_range
from demandcast.operators.pairs import ITEM_AND_STORE
from demandcast.operators.running import RunningAggregate
from demandcast.periods import Period
from demandcast.sources.feed import merge_feed
from demandcast.sources.sales_table import SalesTable
from demandcast.sources.schemas import PAIR_KEY
from demandcast.sources.stored_table import VersionedTable
from demandcast.streaming.runner import (
    StreamWorkspace,
    computed_once,
    deduplicate_stream,
)


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming query and a function to ``read`` its table as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and read its table. Raise if a batch failed."""
        self.query.awaitTermination()
        return self.read()


def start_sales_upsert_stream(
    feed: DataFrame, valid_period: Period, workspace: StreamWorkspace
) -> StreamingTable:
    """Upsert each batch of feed lines into ``daily_sales``, and add rejected lines to ``quarantine``."""
    sales = SalesTable(workspace.spark, workspace.locate("daily_sales"))
    quarantine = VersionedTable(workspace.spark, workspace.locate("quarantine"))
    writer = feed.writeStream.foreachBatch(
        lambda batch_df, _: merge_feed(batch_df, valid_period, sales, quarantine)
    )
    return StreamingTable(workspace.start(writer), sales.read)


def start_distinct_pairs_stream(
    sales: DataFrame, workspace: StreamWorkspace
) -> StreamingTable:
    """Append each item-store pair to ``pairs`` when it is first seen."""
    table = VersionedTable(workspace.spark, workspace.locate("pairs"))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as n_pairs:
            # The commit records the batch ID, so a replayed batch is not appended twice.
            if (
                not table.exists()
                or n_pairs
                and batch_id > table.version().notes["batch"]
            ):
                table.append(batch_df, batch=batch_id)

    new_pairs = deduplicate_stream(sales, ITEM_AND_STORE)
    return StreamingTable(
        workspace.start(
            new_pairs.writeStream.outputMode("update").foreachBatch(append_batch)
        ),
        table.read,
    )


def start_family_totals_stream(
    sales: DataFrame, products: DataFrame, workspace: StreamWorkspace
) -> StreamingTable:
    """Add the units of each new sales record to ``totals``, grouped by date and family."""
    return _start_aggregate_stream(
        sales, RunningTotals(workspace.path, products), workspace
    )


def start_forecast_errors_stream(
    sales: DataFrame,
    forecasts: DataFrame,
    products: DataFrame,
    workspace: StreamWorkspace,
) -> StreamingTable:
    """Score all ``forecasts`` against each new sales record, and update ``errors`` by run and sales date."""
    return _start_aggregate_stream(
        filter_to_forecast_id_range(sales, forecasts),
        RunningErrors(workspace.path, forecasts, products),
        workspace,
    )


def start_mean_log_forecast_stream(
    sales: DataFrame, horizon: DataFrame, period: Period, workspace: StreamWorkspace
) -> StreamingTable:
    """Maintain the mean-log baseline in ``forecast``, fitted on the sales received so far for ``period``.

    The state holds each pair's distinct records, at most one per day of the period. A new trading
    day changes the mean of every pair, so each batch that adds a record refits all pairs from that state.
    """
    table = VersionedTable(workspace.spark, workspace.locate("forecast"))
    record = struct("date", "unit_sales", "onpromotion")
    records_by_pair = (
        sales.filter(period.contains())
        .groupBy(PAIR_KEY)
        .agg(collect_set(record).alias("records"))
    )

    def refit(state_df: DataFrame, _: int) -> None:
        with computed_once(state_df):
            records_df = state_df.select(*PAIR_KEY, inline("records"))
            if (n_records := records_df.count()) != table.version().notes.get(
                "n_cells"
            ):
                table.replace(
                    forecast_baseline(mean_log, records_df, horizon).select(
                        "id", "unit_sales"
                    ),
                    n_cells=n_records,
                )

    return StreamingTable(
        workspace.start(
            records_by_pair.writeStream.outputMode("complete").foreachBatch(refit)
        ),
        table.read,
    )


def _start_aggregate_stream(
    sales: DataFrame, aggregate: RunningAggregate, workspace: StreamWorkspace
) -> StreamingTable:
    writer = sales.writeStream.foreachBatch(
        lambda batch_df, _: aggregate.merge(batch_df)
    )
    return StreamingTable(workspace.start(writer), aggregate.read)
