"""Persisted sales aggregates that are updated incrementally and count each cell exactly once."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, expr, lit

from demandcast.functions.dates import month_start
from demandcast.sources.schemas import CELL_KEY, PAIR_KEY
from demandcast.sources.stored_table import VersionedTable
from demandcast.workspace import checkpoint

_PAIR_MONTH = ["month", *PAIR_KEY]


class RunningAggregate(ABC):
    """An incremental aggregate stored as table ``name`` under ``path``. The result is independent of batching.

    A companion ledger stores a bitmask of processed days per pair and month. Each batch reads only the
    partitions for its own months and adds only cells whose bit is unset. Duplicates are therefore ignored
    however late they arrive, and the cost of a batch does not grow with the length of the history.

    The table is committed last, with the matching ledger version in its metadata. If the job fails between
    the two writes, the next merge rolls the ledger back to that version, so nothing is lost or double-counted.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self._ledger = VersionedTable(
            spark, posixpath.join(path, "counted_cells"), partition_by="month"
        )
        self._table = VersionedTable(spark, posixpath.join(path, name))

    @abstractmethod
    def summarise(self, cells: DataFrame) -> DataFrame:
        """Compute a partial aggregate from deduplicated cells."""

    @abstractmethod
    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge a union of partial aggregates computed over disjoint sets of cells."""

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of sales into the aggregate. Skip the writes if it adds nothing to an existing table."""
        self._ledger.roll_back(self._table.version().notes.get("ledger", []))

        batch = batch.withColumn("month", month_start("date"))
        cells = batch.dropDuplicates(["month", *CELL_KEY])
        masks = batch.select(*_PAIR_MONTH, _day_bit().alias("days"))
        if (processed := self._counted_in_months_of(batch)) is not None:
            is_new = coalesce("days", lit(0)).bitwiseAND(_day_bit()) == 0
            cells = cells.join(processed, _PAIR_MONTH, "left").filter(is_new)
            masks = masks.unionByName(processed)

        increment = checkpoint(self.summarise(cells))
        if self._table.exists() and increment.isEmpty():
            return
        self._ledger.replace_partitions(
            masks.groupBy(_PAIR_MONTH).agg(bit_or("days").alias("days"))
        )
        self._table.replace(
            self.combine(self._table.including(increment)),
            ledger=self._ledger.version().folders,
        )

    def read(self) -> DataFrame:
        """Return the aggregate of all merged batches."""
        return self._table.read()

    def _counted_in_months_of(self, batch: DataFrame) -> DataFrame | None:
        partitions = self._ledger.partitions()
        if not partitions:
            return None
        months = (str(row.month) for row in batch.select("month").distinct().collect())
        folders = [folder for month in months for folder in partitions.get(month, [])]
        return self._ledger.read(folders) if folders else None


def _day_bit() -> Column:
    return expr("shiftleft(1, dayofmonth(date) - 1)")
