"""Catalog of the input tables in a data folder."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from demandcast.periods import Period
from demandcast.sources.sales_table import SalesTable
from demandcast.sources.schemas import SALES_COLUMNS, TABLE_SCHEMAS
from demandcast.sources.stored_table import VersionedTable
from demandcast.sources.versions import VersionedFolder


class TableCatalog:
    """Reads the tables in a folder with their declared schemas.

    A name resolves to the versioned table ``<name>`` written by the ingestion jobs, falling back to
    the Parquet file or folder ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        """Read all rows of a table, including duplicates."""
        return self.read(name)

    def parts(self, name: str) -> list[str]:
        """Return IDs for the parts of a single-file or versioned table. A modified part gets a new ID."""
        if path := self.parquet_path(name):
            return [f"{path}, {VersionedFolder(self._spark, path).file_stamp()}"]
        return (
            VersionedTable(self._spark, posixpath.join(self._folder, name))
            .version()
            .folders
        )

    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given ``parts`` of a versioned table."""
        if path := self.parquet_path(name):
            return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        table_class = SalesTable if name == "daily_sales" else VersionedTable
        df = table_class(self._spark, posixpath.join(self._folder, name)).read(
            folders=parts
        )
        return df.select(StructType.fromDDL(TABLE_SCHEMAS[name]).names)

    def sales(self, period: Period | None = None) -> DataFrame:
        """Read daily sales, including duplicates. The ``period`` filter is pushed down to the scan."""
        if period is None:
            return self["daily_sales"]
        if self.parquet_path("daily_sales"):
            return self["daily_sales"].filter(period.contains())
        return (
            SalesTable(self._spark, posixpath.join(self._folder, "daily_sales"))
            .read(period)
            .select(SALES_COLUMNS)
        )

    def forecasts(self) -> DataFrame:
        """Return the stored forecasts, deduplicated by run and id."""
        return self["stored_forecasts"].dropDuplicates(["run_name", "id"])

    def forecast(self, run_name: str) -> DataFrame:
        """Return ``id`` and ``unit_sales`` for one forecast run, deduplicated by id."""
        run_df = self["stored_forecasts"].filter(col("run_name") == run_name)
        return run_df.select("id", "unit_sales").dropDuplicates(["id"])

    def parquet_path(self, name: str) -> str | None:
        """Return the table's plain Parquet path, or ``None`` if a versioned table exists."""
        table_path = posixpath.join(self._folder, name)
        return (
            None
            if VersionedTable(self._spark, table_path).exists()
            else f"{table_path}.parquet"
        )

    def parquet_folder(self, name: str) -> str | None:
        """Return the table's path if it is a folder of plain Parquet files, otherwise ``None``."""
        path = self.parquet_path(name)
        return (
            path
            if path and not VersionedFolder(self._spark, path).file_stamp()
            else None
        )
