"""Versioned Parquet tables with atomic writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.sources.versions import Version, VersionedFolder

MAX_APPENDS = 100


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by one column.

    Extra keyword arguments to the write methods (``notes``) are stored as commit metadata,
    which lets a job commit its progress and its results atomically.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._output = VersionedFolder(spark, path)
        self._partition_by = partition_by

    def version(self) -> Version:
        """Return the current version."""
        return self._output.current()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def partitions(self) -> dict[str, list[str]]:
        """Return the current folders of a partitioned table, keyed by partition value as a string."""
        folders_by_partition = {}
        for folder in self.version().folders:
            folders_by_partition.setdefault(_parse_partition_value(folder), []).append(
                folder
            )
        return folders_by_partition

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to a subset of its folders."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self._output.path}")
        schema = StructType.fromJson(version.notes["schema"])
        paths = [
            self._output.locate(folder)
            for folder in (version.folders if folders is None else folders)
        ]
        reader = self._spark.read.schema(schema).option("basePath", self._output.path)
        return reader.parquet(*paths).select(*schema.names)

    def including(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the table's current rows, if the table exists."""
        return rows.unionByName(self.read()) if self.exists() else rows

    def replace(self, rows: DataFrame, *, rebalance: bool = True, **notes) -> None:
        """Overwrite the table with ``rows``. Skip ``rebalance`` if they are already distributed by partition."""
        previous = self.version()
        self._commit(previous, self._write(previous, rows, rebalance), rows, notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows``, compacting the table once it spans ``MAX_APPENDS`` writes to limit the file count."""
        previous = self.version()
        if (
            len({folder.partition("/")[0] for folder in previous.folders})
            >= MAX_APPENDS
        ):
            self.replace(self.including(rows), **notes)
        else:
            self._commit(
                previous, previous.folders + self._write(previous, rows), rows, notes
            )

    def replace_partitions(
        self, rows: DataFrame, *, rebalance: bool = True, **notes
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other partitions untouched.

        Rows read from the table's own files are already evenly distributed and need no ``rebalance``.
        """
        if self._partition_by is None:
            raise ValueError(f"{self._output.path} is not partitioned")
        previous = self.version()
        new_folders = self._write(previous, rows, rebalance)
        replaced_values = {_parse_partition_value(folder) for folder in new_folders}
        retained_folders = [
            folder
            for folder in previous.folders
            if _parse_partition_value(folder) not in replaced_values
        ]
        self._commit(previous, retained_folders + new_folders, rows, notes)

    def roll_back(self, folders: Sequence[str]) -> None:
        """Restore the table to the ``folders`` of an earlier version. No-op if they are already current."""
        previous = self.version()
        if previous.folders != list(folders):
            self._output.commit(previous, folders, previous.notes)

    def _write(
        self, previous: Version, rows: DataFrame, rebalance: bool = True
    ) -> list[str]:
        # Use a partition-style folder name so that one scan can read monthly partitions from several writes.
        folder = f"write={previous.next_folder()}"
        if self._partition_by is None:
            rows.write.parquet(self._output.locate(folder))
            return [folder]
        # Rebalancing evens out file sizes by coalescing small partitions and splitting large ones.
        balanced_df = rows.hint("rebalance", self._partition_by) if rebalance else rows
        balanced_df.write.partitionBy(self._partition_by).parquet(
            self._output.locate(folder)
        )
        names = self._output.children(folder)
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self._partition_by}=")
        ]

    def _commit(
        self, previous: Version, folders: list[str], rows: DataFrame, notes: dict
    ) -> None:
        self._output.commit(
            previous, folders, {**notes, "schema": rows.schema.jsonValue()}
        )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = VersionedTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
