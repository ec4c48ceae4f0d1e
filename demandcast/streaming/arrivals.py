"""Read an input table as a stream that ingests each part exactly once across restarts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from demandcast.sources.schemas import TABLE_SCHEMAS
from demandcast.sources.tables import TableCatalog
from demandcast.sources.versions import VersionedFolder
from demandcast.streaming.runner import StreamWorkspace, read_parquet_stream

_TARGET_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000
_MAX_ROWS_PER_FILE = 20_000_000


def read_table_stream(
    tables: TableCatalog, name: str, workspace: StreamWorkspace
) -> DataFrame:
    """Stream all rows of a table, unchanged, in several micro-batches.

    A folder of Parquet files is read in place. A stream cannot split a single file into batches or track
    a versioned table's commits, so new data from those sources is first staged in the stream's workspace.
    """
    path = tables.parquet_folder(name) or _stage_new_parts(
        tables, name, VersionedFolder(workspace.spark, workspace.locate("landing"))
    )
    n_files = len(
        workspace.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    )
    return read_parquet_stream(
        workspace.spark,
        path,
        TABLE_SCHEMAS[name],
        min(math.ceil(n_files / _TARGET_BATCHES), _MAX_FILES_PER_BATCH),
    )


def _stage_new_parts(tables: TableCatalog, name: str, staging: VersionedFolder) -> str:
    """Copy the table parts that are not yet staged, and return a glob pattern matching all staged data.

    The copy and its source parts are recorded in one commit, so an incomplete copy is never read.
    """
    previous = staging.current()
    parts = tables.parts(name)
    new_parts = sorted(set(parts) - set(previous.notes.get("parts", [])))
    if new_parts or not previous.number:
        new_df = tables.read(name, new_parts)
        target_folder = previous.next_folder()
        rows_per_file = min(
            math.ceil(new_df.count() / _TARGET_BATCHES), _MAX_ROWS_PER_FILE
        )
        new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging.locate(target_folder)
        )
        staging.commit(previous, [*previous.folders, target_folder], {"parts": parts})
    return staging.locate("{" + ",".join(staging.current().folders) + "}")
