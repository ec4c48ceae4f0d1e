"""Helpers for materializing intermediate tables in the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from demandcast.workspace import MAX_BROADCAST_ROWS, resolve_output_path

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` in shared storage, so they survive executor loss and joins get accurate size statistics."""
    return materialize_parquet(rows, resolve_output_path(rows.sparkSession, None, name))


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back.

    The upstream shuffle files are not needed after the write, so Spark is configured to delete them immediately
    instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def lookup(rows: DataFrame, name: str) -> DataFrame:
    """Stage a lookup table, adding a broadcast hint if its row count is small enough. Assumes bounded row width."""
    table = staged(rows, name)
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
