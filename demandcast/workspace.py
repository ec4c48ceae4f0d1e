"""Cluster utilities: shared storage, checkpoints, size-checked broadcasts and concurrent job submission."""

from __future__ import annotations

import math
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from operator import call
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000
MAX_CONCURRENT_JOBS = 4
MAX_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 100_000
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_LIMIT = str(2**31 - 1)
# Per-session stack of limits saved by active ``narrow_batches`` contexts, restored LIFO regardless of exit order.
_batch_limits: dict[SparkSession, list[str]] = {}
_batch_limits_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="demandcast-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name``: under ``output_dir`` if given, otherwise a unique shared path."""
    if output_dir is not None:
        return posixpath.join(output_dir, name)
    return posixpath.join(
        get_shared_folder(spark), "demandcast", f"{name}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Write an aggregate to the shared folder and read it back, so that joins are planned on its actual size.

    In a direct join, its size is estimated from the partial aggregates of all tasks, and Spark cannot split
    skewed keys on the other side. As a table it is broadcast below the size threshold, with skew handling above it.
    """
    path = resolve_output_path(lookup_df.sparkSession, None, "lookup")
    lookup_df.write.parquet(path)
    return lookup_df.sparkSession.read.schema(lookup_df.schema).parquet(path)


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow lookup table, and add a broadcast hint only if it has at most ``max_rows`` rows."""
    lookup_df = checkpoint(lookup_df)
    return broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def rows_per_task(spark: SparkSession, n_rows: int) -> int:
    """Return a per-task row count for ``n_rows`` narrow rows that keeps all cores busy and fits in memory."""
    return min(
        max(
            math.ceil(n_rows / spark.sparkContext.defaultParallelism),
            _MIN_ROWS_PER_TASK,
        ),
        MAX_ROWS_PER_TASK,
    )


def repartition_by_keys(rows: DataFrame, keys: Iterable[str], n_rows: int) -> DataFrame:
    """Repartition ``rows`` by ``keys``, sizing the partition count for ``n_rows``, before a high-cardinality group-by.

    Otherwise, each task's partial aggregation would hold all keys of its input split, which can be tens of millions.
    """
    return rows.repartition(
        max(math.ceil(n_rows / rows_per_task(rows.sparkSession, n_rows)), 1), *keys
    )


@contextmanager
def narrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only. Suitable for rows of bounded width.

    With a byte limit, Spark measures the whole batch after each row, which takes longer than filling it.
    """
    with _batch_limits_lock:
        _batch_limits.setdefault(spark, []).append(spark.conf.get(_BATCH_BYTES))
        spark.conf.set(_BATCH_BYTES, _NO_LIMIT)
    try:
        yield
    finally:
        with _batch_limits_lock:
            spark.conf.set(_BATCH_BYTES, _batch_limits[spark].pop())
            if not _batch_limits[spark]:
                del _batch_limits[spark]


def map_concurrently(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """Call ``work`` on each item, submitting the Spark jobs concurrently, and return results in input order.

    Iterative model fits leave executors idle between short jobs; running independent fits together uses that time.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run the Spark jobs of independent ``steps`` concurrently and return their results."""
    return map_concurrently(spark, call, steps)
