"""Helpers for streaming from a landing folder and running checkpointed, resumable queries."""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandcast.workspace import is_local

_STATE_STORE = "spark.sql.streaming.stateStore"
# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of the
# heap, and changelog checkpointing writes only the changes made by each batch.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# Starting a stream temporarily changes the session config, so streams start one at a time.
_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream with an explicit schema."""
    # By default Spark skips files more than a week older than the newest one it has read.
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. Write the result in update mode.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an aggregation
    combines them before the shuffle. An updated key is new if all its rows have the same batch timestamp.
    """
    is_new_key = F.min("batch_time") == F.max("batch_time")
    keys_df = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*key_columns)
        .agg(is_new_key.alias("new"))
    )
    return keys_df.filter("new").select(*key_columns)


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[int]:
    """Fully materialize a batch, cache it for the duration of the block, and yield its row count.

    A partition's state is committed only when it is computed, and the block may not read every partition.
    """
    try:
        yield batch.persist().count()
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class StreamWorkspace:
    """The folder holding a stream's tables and checkpoint. Restarting in the same folder resumes the stream.

    With a trigger ``interval`` such as ``"5 minutes"`` the stream keeps running. Without one it
    processes all available files and stops.
    """

    spark: SparkSession
    path: str
    interval: str | None = None

    def locate(self, name: str) -> str:
        """Return the path of one of the stream's tables."""
        return posixpath.join(self.path, name)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the stream. State store settings already set on the session take precedence."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # Spark never coalesces state partitions, and its default of 200 is meant for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _START_LOCK, _default_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", self.locate("progress"))
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a stream copies the config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
