"""Per-source document queues in seeded random order, sharded so that no task holds an entire source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from demandcast.llm.documents import DOC_KEY
from demandcast.llm.staging import staged

SHARD = ["queue", "shard"]
SHARD_ROWS = 2_000
MAX_SHARDS = 1 << 16
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float]


def count_sources(df: DataFrame) -> dict[str | None, int]:
    """Return the row count per ``source``, sorted by code point with null last.

    Raises ``ValueError`` above ``MAX_SOURCES`` sources, since a mixture needs a weight for each one.
    """
    counts = dict(
        df.groupBy(col("source").cast("string"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"a mixture has at most {MAX_SOURCES} sources; group them first"
        )
    return {
        source: counts[source]
        for source in sorted(counts, key=lambda source: (source is None, source))
    }


@dataclass(frozen=True)
class SourceQueues:
    """One sharded queue per source. Queue ``i`` holds the rows of ``sources[i]``, whose sizes sum to ``totals[i]``.

    ``shards`` holds the ``shard_size`` per ``SHARD`` key. ``rows`` holds each row with its ``SHARD`` key and its
    ``offset`` within that shard.
    """

    sources: list[str | None]
    totals: list[int]
    shards: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, seed: int, rows_per_shard: int = SHARD_ROWS
    ) -> SourceQueues:
        """Build the queues from ``df``, which must have the ``DOC_KEY``, ``source`` and ``size`` columns."""
        counts = count_sources(df)
        source_lookup = {
            "name": pa.array(list(counts), pa.string()),
            "queue": pa.array(range(len(counts)), pa.int64()),
            "n_shards": pa.array(
                [
                    min(-(-count // rows_per_shard), MAX_SHARDS)
                    for count in counts.values()
                ],
                pa.int64(),
            ),
        }
        source_lookup = broadcast(
            df.sparkSession.createDataFrame(pa.table(source_lookup))
        )
        seeded_hash = xxhash64(lit(seed), *DOC_KEY)
        sharded = df.join(
            source_lookup, col("source").cast("string").eqNullSafe(col("name"))
        )
        sharded = sharded.withColumn("shard", pmod(seeded_hash, "n_shards")).drop(
            "name", "n_shards"
        )

        shards = staged(
            sharded.groupBy(SHARD).agg(F.sum("size").alias("shard_size")), "shards"
        )
        totals = dict(shards.groupBy("queue").sum("shard_size").collect())
        running_window = (
            Window.partitionBy(SHARD)
            .orderBy(seeded_hash, *DOC_KEY)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = sharded.withColumn(
            "offset", F.sum("size").over(running_window) - col("size")
        )
        return cls(
            list(counts),
            [totals[queue] for queue in range(len(counts))],
            shards,
            with_offsets,
        )

    def weigh(self, weights: Weights) -> list[float]:
        """Return the weight of each queue, raising ``ValueError`` if any is missing or negative."""
        if invalid_sources := [
            source for source in self.sources if not weights.get(source, -1) >= 0
        ]:
            raise ValueError(
                f"these sources need a weight of 0 or more: {invalid_sources[:10]}"
            )
        return [weights[source] for source in self.sources]

    def end_to_end(self) -> DataFrame:
        """Return the rows with ``offset`` relative to the whole queue, concatenating its shards in order."""
        shard_offset = F.sum("shard_size").over(
            Window.partitionBy("queue").orderBy("shard")
        ) - col("shard_size")
        joined = self.rows.join(
            self.shards.select(*SHARD, shard_offset.alias("ahead")), SHARD
        )
        return joined.withColumn("offset", col("offset") + col("ahead")).drop("ahead")
