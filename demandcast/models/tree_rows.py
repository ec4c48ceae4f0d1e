"""Rows reused across boosting rounds: binned, merged and cached on the executors at about one byte per feature."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, spark_partition_id

from demandcast.functions.arrays import array_literal
from demandcast.models.tree_inputs import Bins, FeatureColumns
from demandcast.models.tree_tasks import (
    FeatureGroup,
    Splits,
    Tree,
    update_residuals,
    build_block,
    histograms,
    count_joint_bins,
    merge_duplicate_rows,
    batch_by_row_count,
    squared_errors,
)
from demandcast.workspace import checkpoint, materialize_lookup, narrow_batches

LABEL = "log_sales"
_SUMS = ("_rows", "_weight", "_total", "_squares")
# Each tree level is one short job, so partitions must be large enough to amortize task startup but fit in the cache.
_MIN_ROWS_PER_TASK = 400_000
_MAX_ROWS_PER_TASK = 4_000_000
# Sized so that a block's columns fit in the CPU cache.
BLOCK_ROWS = 60_000
# Number of binned rows a task buffers at a time to merge duplicates.
_MERGED_ROWS = 1_000_000
_PACKED = (
    "codes array<binary>, weights binary, labels binary, "
    "start bigint, size bigint, n_rows bigint, weight double, within double"
)
_MAX_JOINT_BINS = 2**14
_ROWS_PER_JOINT_BIN = 16
# Blocks are already bytes in the JVM. Serialized caching would decompress and copy them for every tree level.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# Each pass reapplies the trees added since residuals were last cached, so this interval bounds the cost of a round.
_CACHE_ROUNDS = 3
# Bounds the cached RDD's lineage, and therefore the recomputation needed after losing an executor.
_CACHES_PER_CHECKPOINT = 18
_MAX_COLLECTED_TASKS = 128


def add_sufficient_statistics(rows: DataFrame, inputs: FeatureColumns) -> DataFrame:
    """Add the sufficient statistics for squared loss, which can be summed over rows with identical features.

    Without numeric features, such rows are aggregated immediately, because the number of feature combinations
    does not grow with the sales data.
    """
    weight = col("weight").cast("double")
    label = col(LABEL)
    stats_df = rows.withColumns(
        dict(zip(_SUMS, (lit(1), weight, weight * label, weight * label * label)))
    )
    if inputs.numbers:
        return stats_df
    return materialize_lookup(
        stats_df.groupBy(*inputs.names).agg(
            *(F.sum(name).alias(name) for name in _SUMS)
        )
    )


class Residuals:
    """Cached boosting residuals for the output of ``add_sufficient_statistics``. Call ``close`` to unpersist them.

    Each task merges rows with identical bins. Under squared loss this does not affect split gains or leaf values.
    """

    def __init__(self, rows: DataFrame, inputs: FeatureColumns, bins: Bins):
        with narrow_batches(rows.sparkSession):
            packed_df = checkpoint(_pack_blocks(rows, inputs, bins))
        agg_exprs = [count("*"), *map(F.sum, ("size", "n_rows", "weight", "within"))]
        partition_stats = sorted(packed_df.groupBy("part").agg(*agg_exprs).collect())
        totals = (
            sum(row[i + 1] for row in partition_stats) for i in range(len(agg_exprs))
        )
        n_blocks, n_merged, self.n_rows, self.weight, self._error_within = totals
        # Cap tasks at the block count, since empty tasks would only add latency to every tree level.
        self.n_tasks = min(
            _task_count(n_merged, rows.sparkSession.sparkContext.defaultParallelism),
            max(n_blocks, 1),
        )
        self._groups = _group_features(
            bins.sizes,
            min(n_merged / self.n_tasks / _ROWS_PER_JOINT_BIN, _MAX_JOINT_BINS),
        )
        partition_sizes = {
            partition_id: size for partition_id, _, size, *_ in partition_stats
        }
        self._blocks = _blocks(
            packed_df, partition_sizes, self._groups, self.n_tasks
        ).persist(_STORAGE)
        self._pending = []
        self._outdated = []
        self._n_caches = 0

    def histograms(self, splits: Splits, nodes: list[int]) -> np.ndarray:
        """Compute the per-feature histograms for the given ``nodes`` of a partially built tree."""
        pending_trees = self._pending
        groups = self._groups
        return self._add_up(
            lambda blocks: histograms(blocks, pending_trees, splits, nodes, groups)
        )

    def errors(self, trees: Sequence[Tree]) -> list[float]:
        """Return the weighted RMSE after applying each of the additional ``trees`` in turn."""
        pending_trees = [*self._pending, *trees]
        groups = self._groups
        between_group_sse = self._add_up(
            lambda blocks: squared_errors(blocks, pending_trees, groups)
        )[len(self._pending) :]
        return np.sqrt((between_group_sse + self._error_within) / self.weight).tolist()

    def subtract(self, trees: Sequence[Tree]) -> None:
        """Subtract the predictions of ``trees`` from the residuals."""
        self._pending = pending_trees = [*self._pending, *trees]
        if len(pending_trees) >= _CACHE_ROUNDS:
            groups = self._groups
            self._outdated.append(self._blocks)
            self._blocks = self._blocks.mapPartitions(
                lambda blocks: update_residuals(blocks, pending_trees, groups)
            ).persist(_STORAGE)
            self._pending, self._n_caches = [], self._n_caches + 1
            if self._n_caches % _CACHES_PER_CHECKPOINT == 0:
                self._blocks.checkpoint()

    def close(self) -> None:
        """Unpersist all cached blocks."""
        self._free_outdated()
        self._blocks.unpersist()

    def _add_up(self, aggregate_partition: Callable) -> np.ndarray:
        partial_sums = self._blocks.mapPartitions(
            lambda blocks: [aggregate_partition(blocks)]
        )
        total = (
            sum(partial_sums.collect())
            if self.n_tasks <= _MAX_COLLECTED_TASKS
            else partial_sums.treeReduce(np.add)
        )
        self._free_outdated()
        return total

    def _free_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()


def _task_count(n_rows: int, n_cores: int) -> int:
    full_wave_tasks = n_cores * math.ceil(n_rows / _MAX_ROWS_PER_TASK / n_cores)
    return max(min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), full_wave_tasks), 2)


def _group_features(bin_counts: Sequence[int], max_bins: float) -> list[FeatureGroup]:
    """Assign each feature to the first group that would stay within ``max_bins`` joint bins, or to a new group."""
    groups = []
    for feature, n_bins in enumerate(bin_counts):
        group = next(
            (
                group
                for group in groups
                if count_joint_bins([*group.values(), n_bins]) <= max_bins
            ),
            {},
        )
        if not group:
            groups.append(group)
        group[feature] = n_bins
    return groups


def _pack_blocks(rows: DataFrame, inputs: FeatureColumns, bins: Bins) -> DataFrame:
    """Bin, merge and pack ``rows`` into a DataFrame with one row per block.

    Packing runs in the task that computes the features, which avoids shuffling individual rows. Each block holds
    ``size`` merged rows from offset ``start`` of partition ``part``. ``within`` is the within-group squared error
    lost by merging.
    """

    def bin_batches(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
        *unordered, doubles = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        numeric, stats = np.split(
            doubles.flatten().fill_null(0).to_numpy().reshape(len(doubles), -1).T,
            [-len(_SUMS)],
        )
        return [*bins.encode([*unordered, *numeric]), *stats.copy()]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for binned_batches in batch_by_row_count(
            map(bin_batches, batch_by_row_count(batches, BLOCK_ROWS)),
            _MERGED_ROWS,
            lambda columns: len(columns[0]),
        ):
            columns = [np.concatenate(chunks) for chunks in zip(*binned_batches)]
            codes, sums = merge_duplicate_rows(
                columns[: -len(_SUMS)], columns[-len(_SUMS) :]
            )
            positive_weight_indices = np.flatnonzero(sums[_SUMS.index("_weight")] > 0)
            for block_start in range(0, len(positive_weight_indices), BLOCK_ROWS):
                row_indices = positive_weight_indices[
                    block_start : block_start + BLOCK_ROWS
                ]
                n_rows, weight, label_sum, sum_of_squares = (
                    column.take(row_indices) for column in sums
                )
                fields = {
                    "codes": [code.take(row_indices).tobytes() for code in codes],
                    "weights": weight.tobytes(),
                    "labels": (label_sum / weight).tobytes(),
                    "start": row_offset,
                    "size": len(row_indices),
                    "n_rows": int(n_rows.sum()),
                    "weight": weight.sum(),
                    "within": np.maximum(
                        sum_of_squares - label_sum * label_sum / weight, 0
                    ).sum(),
                }
                yield pa.RecordBatch.from_pylist([fields])
                row_offset += len(row_indices)

    # A single array column transfers to Python faster than separate scalar columns.
    doubles = array(*inputs.prepared()[len(inputs.unordered) :], *_SUMS).alias(
        "_doubles"
    )
    blocks_df = rows.select(*inputs.unordered, doubles).mapInArrow(
        pack_partition, _PACKED
    )
    return blocks_df.withColumn("part", spark_partition_id())


def _blocks(
    packed_df: DataFrame,
    partition_sizes: dict[int, int],
    groups: Sequence[FeatureGroup],
    n_tasks: int,
) -> RDD:
    """Repartition the blocks into an evenly balanced RDD, using the row counts of their source partitions."""
    *offsets, n_rows = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)),
        initial=0,
    )
    block_midpoint = (
        get(array_literal(offsets, "bigint"), "part") + col("start") + col("size") / 2
    )
    balanced_df = packed_df.repartitionById(
        n_tasks, (block_midpoint * n_tasks / max(n_rows, 1)).cast("int")
    )
    return balanced_df.select("codes", "weights", "labels").rdd.map(
        lambda fields: build_block(*fields, groups)
    )
