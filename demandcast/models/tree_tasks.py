"""Executor-side boosting operations on blocks of binned rows.

Sums are stored as complex numbers, with the weight in the real part and the weighted residual in the imaginary part,
so both are aggregated in a single pass.
"""

from __future__ import annotations

import gc
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, batched
from operator import iand, or_

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each node, parents first, to its split feature and either the last bin that goes left or a mask of left bins.
# The root is node 1, and node n has children 2n and 2n + 1.
Splits = dict[int, tuple[int, int | np.ndarray]]
# The splits, and the value each node contributes to a prediction if it is a leaf.
Tree = tuple[Splits, np.ndarray]
# Maps feature index to bin count. A group's bins are combined into one mixed-radix index (the joint bin),
# so its features are aggregated in a single pass as a joint histogram.
FeatureGroup = dict[int, int]
# A batch of rows: (joint bins per group, residuals, indices into the distinct weights, distinct weights).
Block = tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]
# Computes one value per row from the joint bins.
RowwiseFn = Callable[[Sequence[np.ndarray]], np.ndarray]

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_BITS = 64
# Sized so that a batch's bins stay in the CPU cache while all trees are evaluated.
_PREDICTION_BATCH_ROWS = 8_000
_MAX_TRACKED_OBJECTS = 30_000


def batch_by_row_count(
    chunks: Iterable, min_rows: int, count_rows: Callable = len
) -> Iterator[list]:
    """Group consecutive ``chunks`` into batches, yielding each once it reaches ``min_rows``, then any remainder."""
    batch, n_rows = [], 0
    for chunk in chunks:
        batch.append(chunk)
        n_rows += count_rows(chunk)
        if n_rows >= min_rows:
            yield batch
            batch, n_rows = [], 0
    if n_rows:
        yield batch


def merge_duplicate_rows(
    codes: Sequence[np.ndarray], stats: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Merge duplicate rows that are adjacent after a hash-based sort, returning their bins and summed ``stats``.

    The last feature leads the sort key: mean encodings come last and drive most splits, so nearby rows follow
    similar paths through a tree.
    """
    hashes = np.zeros(len(codes[0]), np.uint64)
    for code in codes:
        hashes += code
        hashes *= _HASH_MULTIPLIER
    order = np.argsort(codes[-1].astype(np.uint64) << 48 | hashes >> 16)
    codes = [code.take(order) for code in codes]
    run_starts = np.flatnonzero(
        np.append(True, reduce(or_, (code[1:] != code[:-1] for code in codes)))
    )
    return [code.take(run_starts) for code in codes], [
        np.add.reduceat(stat.take(order), run_starts) for stat in stats
    ]


def count_joint_bins(bin_counts: Iterable[int]) -> int:
    """Return the number of joint bins for features with the given ``bin_counts``."""
    return math.prod(bin_counts)


def build_block(
    codes: Sequence[bytes],
    weights: bytes,
    labels: bytes,
    groups: Sequence[FeatureGroup],
) -> Block:
    """Build a block from serialized bin codes, weights and labels."""
    joint_bins = []
    for group in groups:
        bins = [
            np.frombuffer(codes[feature], np.min_scalar_type(n_bins - 1))
            for feature, n_bins in group.items()
        ]
        joint_bins.append(_downcast(np.ravel_multi_index(bins, list(group.values()))))
    distinct_weights, weight_indices = np.unique(
        np.frombuffer(weights), return_inverse=True
    )
    return (
        joint_bins,
        np.frombuffer(labels),
        _downcast(weight_indices),
        distinct_weights,
    )


def predicted(codes: Sequence[np.ndarray], trees: Iterable[Tree]) -> np.ndarray:
    """Return the ensemble prediction for each row, given one array of bin codes per feature."""
    predict = _build_predictor(
        trees,
        [{feature: int(code.max(initial=0)) + 1} for feature, code in enumerate(codes)],
    )
    batches = zip(
        *(
            np.array_split(code, len(code) // _PREDICTION_BATCH_ROWS + 1)
            for code in codes
        )
    )
    return np.concatenate([predict(_indices(batch)) for batch in batches])


def update_residuals(
    blocks: Iterable[Block], trees: Sequence[Tree], groups: Sequence[FeatureGroup]
) -> Iterator[Block]:
    """Yield each block with the predictions of ``trees`` subtracted from its residuals."""
    predict = _build_predictor(trees, groups)
    for joint_bins, residuals, weight_indices, distinct_weights in blocks:
        yield joint_bins, residuals - predict(
            _indices(joint_bins)
        ), weight_indices, distinct_weights


def squared_errors(
    blocks: Iterable[Block], trees: Sequence[Tree], groups: Sequence[FeatureGroup]
) -> np.ndarray:
    """Return the weighted sum of squared residuals after applying each of ``trees`` in turn."""
    sums = np.zeros(len(trees))
    predictors = [_build_predictor([tree], groups) for tree in trees]
    for joint_bins, residuals, weight_indices, distinct_weights in blocks:
        bin_indices = _indices(joint_bins)
        weights = _take(distinct_weights, weight_indices)
        for tree_idx, predict in enumerate(predictors):
            residuals = residuals - predict(bin_indices)
            sums[tree_idx] += (weights * residuals * residuals).sum()
    return sums


def histograms(
    blocks: Iterable[Block],
    trees: Sequence[Tree],
    splits: Splits,
    nodes: list[int],
    groups: Sequence[FeatureGroup],
) -> np.ndarray:
    """Build weight and residual histograms after applying ``trees``: one row per node, one column per feature bin."""
    # A reused Python worker runs garbage collection after each task, which takes as long as this task itself
    # unless the objects created by imports are frozen.
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
    *group_offsets, total_bins = accumulate(
        (count_joint_bins(group.values()) for group in groups), initial=0
    )
    histogram = np.zeros(len(nodes) * total_bins, complex)
    predict = _build_predictor(trees, groups)
    routers = [
        _build_leaf_router(splits, node_batch, groups)
        for node_batch in batched(nodes, _WORD_BITS)
    ]
    for joint_bins, residuals, weight_indices, distinct_weights in blocks:
        for router_idx, route in enumerate(routers):
            columns, node_offsets = [residuals, weight_indices, *joint_bins], None
            if splits:
                leaf_masks = route(joint_bins)
                row_indices = np.flatnonzero(leaf_masks != 0)
                columns = [_take(column, row_indices) for column in columns]
                node_offsets = (
                    _set_bit_positions(_take(leaf_masks, row_indices))
                    + router_idx * _WORD_BITS
                ) * total_bins
            bin_indices = _indices(columns[2:])
            weights = _take(distinct_weights, columns[1])
            sums = np.empty(len(weights), complex)
            sums.real = weights
            np.multiply(
                weights,
                columns[0] - predict(bin_indices) if trees else columns[0],
                out=sums.imag,
            )
            for offset, group_bins in zip(group_offsets, bin_indices):
                np.add.at(
                    histogram[offset:],
                    group_bins if node_offsets is None else group_bins + node_offsets,
                    sums,
                )
    return _marginalize_histograms(
        np.hsplit(histogram.reshape(len(nodes), total_bins), group_offsets[1:]), groups
    )


def _marginalize_histograms(
    joint_histograms: Sequence[np.ndarray], groups: Sequence[FeatureGroup]
) -> np.ndarray:
    """Reduce each group's joint histogram to per-feature histograms, keeping one row per node."""
    marginals = {}
    for histogram, group in zip(joint_histograms, groups):
        for feature, n_bins in group.items():
            histogram = histogram.reshape(len(histogram), n_bins, -1)
            marginals[feature], histogram = histogram.sum(axis=2), histogram.sum(axis=1)
    return np.hstack([marginals[feature] for feature in sorted(marginals)])


def _build_leaf_router(
    splits: Splits, leaves: Sequence[int], groups: Sequence[FeatureGroup]
) -> RowwiseFn:
    """Build a function that maps each row to a one-hot bitmask of its leaf, or 0 if that leaf is not in ``leaves``.

    Each feature bin masks out the leaves under the branches it does not take. The masks are precomputed per
    joint bin, so routing a row costs one lookup per group regardless of the number of splits.
    """
    subtree_masks = Counter()
    for bit_position, node in enumerate(leaves):
        while node:
            subtree_masks[node] |= 1 << bit_position
            node //= 2
    mask_type = np.min_scalar_type(subtree_masks[1]).type
    bin_counts = {
        feature: n_bins for group in groups for feature, n_bins in group.items()
    }
    reachable_masks = {
        feature: np.full(n_bins, subtree_masks[1], mask_type)
        for feature, n_bins in bin_counts.items()
    }
    split_features = set()
    for node in splits.keys() & subtree_masks.keys():
        feature, left = splits[node]
        goes_left = (
            np.arange(bin_counts[feature]) <= left
            if isinstance(left, int)
            else left[: bin_counts[feature]]
        )
        reachable_masks[feature] &= np.where(
            goes_left,
            ~mask_type(subtree_masks[2 * node + 1]),
            ~mask_type(subtree_masks[2 * node]),
        )
        split_features.add(feature)
    lookup_tables = {
        group_idx: reduce(
            lambda acc, masks: (masks[:, None] & acc).ravel(),
            map(reachable_masks.get, reversed(group)),
        )
        for group_idx, group in enumerate(groups)
        if not split_features.isdisjoint(group)
    }

    def route(joint_bins: Sequence[np.ndarray]) -> np.ndarray:
        if not lookup_tables:
            return np.ones(len(joint_bins[0]), mask_type)
        return reduce(
            iand,
            (
                _take(table, joint_bins[group_idx])
                for group_idx, table in lookup_tables.items()
            ),
        )

    return route


def _build_predictor(
    trees: Iterable[Tree], groups: Sequence[FeatureGroup]
) -> RowwiseFn:
    """Build a function that sums each row's leaf values across ``trees``."""
    leaf_lookups = []
    for splits, values in trees:
        leaves = sorted(
            {1, *(2 * node + side for node in splits for side in (0, 1))}
            - splits.keys()
        )
        for leaf_batch in batched(leaves, _WORD_BITS):
            leaf_values = np.zeros(_WORD_BITS + 1)
            leaf_values[: len(leaf_batch)] = values.take(leaf_batch)
            leaf_lookups.append(
                (_build_leaf_router(splits, leaf_batch, groups), leaf_values)
            )

    def predict(joint_bins: Sequence[np.ndarray]) -> np.ndarray:
        predictions = np.zeros(len(joint_bins[0]))
        for route, leaf_values in leaf_lookups:
            predictions += _take(leaf_values, _set_bit_positions(route(joint_bins)))
        return predictions

    return predict


def _set_bit_positions(masks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit in each one-hot mask, or the dtype's bit width if the mask is 0."""
    return np.bitwise_count(masks - 1).astype(np.intp)


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in bounds, and "wrap" is the fastest mode.
    return values.take(indices, mode="wrap")


def _indices(columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Cast the columns to ``np.intp`` once to avoid an implicit conversion on every lookup."""
    return [column.astype(np.intp) for column in columns]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
