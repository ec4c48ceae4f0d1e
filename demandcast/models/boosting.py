"""Gradient-boosted regression trees with sample weights and early stopping.

Each tree level takes one Spark aggregation over all rows, which builds histograms of weights and residuals by node,
feature and bin. Only the histograms are collected to the driver, which selects the splits. Rows are binned once and
reused across rounds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, lit, struct

from demandcast.models.tree_inputs import Bins, FeatureColumns, fit_bins
from demandcast.models.tree_rows import LABEL, Residuals, add_sufficient_statistics
from demandcast.models.tree_tasks import Splits, Tree, predicted, batch_by_row_count

# Floating-point tolerances: the first for comparing means or gains, the second for bin weights.
_EPSILON = 1e-9
_WEIGHT_EPSILON = 1e-11
# Scoring batch size, large enough to amortize converting the trees to lookup tables.
_SCORING_ROWS = 200_000


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters.

    A depth of 5 allows 32 leaves. ``patience`` is the number of rounds without validation improvement before stopping.
    """

    rounds: int
    depth: int = 5
    rate: float = 0.1
    patience: int = 10
    min_leaf_rows: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rounds, self.patience) < 1:
            raise ValueError("rounds and patience must be at least 1")

    def rounds_due(self, errors: Sequence[float]) -> int:
        """Return how many more rounds must run, given the validation errors so far. A tie is not an improvement."""
        return min(
            (best_round(errors) if errors else 1) + self.patience, self.rounds
        ) - len(errors)


@dataclass(frozen=True)
class FittedTrees:
    """A trained ensemble. ``errors`` holds the validation error after each round until training stopped."""

    inputs: FeatureColumns
    bins: Bins
    ensemble: Sequence[Tree]
    errors: tuple[float, ...] = ()

    @property
    def rounds(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.ensemble)

    @property
    def error(self) -> float | None:
        """The ensemble's validation error, or None if there was no validation data."""
        return min(self.errors, default=None)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the log-scale ``prediction`` column."""
        bins, ensemble = self.bins, self.ensemble

        def score_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            for binned_batches in batch_by_row_count(
                map(bins.encode, batches), _SCORING_ROWS, lambda codes: len(codes[0])
            ):
                yield pa.array(
                    predicted(
                        [np.concatenate(chunks) for chunks in zip(*binned_batches)],
                        ensemble,
                    )
                )

        # Emit the features from a generator (inline) so Spark evaluates them before the UDF. Otherwise each row would
        # be buffered during scoring with a copy of the whole series its features are looked up in.
        feature_cols = [f"_feature_{i}" for i in range(len(self.inputs.names))]
        features_df = df.select(
            "*", inline(array(struct(*self.inputs.prepared()))).alias(*feature_cols)
        )
        return features_df.withColumn(
            "prediction", arrow_udf(score_batches, "double")(*feature_cols)
        ).drop(*feature_cols)

    def split_counts(self) -> dict[str, int]:
        """Count the nodes that split on each feature."""
        counts = Counter(
            feature for splits, _ in self.ensemble for feature, _ in splits.values()
        )
        return {name: counts[feature] for feature, name in enumerate(self.inputs.names)}


def fit_trees(
    train_df: DataFrame,
    inputs: FeatureColumns,
    params: BoostingParams,
    validation: DataFrame | None = None,
) -> FittedTrees:
    """Fit boosted trees to ``log_sales`` on all rows of ``train_df``, using squared loss weighted by ``weight``.

    With ``validation`` data, training stops after ``patience`` rounds without improvement and the ensemble
    is truncated to the best round. An empty training set produces a model that predicts zero sales.
    """
    stats_df = add_sufficient_statistics(train_df, inputs)
    bins = fit_bins(stats_df, inputs, params.seed)
    with closing(Residuals(stats_df, inputs, bins)) as residuals:
        if not residuals.n_rows:
            placeholder_df = _zero_sales_placeholder(train_df.sparkSession, inputs)
            return fit_trees(
                placeholder_df, inputs, replace(params, rounds=1), validation
            )
        # A merged row represents many input rows, so express the minimum leaf size as a weight.
        min_leaf_weight = params.min_leaf_rows * residuals.weight / residuals.n_rows
        learner, trees, errors = (
            TreeLearner(inputs, bins.sizes, params.depth, min_leaf_weight),
            [],
            [],
        )

        def grow_trees(n_rounds: int) -> list[Tree]:
            for _ in range(n_rounds):
                trees.append(learner.fit(residuals, params.rate if trees else 1.0))
                residuals.subtract(trees[-1:])
            return trees[-n_rounds:]

        if validation is None:
            return FittedTrees(inputs, bins, grow_trees(params.rounds))
        with closing(
            Residuals(add_sufficient_statistics(validation, inputs), inputs, bins)
        ) as validation_residuals:
            if not validation_residuals.n_rows:
                return FittedTrees(inputs, bins, grow_trees(params.rounds))
            # Rounds that must run before early stopping can trigger are validated in a single pass.
            while remaining_rounds := params.rounds_due(errors):
                new_trees = grow_trees(remaining_rounds)
                errors += validation_residuals.errors(new_trees)
                validation_residuals.subtract(new_trees)
    return FittedTrees(inputs, bins, trees[: best_round(errors)], tuple(errors))


def best_round(errors: Sequence[float]) -> int:
    """Return the earliest round (1-based) with the lowest error."""
    return errors.index(min(errors)) + 1


@dataclass(frozen=True)
class TreeLearner:
    """Level-wise tree learner. ``sizes`` holds each feature's bin count; ``leaf_weight`` is the minimum leaf weight."""

    inputs: FeatureColumns
    sizes: Sequence[int]
    depth: int
    leaf_weight: float

    def fit(self, residuals: Residuals, learning_rate: float) -> Tree:
        """Fit a tree in which each leaf predicts its mean residual scaled by ``learning_rate``.

        Uses histogram subtraction: only the lower-weight child of a split is aggregated, and its sibling's
        histogram is derived from the parent's.
        """
        [root_histogram] = residuals.histograms({}, [1])
        splits, node_histograms, node_sums = (
            {},
            {1: root_histogram},
            {1: root_histogram[: self.sizes[0]].sum()},
        )
        for remaining_levels in reversed(range(self.depth)):
            new_splits, child_sums = self._best_splits(node_histograms)
            splits, node_sums = splits | new_splits, node_sums | child_sums
            if not new_splits or not remaining_levels:
                break
            smaller_children = [
                min(2 * node, 2 * node + 1, key=lambda child: node_sums[child].real)
                for node in new_splits
            ]
            parent_histograms = node_histograms
            node_histograms = dict(
                zip(smaller_children, residuals.histograms(splits, smaller_children))
            )
            for node in smaller_children:
                sibling_histogram = parent_histograms[node // 2] - node_histograms[node]
                node_histograms[node ^ 1] = np.where(
                    sibling_histogram.real > _WEIGHT_EPSILON * root_histogram.real,
                    sibling_histogram,
                    0,
                )
        values = np.zeros(max(node_sums) + 1)
        values[list(node_sums)] = learning_rate * _means(
            np.array(list(node_sums.values()))
        )
        return splits, values

    def _best_splits(
        self, node_histograms: dict[int, np.ndarray]
    ) -> tuple[Splits, dict[int, complex]]:
        """Return each node's best positive-gain split, if any, and the child sums. Ties go to the first feature."""
        offsets = np.cumsum([0, *self.sizes[:-1]])
        feature_histograms = np.hsplit(
            np.array(list(node_histograms.values())), offsets[1:]
        )
        bin_orders, left, right = map(
            np.hstack,
            zip(*map(self._candidates, self.inputs.names, feature_histograms)),
        )
        mean_diff = np.abs(_means(left) - _means(right))
        smaller_weight = np.minimum(left.real, right.real)
        weight = left.real + right.real
        is_valid = (smaller_weight > _WEIGHT_EPSILON * weight) & (
            smaller_weight >= self.leaf_weight * (1 - _EPSILON)
        )
        gains = np.where(
            is_valid & (mean_diff > _EPSILON),
            left.real * right.real / weight * mean_diff * mean_diff,
            0,
        )
        splits, child_sums = {}, {}
        for row, (node, node_gains) in enumerate(zip(node_histograms, gains)):
            best_idx = np.argmax(node_gains >= node_gains.max() * (1 - _EPSILON))
            if node_gains[best_idx] > 0:
                feature = int(np.searchsorted(offsets, best_idx, "right")) - 1
                splits[node] = feature, self._left_side(
                    feature, bin_orders[row, offsets[feature] : best_idx + 1]
                )
                child_sums |= {
                    2 * node: left[row, best_idx],
                    2 * node + 1: right[row, best_idx],
                }
        return splits, child_sums

    def _candidates(
        self, name: str, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per node, a feature's bin evaluation order and the left and right sums of each candidate split."""
        bin_order = np.broadcast_to(np.arange(sums.shape[1]), sums.shape)
        if name in self.inputs.categories:
            # The optimal subset is a prefix of the categories sorted by mean residual. Empty categories go right.
            bin_order = np.argsort(
                np.where(sums.real > 0, _means(sums), np.inf), axis=1, kind="stable"
            )
            sums = np.take_along_axis(sums, bin_order, axis=1)
        cumulative_sums = sums.cumsum(axis=1)
        left = sums if name in self.inputs.indicators else cumulative_sums
        return bin_order, left, cumulative_sums[:, -1:] - left

    def _left_side(self, feature: int, prefix_bins: np.ndarray) -> int | np.ndarray:
        name = self.inputs.names[feature]
        if name in self.inputs.numbers:
            return int(prefix_bins[-1])
        return np.isin(
            np.arange(self.sizes[feature]),
            prefix_bins if name in self.inputs.categories else prefix_bins[-1],
        )


def _means(sums: np.ndarray) -> np.ndarray:
    return np.divide(
        sums.imag, sums.real, out=np.zeros(sums.shape), where=sums.real > 0
    )


def _zero_sales_placeholder(spark: SparkSession, inputs: FeatureColumns) -> DataFrame:
    null_features = dict.fromkeys(inputs.names, lit(None).cast("double"))
    return spark.range(1).withColumns(
        {**null_features, LABEL: lit(0.0), "weight": lit(1.0)}
    )
