"""Discretize feature columns into the integer bins that trees split on."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel for nulls. Lags and means are non-negative, so a split can separate it from real values.
_MISSING_NUMBER = -1.0
# Bin limit for numeric features, raised to match the highest-cardinality unordered feature if that has more bins.
_LEAST_BINS = 128
# Approximate sample size for computing bin thresholds. Training still uses all rows.
_THRESHOLD_ROWS = 100_000
_DRAWS = 2**40


@dataclass(frozen=True)
class FeatureColumns:
    """Feature column names, grouped by split type.

    ``categories`` split on any subset of values, ``indicators`` on a single value (one-vs-rest), and
    ``numbers`` on a threshold. All three support nulls and values unseen in training.
    """

    categories: tuple[str, ...] = ()
    indicators: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names."""
        return self.unordered + self.numbers

    @property
    def unordered(self) -> tuple[str, ...]:
        """The categorical and indicator columns, which have one bin per distinct value."""
        return self.categories + self.indicators

    def prepared(self) -> list[Column]:
        """Return the feature columns in ``names`` order, with numeric features cast to double and null-filled."""
        return [*map(col, self.unordered), *map(_as_number, self.numbers)]


@dataclass(frozen=True)
class Bins:
    """Bin definitions: string ``levels`` for each unordered feature and ``thresholds`` for each numeric feature.

    The bin after the last level is reserved for values unseen in training.
    """

    levels: list[list[str | None]]
    thresholds: list[list[float]]

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return [len(values) + 1 for values in (*self.levels, *self.thresholds)]

    def encode(self, features: Sequence[pa.Array]) -> list[np.ndarray]:
        """Map the prepared ``features`` to bin indices, using the smallest dtype that fits."""
        codes = []
        for column, levels in zip(features, self.levels):
            code_by_level = {level: code for code, level in enumerate(levels)}
            encoded = column.dictionary_encode(null_encoding="encode")
            code_lookup = [
                code_by_level.get(_as_text(value), len(levels))
                for value in encoded.dictionary.to_pylist()
            ]
            codes.append(np.take(code_lookup, encoded.indices.to_numpy()))
        codes += map(np.searchsorted, self.thresholds, features[len(self.levels) :])
        return [
            code.astype(np.min_scalar_type(n_bins - 1))
            for code, n_bins in zip(codes, self.sizes)
        ]


def fit_bins(rows: DataFrame, inputs: FeatureColumns, seed: int) -> Bins:
    """Fit one bin per distinct value for unordered features and weighted quantile bins for numeric features."""
    # Wrap values in a struct so collect_set keeps nulls.
    distinct_exprs = (collect_set(struct(name)) for name in inputs.unordered)
    n_rows, *distinct_values = (
        rows.groupBy(*inputs.unordered)
        .agg(count("*").alias("_n"))
        .agg(F.sum("_n"), *distinct_exprs)
        .first()
    )
    levels = [
        sorted({_as_text(value) for (value,) in column}, key=repr)
        for column in distinct_values
    ]
    if not n_rows or not inputs.numbers:
        return Bins(levels, [[] for _ in inputs.numbers])
    n_bins = max([_LEAST_BINS, *Bins(levels, []).sizes])
    *numeric_columns, weight = (
        column.to_numpy()
        for column in _sample_numeric_features(rows, inputs, n_rows, seed).columns
    )
    return Bins(
        levels,
        [_compute_thresholds(values, weight, n_bins) for values in numeric_columns],
    )


def _sample_numeric_features(
    rows: DataFrame, inputs: FeatureColumns, n_rows: int, seed: int
) -> pa.Table:
    """Collect a bounded, hash-based sample of numeric features and weights that is independent of row order."""
    # Cast doubles to float before hashing, because the low bits of a mean depend on summation order.
    hash_cols = (
        col(name).cast("float") if data_type == "double" else name
        for name, data_type in rows.dtypes
    )
    hash_bucket = pmod(xxhash64(lit(seed), *hash_cols), lit(_DRAWS))
    numeric_df = rows.select(
        hash_bucket.alias("_draw"), *map(_as_number, inputs.numbers), "_weight"
    )
    fraction = _THRESHOLD_ROWS / n_rows
    while True:
        sample_df = (
            numeric_df.filter(col("_draw") < fraction * _DRAWS)
            .groupBy("_draw", *inputs.numbers)
            .sum("_weight")
        )
        sample = sample_df.toArrow().sort_by("_draw").drop_columns("_draw")
        if fraction >= 1 or 4 * sample.num_rows >= _THRESHOLD_ROWS:
            return sample
        # Duplicate rows share a hash and are sampled together, so heavily duplicated data needs a larger fraction.
        fraction *= 4


def _compute_thresholds(
    values: np.ndarray, weight: np.ndarray, n_bins: int
) -> list[float]:
    """Return the midpoints between consecutive distinct values.

    With more than ``n_bins`` distinct values, keep only the midpoints closest to evenly spaced weighted quantiles.
    """
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = ((distinct_values[:-1] + distinct_values[1:]) / 2).tolist()
    if len(distinct_values) <= n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weight).cumsum().tolist()
    thresholds = []
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        target_weight = (len(thresholds) + 1) * cumulative_weights[-1] / n_bins
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            thresholds.append(midpoint)
    return thresholds


def _as_text(value: object) -> str | None:
    return None if value is None else str(value)


def _as_number(name: str) -> Column:
    return coalesce(col(name).cast("double"), lit(_MISSING_NUMBER)).alias(name)
