"""Pairwise Pearson correlation between the series of a long-format table.

A self-join would emit a row for every pair of values within a key. Instead, each task builds a
key-by-series matrix and multiplies it by its transpose, so only the partial aggregates are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    percentile_approx,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from demandcast.workspace import broadcast_if_small

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each per-batch statistic of a series pair to the aggregate that merges it across batches.
_MOMENT_AGGREGATES = {
    **dict.fromkeys(
        ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products", "dot_product"),
        F.sum,
    ),
    **dict.fromkeys(("min_a", "min_b"), F.min),
    **dict.fromkeys(("max_a", "max_b"), F.max),
}
_MOMENTS_SCHEMA = ", ".join(
    ["a string", "b string", *(f"{name} double" for name in _MOMENT_AGGREGATES)]
)


def correlate_series(
    df: DataFrame, key_col: str, series_col: str, value_col: str
) -> DataFrame:
    """Correlate each pair of series over their shared keys, ignoring duplicates and nulls.

    The result has ``a``, ``b``, ``n``, ``correlation`` and ``dot_product`` for every pair of series that
    share a key, including both orderings and self-pairs. The correlation is null if either series is
    constant over the shared keys. Each series must have at most one distinct value per key.
    """
    values_df = df.select(
        col(key_col).alias("key"),
        col(series_col).alias("series"),
        col(value_col).alias("value"),
    ).dropna()
    # Sums of squares lose precision far from zero, so centre each series on its approximate median.
    medians_df = values_df.groupBy("series").agg(
        percentile_approx("value", 0.5, 100).alias("centre")
    )
    entry = struct("series", "value", (col("value") - col("centre")).alias("shifted"))
    centred_df = values_df.join(
        broadcast_if_small(medians_df), "series", "left"
    ).withColumn("entry", entry)
    grouped_df = centred_df.groupBy("key").agg(collect_set("entry").alias("entries"))
    partial_df = grouped_df.select("entries").mapInArrow(
        _batch_moments, _MOMENTS_SCHEMA
    )
    moments_df = partial_df.groupBy("a", "b").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _MOMENT_AGGREGATES.items())
    )
    return moments_df.select(
        "a",
        "b",
        col("n").cast("bigint"),
        _pearson().alias("correlation"),
        "dot_product",
    )


def _pearson() -> Column:
    def comoment(product_sum: str, left_sum: str, right_sum: str) -> Column:
        return col(product_sum) - col(left_sum) * col(right_sum) / col("n")

    denominator = sqrt(comoment("squares_a", "sum_a", "sum_a")) * sqrt(
        comoment("squares_b", "sum_b", "sum_b")
    )
    has_variance = (col("min_a") < col("max_a")) & (col("min_b") < col("max_b"))
    coefficient = when(
        has_variance, try_divide(comoment("products", "sum_a", "sum_b"), denominator)
    )
    return when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["entries"].flatten()
        series = entries.field("series").dictionary_encode()
        indices = (
            batch["entries"].value_parent_indices().to_numpy(),
            series.indices.to_numpy(),
        )
        mask, raw, centred = np.zeros((3, batch.num_rows, len(series.dictionary)))
        mask[indices], raw[indices], centred[indices] = (
            1.0,
            entries.field("value"),
            entries.field("shifted"),
        )

        # Entry [a, b] of each matrix aggregates series a over the keys it shares with series b.
        counts = mask.T @ mask
        sums = centred.T @ mask
        squares = np.square(centred).T @ mask
        observed = np.where(mask, raw, np.nan)
        minima = np.column_stack(
            [np.fmin.reduce(observed[has_b > 0]) for has_b in mask.T]
        )
        maxima = np.column_stack(
            [np.fmax.reduce(observed[has_b > 0]) for has_b in mask.T]
        )
        moments = {
            "n": counts,
            "products": centred.T @ centred,
            "dot_product": raw.T @ raw,
        }
        for name, matrix in {
            "sum": sums,
            "squares": squares,
            "min": minima,
            "max": maxima,
        }.items():
            moments |= {f"{name}_a": matrix, f"{name}_b": matrix.T}

        a, b = np.nonzero(counts)
        series_names = {"a": series.dictionary.take(a), "b": series.dictionary.take(b)}
        yield pa.RecordBatch.from_pydict(
            series_names | {name: moments[name][a, b] for name in _MOMENT_AGGREGATES}
        )
