"""Tests for pairwise series correlation, using NumPy as the reference."""

import itertools

import numpy as np
import pytest

from demandcast.operators.correlation import correlate_series
from tests.support import session_settings


def close_to(value):
    return pytest.approx(value, rel=1e-9)


def test_pairwise_correlation_matches_numpy_on_shared_keys(spark):
    rng = np.random.default_rng(3)
    trend = rng.normal(size=300)
    series = {
        "trend": dict(enumerate(trend)),
        "mirror": dict(enumerate(-trend[:200])),
        "far from zero": dict(enumerate(1e9 + trend + rng.normal(size=300))),
        "sparse": {key: rng.normal() for key in range(0, 400, 7)},
        "constant where shared": {**dict.fromkeys(range(300), 0.1), 999: 5.0},
        "single": {7: 1.0},
        "apart": {-1: 1.0, -2: 2.0},
    }
    rows = [
        (key, name, float(value))
        for name, values in series.items()
        for key, value in values.items()
    ]
    df = spark.createDataFrame(
        [*rows, *rows[:50], (1, "sparse", None)], "key int, name string, value double"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = {
            (a, b): stats
            for a, b, *stats in correlate_series(df, "key", "name", "value").collect()
        }

    expected = {}
    for a, b in itertools.product(series, repeat=2):
        if shared_keys := sorted(series[a].keys() & series[b].keys()):
            left, right = (
                np.array([series[name][key] for key in shared_keys]) for name in (a, b)
            )
            correlation = (
                close_to(np.corrcoef(left, right)[0, 1])
                if np.ptp(left) and np.ptp(right)
                else None
            )
            expected[a, b] = [len(shared_keys), correlation, close_to(left @ right)]
    assert actual == expected
    assert all(actual[a, b] == actual[b, a] for a, b in actual)
