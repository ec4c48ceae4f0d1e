"""Tests for row numbering across multiple partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, xxhash64

from demandcast.operators.ordering import take_first_rows, number_rows, split_in_order
from tests.support import collect_sorted_rows, session_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_number_rows_handles_skewed_and_null_groups(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), value)
        for value in rng.sample(range(10**6), 3000)
    ]
    group_sizes = Counter(group for group, _ in rows)
    row_numbers = Counter()
    expected = set()
    for group, value in sorted(rows, key=lambda row: -row[1]):
        row_numbers[group] += 1
        expected.add((group, value, row_numbers[group], group_sizes[group]))
    numbered_df = number_rows(
        spark.createDataFrame(rows, "kind string, value bigint"),
        [desc("value")],
        ["kind"],
    )
    assert Counter(collect_sorted_rows(numbered_df)) == Counter(expected)


@pytest.mark.parametrize(
    ("count", "n_train"), [(0, 0), (1, 0), (9, 6), (10, 7), (90, 63), (1001, 700)]
)
def test_train_split_size_is_rounded_down_exactly(spark, count, n_train):
    split_df = split_in_order(
        spark.range(count).select(xxhash64("id").alias("id")), ["id"]
    )
    split_labels = [label for _, _, label in collect_sorted_rows(split_df)]
    assert split_labels == ["train"] * n_train + ["validation"] * (count - n_train)


def test_take_first_rows_removes_duplicates(spark):
    df = spark.createDataFrame(
        [(1, 1, "a")] * 5 + [(2, 2, None), (2, 1, "b"), (3, 1, "c")],
        "x int, y int, z string",
    )
    assert collect_sorted_rows(take_first_rows(df, ["x", "y"], 2)) == [
        (1, 1, 1, "a"),
        (2, 2, 1, "b"),
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            take_first_rows(df, ["x", "y"], 9, descending=True)
        )
    ] == ["c", None, "b", "a"]
