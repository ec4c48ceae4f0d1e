"""Tests for column expressions against hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, struct

from demandcast.functions.arrays import array_literal, array_mean, array_median
from demandcast.functions.dates import calendar_columns, date_of_index, day_index
from demandcast.functions.target import to_log, to_units


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_func, values, data_type):
        df = spark.range(1).select(
            explode(array_literal(values, data_type)).alias("value")
        )
        return [row[0] for row in df.select(column_func(col("value"))).collect()]

    return apply_to_values


def test_day_index_starts_in_2013_and_round_trips(evaluate):
    dates = [date(2012, 12, 31), date(2013, 1, 1), date(2017, 8, 15)]
    assert evaluate(day_index, dates, "date") == [-1, 0, 1687]
    assert evaluate(date_of_index, [-1, 0, 1687], "int") == dates


def test_end_of_february_is_not_a_payday(evaluate):
    dates = [date(2017, 7, 16), date(2017, 7, 31), date(2017, 2, 28)]
    features = evaluate(
        lambda date_col: struct(*calendar_columns(date_col).values()), dates, "date"
    )
    assert features == [(6, True, True), (0, False, True), (1, False, False)]


def test_log_transform_clips_negative_sales_and_preserves_nulls(evaluate):
    units = [-2.0, 0.0, 3.0, None]
    assert evaluate(to_log, units, "double") == pytest.approx([0, 0, math.log(4), None])
    assert evaluate(
        lambda units_col: to_units(to_log(units_col)), units, "double"
    ) == pytest.approx([0, 0, 3, None])
    assert evaluate(to_units, [-0.5], "double") == [0]


def test_array_statistics(evaluate):
    arrays = [[], [4.0], [7.0, 0.0, 3.0, 0.0], [9.0, -1.0, 1.0]]
    assert evaluate(array_median, arrays, "array<double>") == [None, 4.0, 1.5, 1.0]
    assert evaluate(array_mean, arrays, "array<double>") == [None, 4.0, 2.5, 3.0]


def test_array_literal_preserves_edge_case_values(evaluate):
    strings = ["", None, '"\\\n', "\U0001f35e"]
    numbers = [2**63 - 1, -(2**63), None]
    assert evaluate(lambda value: value, strings, "string") == strings
    assert evaluate(lambda value: value, numbers, "bigint") == numbers
