"""Tests for label encoding, indicator column names, CSV round trips and type narrowing."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandcast.operators.attributes import narrow_types
from demandcast.operators.encoding import label_encode, levels, sanitize_column_names
from demandcast.sources.csv_files import read_csv_inferred, write_csv
from tests.support import collect_sorted_rows, session_settings


def test_label_encode_orders_numbers_by_value_and_strings_by_code_point(spark):
    df = spark.createDataFrame(
        [(1, 10, "10"), (2, 9, "9"), (3, None, "9")], "key int, size int, name string"
    )
    assert collect_sorted_rows(label_encode(df, ["size", "name"])) == [
        (1, 1, 0),
        (2, 0, 1),
        (3, None, 1),
    ]


def test_exceeding_max_levels_raises_instead_of_truncating(spark):
    assert len(levels(spark.range(5), ["id"], max_levels=5)) == 5
    with pytest.raises(ValueError, match="too many"):
        levels(spark.range(6), ["id"], max_levels=5)


@given(st.lists(st.text(alphabet="aA2_ .é茶") | st.text()))
def test_sanitized_column_names_are_valid_and_unique(values):
    names = sanitize_column_names(f"family_{value}" for value in values)
    assert len(set(names)) == len(values)
    assert all(re.fullmatch("family[a-z0-9_]*", name) for name in names)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = [
        "",
        " ",
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "é",
        "null",
    ]
    strings = [
        None,
        *{
            first + second + third
            for first in fragments
            for second in fragments
            for third in fragments
        },
    ]
    df = spark.createDataFrame(list(enumerate(strings)), "key int, name string")
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv_inferred(spark, str(tmp_path), text_columns=["name"])
    ) == list(enumerate(strings))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_narrow_types_raises_on_overflow(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        narrowed_df = narrow_types(
            spark.createDataFrame(
                [(32767, 2**40), (None, 0)], "class int, item_nbr bigint"
            )
        )
        assert narrowed_df.dtypes == [("class", "smallint"), ("item_nbr", "bigint")]
        assert collect_sorted_rows(narrowed_df) == [(None, 0), (32767, 2**40)]
        with pytest.raises(Exception, match="class does not fit smallint: 32768"):
            narrow_types(spark.createDataFrame([(32768,)], "class int")).collect()
