"""Tests for building and comparing star edges between items that share an LSH bucket."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import udf

from demandcast.llm import stars
from demandcast.llm.staging import staged
from tests.support import get_executed_plan, collect_sorted_rows


def test_bucket_entries_are_shuffled_once(spark):
    rows = [(1, [10, 11]), (2, [10, 12]), (3, [13, 12]), (4, [14, 15])]
    items_df = staged(
        spark.createDataFrame(rows, "item long, buckets array<long>"), "items"
    )
    with patch.object(stars, "staged", side_effect=staged) as staged_spy:
        assert collect_sorted_rows(stars._build_star_edges(items_df, bands=2)) == [
            (2, 1),
            (2, 3),
        ]
    members_plan = get_executed_plan(staged_spy.call_args_list[0].args[0])
    assert members_plan.count("Generate explode") == 1
    assert "ReusedExchange" in members_plan and "Broadcast" not in members_plan


@pytest.mark.parametrize(("tile_side", "n_tiles"), [(512, 1), (10, 3)])
def test_centre_set_is_computed_once_per_tile(spark, monkeypatch, tile_side, n_tiles):
    monkeypatch.setattr(stars, "TILE_SIDE", tile_side)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda hashes: call_count.add(1) or hashes, "array<long>"
    ).asNondeterministic()
    edges_df = spark.range(1, 31).selectExpr("0L AS centre", "id AS leaf")
    content_df = spark.range(31).selectExpr(
        "id AS item", "array(-1L, -1L, -2L, id) AS content"
    )
    degrees_df = spark.range(31).selectExpr("id AS item", "if(id = 0, 30, 0) AS leaves")
    result_df = stars._compare_star_edges(
        *(staged(df, "stars") for df in (edges_df, content_df, degrees_df)),
        counting_udf
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, leaf, 30, 3, 3, 2, [leaf, 0]) for leaf in range(1, 31)
    ]
    assert call_count.value == 30 + n_tiles
