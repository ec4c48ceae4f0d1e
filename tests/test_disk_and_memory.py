"""Tests for the jobs' shuffles, disk usage and per-task data volume."""

import re
from unittest.mock import patch

import pytest

from demandcast import workspace
from demandcast.jobs import JOBS
from demandcast.operators.profiling import profile_columns
from demandcast.plans import delivery_sql, ingest_sql, profiles_sql, reissue_sql
from demandcast.sources import sales_table
from demandcast.sources.stored_table import VersionedTable
from tests.support import (
    assert_matches_sql,
    august,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_on_large_tables(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_ROWS_PER_TASK", 1500)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def forbid_checkpoints(spark):
    return patch.object(
        type(spark.range(0)),
        "checkpoint",
        side_effect=AssertionError("rows kept uncompressed"),
    )


def test_sales_write_shuffles_once_and_limits_rows_per_file(
    spark, sample, tmp_path, written_plans
):
    table = sales_table.SalesTable(spark, str(tmp_path))
    table.replace(spark.read.parquet(f"{sample}/daily_sales.parquet"))
    [plan] = written_plans
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert (
        max(spark.read.parquet(file).count() for file in table.read().inputFiles())
        < 2000
    )


def test_dedup_state_tracks_only_cells_with_a_forecast(spark, tmp_path):
    tables = {
        "daily_sales": [
            (store, august(1), store, 7, 3.0, False) for store in (1, 1, 2, 3)
        ],
        "stored_forecasts": [
            (1, "a", 3.0),
            (1, "a", 3.0),
            (3, "a", 3.0),
            (3, "b", 3.0),
        ],
        "products": [(7, "Bread", 1, 0, 1.0)],
    }
    (tmp_path / "in").mkdir()
    result_df = JOBS["stream_forecast_error"](
        spark, write_tables(tmp_path / "in", tables), str(tmp_path)
    )
    assert collect_sorted_rows(result_df) == [
        ("a", august(1), 2, 0.0),
        ("b", august(1), 1, 0.0),
    ]
    state_table = VersionedTable(
        spark, str(tmp_path / "stream_forecast_error" / "counted_cells")
    )
    assert collect_sorted_rows(state_table.read().select("store_nbr")) == [(1,), (3,)]


def test_upsert_shuffles_only_months_above_broadcast_limit(
    spark, sample, monkeypatch, written_plans
):
    monkeypatch.setattr(sales_table, "MAX_BROADCAST_ROWS", 100)
    assert_matches_sql(
        JOBS["upsert_sales_feed"](spark, sample), ingest_sql.UPSERT_SALES_FEED, sample
    )
    [rewrite_plan] = [plan for plan in written_plans if "LeftAnti" in plan]
    assert re.findall(r"(\w+Join) .*LeftAnti", rewrite_plan) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]


def test_fit_blend_weight_avoids_uncompressed_checkpoints(spark, awkward):
    with forbid_checkpoints(spark):
        fit = JOBS["fit_blend_weight"](spark, awkward).first()
    assert fit.n_rows and fit.best_error <= fit.default_error


def test_profiling_repartitions_only_high_cardinality_columns(spark):
    profile_df = profile_columns(
        spark.range(6000).selectExpr("nullif(id, 0) AS many", "id % 3 AS few")
    )
    assert [row[:4] for row in collect_sorted_rows(profile_df)] == [
        ("few", 6000, 0, 3),
        ("many", 6000, 1, 5999),
    ]
    assert re.findall(
        r", (\d+)\), REPARTITION_BY_NUM", get_executed_plan(profile_df)
    ) == ["4"]


def test_sales_files_are_gzip_compressed(spark, awkward, tmp_path):
    assert_matches_sql(
        JOBS["prepare_sales"](spark, awkward, str(tmp_path)),
        ingest_sql.PREPARE_SALES,
        awkward,
    )
    assert {file.suffix for file in (tmp_path / "sales_files").rglob("part-*")} == {
        ".gz"
    }


def test_forecasts_and_sales_are_shuffled_only_by_id(spark, sample):
    result_df = JOBS["score_stored_forecasts"](spark, sample)
    assert_matches_sql(result_df, delivery_sql.SCORE_STORED_FORECASTS, sample)
    plan = get_executed_plan(result_df)
    assert (
        re.findall(r"hashpartitioning\([^)]*\b(?:id|date)#[^)]*\), (\w+)", plan)
        == ["REPARTITION_BY_NUM"] * 2
    )


def test_first_last_rows_repartitions_before_deduplicating(spark, sample, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_ROWS_PER_TASK", 100)
    result_df = JOBS["first_last_rows"](spark, sample)
    assert_matches_sql(result_df, profiles_sql.FIRST_LAST_ROWS, sample)
    assert (
        re.findall(r"hashpartitioning\([^)]*\), (\w+)", get_executed_plan(result_df))
        == ["REPARTITION_BY_NUM"] * 2
    )


def test_reissue_forecast_avoids_uncompressed_checkpoints(spark, awkward):
    with forbid_checkpoints(spark):
        assert_matches_sql(
            JOBS["reissue_forecast"](spark, awkward),
            reissue_sql.REISSUE_FORECAST,
            awkward,
        )
