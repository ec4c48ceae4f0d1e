"""Tests for physical plan properties that affect job scalability."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from demandcast.jobs import JOBS
from demandcast.operators.history import HistoryFeatures, mean_encodings
from demandcast.operators.panel import Panel
from demandcast.periods import DEFAULT_SCHEDULE
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import broadcast_if_small
from tests.support import get_executed_plan, session_settings

JOBS_WITHOUT_CHECKPOINTS = [
    "densify_grid",
    "features_encoded_model",
    "features_attribute_model",
    "horizon_features",
    "rolling_backtest",
    "daily_coverage",
    "holiday_overlay",
    "validate_forecasts",
    "score_stored_forecasts",
]


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("name", JOBS_WITHOUT_CHECKPOINTS)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(spark, sample, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Arrow",
        get_executed_plan(JOBS[name](spark, sample)),
    )


@pytest.mark.parametrize(
    "name",
    ["densify_grid", "add_lags", "one_week_block_means", "features_encoded_model"],
)
def test_sales_are_shuffled_once_with_no_shuffle_after_explode(spark, sample, name):
    plan = get_executed_plan(JOBS[name](spark, sample))
    plan_after_explode, _ = plan.split("Generate", maxsplit=1)
    assert plan.count("partial_collect_set") == 1
    assert "Exchange" not in plan_after_explode


def test_baseline_pushes_down_date_filter_and_prunes_columns(spark, sample):
    plan = get_executed_plan(JOBS["backtest_median"](spark, sample))
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*daily_sales.*PushedFilters: (.*)", plan
    )
    assert scans
    for columns, pushed_filters in scans:
        assert "GreaterThanOrEqual(date,2017-06-16)" in pushed_filters
        assert not re.search(r"\bid#", columns)


def test_load_date_range_prunes_month_partitions(spark, sample):
    plan = get_executed_plan(JOBS["load_date_range"](spark, sample))
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2017-04-01.*month#\d+ <= 2017-08-15", plan
    )


def test_lookup_is_broadcast_only_within_row_limit(spark):
    for max_rows, expected in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == expected
        assert joined_df.count() == 10


def test_low_cardinality_mean_encoding_uses_skew_join(spark, sample):
    catalog = TableCatalog(spark, sample)
    schedule = DEFAULT_SCHEDULE
    panel = Panel.grid(catalog.sales(schedule.modelling))
    panel = replace(
        panel, series=panel.series.withColumn("chain", lit(1)).repartition(8)
    ).checkpointed()
    features_df = HistoryFeatures(means=mean_encodings([["chain"]])).for_cells(
        panel, schedule.recent, schedule.as_of
    )
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with session_settings(
        spark, {f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings}
    ):
        assert "skew=true" in get_executed_plan(features_df)
