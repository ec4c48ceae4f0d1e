"""Tests that streaming jobs handle interruptions, late-arriving files and duplicate rows."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from demandcast.jobs import JOBS
from demandcast.sources.sales_table import SalesTable
from demandcast.sources.schemas import SALES_SCHEMA
from demandcast.sources.stored_table import VersionedTable
from demandcast.sources.tables import TableCatalog
from demandcast.sources.versions import current_paths
from demandcast.streaming import catch_up_sql, live_tables
from demandcast.streaming.runner import StreamWorkspace, read_parquet_stream
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    august,
    collect_sorted_rows,
    interrupt_at_commit,
    write_rows,
)

OLD_TIMESTAMP = 10**9
# Maps each streaming job to its source table.
STREAM_INPUTS = {
    "stream_ingest_feed": "sales_feed",
    "stream_distinct_pairs": "daily_sales",
    "stream_family_daily_sales": "daily_sales",
    "stream_forecast_mean_log": "daily_sales",
    "stream_forecast_error": "daily_sales",
}
STREAM_OUTPUTS = dict(
    zip(STREAM_INPUTS, ["daily_sales", "pairs", "totals", "forecast", "errors"])
)


def run_and_compare(spark, job_name, data_dir, output_dir):
    result_df = JOBS[job_name](spark, str(data_dir), str(output_dir))
    assert_matches_sql(
        result_df, getattr(catch_up_sql, job_name.upper()), str(data_dir)
    )


def store_input(spark, data_dir: Path, table_name: str):
    table = (SalesTable if table_name == "daily_sales" else VersionedTable)(
        spark, str(data_dir / table_name)
    )
    table.replace(TableCatalog(spark, str(data_dir))[table_name])
    return table


def count_committed_batches(output_dir: Path, job_name: str) -> int:
    return len(list((output_dir / job_name / "progress" / "commits").glob("[0-9]*")))


@pytest.mark.parametrize(("name", "table"), STREAM_INPUTS.items())
def test_restarted_stream_handles_late_and_duplicate_rows(
    spark, awkward, tmp_path, name, table
):
    data_dir = shutil.copytree(
        awkward, tmp_path / "input", ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    landing_dir = data_dir / f"{table}.parquet"
    rows = build_edge_case_tables()[table]
    landing_dir.mkdir()
    early_rows = rows[: len(rows) // 8]
    late_rows = rows[len(rows) // 8 :]

    for file_index in range(3):
        write_rows(
            landing_dir / f"early-{file_index}.parquet",
            table,
            early_rows[file_index::3],
        )
    run_and_compare(spark, name, data_dir, tmp_path)
    assert count_committed_batches(tmp_path, name) == 3

    write_rows(landing_dir / "late.parquet", table, late_rows + early_rows[::2])
    os.utime(landing_dir / "late.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    run_and_compare(spark, name, data_dir, tmp_path)
    assert count_committed_batches(tmp_path, name) == 4


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize(("name", "output"), STREAM_OUTPUTS.items())
def test_repeated_interruptions_add_no_duplicates_and_rerun_is_noop(
    spark, awkward, tmp_path, name, output, stored
):
    data_dir = shutil.copytree(awkward, tmp_path / "input")
    output_dir = tmp_path / "output"
    if stored:
        store_input(spark, data_dir, STREAM_INPUTS[name])
    for table_name, after_commit in (
        ("landing", False),
        (output, False),
        (output, False),
        (output, True),
    ):
        with interrupt_at_commit(
            table_name, version=1, after=after_commit
        ), pytest.raises(Exception) as exc_info:
            JOBS[name](spark, str(data_dir), str(output_dir))
        assert "InterruptedError" in exc_info.exconly()
    run_and_compare(spark, name, data_dir, output_dir)

    state_before_rerun = set(output_dir.rglob("*.parquet")), count_committed_batches(
        output_dir, name
    )
    run_and_compare(spark, name, data_dir, output_dir)
    assert (
        set(output_dir.rglob("*.parquet")),
        count_committed_batches(output_dir, name),
    ) == state_before_rerun
    if name == "stream_ingest_feed":
        quarantine = VersionedTable(spark, str(output_dir / name / "quarantine"))
        assert collect_sorted_rows(quarantine.read()) == collect_sorted_rows(
            JOBS["quarantine_feed_lines"](spark, awkward)
        )


@pytest.mark.parametrize(
    "name",
    ["stream_distinct_pairs", "stream_family_daily_sales", "stream_forecast_mean_log"],
)
def test_stages_only_changed_months_and_skips_write_for_noop_batch(
    spark, awkward, tmp_path, name
):
    data_dir = shutil.copytree(awkward, tmp_path / "input")
    sales_table = store_input(spark, data_dir, "daily_sales")
    run_and_compare(spark, name, data_dir, tmp_path)
    output_table = VersionedTable(spark, str(tmp_path / name / STREAM_OUTPUTS[name]))
    batches_before = count_committed_batches(tmp_path, name)
    version_before = output_table.version()
    july_df = sales_table.read().filter("trunc(date, 'month') = '2017-07-01'")

    sales_table.upsert(july_df.limit(1).withColumn("line_id", lit(1).cast("bigint")))
    run_and_compare(spark, name, data_dir, tmp_path)
    _, staged_path = current_paths(spark, str(tmp_path / name / "landing"))
    assert spark.read.parquet(staged_path).count() == july_df.count()
    assert count_committed_batches(tmp_path, name) > batches_before
    assert output_table.version() == version_before


def test_running_stream_keeps_output_table_up_to_date(spark, awkward, tmp_path):
    landing_dir = tmp_path / "landing"
    original_conf = spark.conf.getAll
    landing_dir.mkdir()
    workspace = StreamWorkspace(
        spark, str(tmp_path / "live"), interval="100 milliseconds"
    )
    sales_stream = read_parquet_stream(spark, str(landing_dir), SALES_SCHEMA)
    live_table = live_tables.start_family_totals_stream(
        sales_stream, TableCatalog(spark, awkward)["products"], workspace
    )
    try:
        for store_nbr in (1, 2):
            write_rows(
                tmp_path / "incoming",
                "daily_sales",
                [(store_nbr, august(1), store_nbr, 10, 3.0, None)],
            )
            (tmp_path / "incoming").rename(landing_dir / f"store-{store_nbr}.parquet")
            live_table.query.processAllAvailable()
            assert collect_sorted_rows(live_table.read().filter("unit_sales <> 0")) == [
                (august(1), "Bread", 3.0 * store_nbr)
            ]
    finally:
        live_table.query.stop()
    assert spark.conf.getAll == original_conf
