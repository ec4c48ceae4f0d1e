"""Tests for incremental aggregation of sales totals by product family."""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit, upper

from demandcast.functions.checks import require
from demandcast.operators.families import RunningTotals
from demandcast.plans.families import family_daily_sales
from demandcast.plans.families_sql import FAMILY_DAILY_SALES
from demandcast.plans.ingest import upsert_sales_feed
from demandcast.sources.schemas import SALES_SCHEMA
from demandcast.sources.stored_table import VersionedTable, store
from demandcast.sources.tables import TableCatalog
from tests.support import (
    assert_matches_sql,
    august,
    collect_sorted_rows,
    interrupt_at_commit,
    write_tables,
)


def test_merge_handles_overlapping_batches_and_partial_dates(spark, awkward, tmp_path):
    catalog = TableCatalog(spark, awkward)
    totals = RunningTotals(str(tmp_path), catalog["products"])
    for condition in ("hash(id) > 0", "false", "store_nbr = 1", "hash(id) <= 0"):
        totals.merge(catalog.sales().filter(condition))
    assert_matches_sql(totals.read(), FAMILY_DAILY_SALES, awkward)


def test_failed_batch_raises_and_can_be_retried(spark, awkward, tmp_path):
    catalog = TableCatalog(spark, awkward)
    totals = RunningTotals(str(tmp_path), catalog["products"])
    with pytest.raises(Exception, match="unreadable"):
        totals.merge(
            catalog.sales().filter(require(col("store_nbr") != 2, lit("unreadable")))
        )
    totals.merge(catalog.sales())
    assert_matches_sql(totals.read(), FAMILY_DAILY_SALES, awkward)


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_job_resumes_without_double_counting(
    spark, sample, tmp_path, after_commit
):
    with interrupt_at_commit(
        "family_daily_sales", version=2, after=after_commit
    ), pytest.raises(InterruptedError):
        family_daily_sales(spark, sample, str(tmp_path))
    assert_matches_sql(
        family_daily_sales(spark, sample, str(tmp_path)), FAMILY_DAILY_SALES, sample
    )


def test_rerun_skips_completed_batches_and_adds_late_arriving_rows(spark, tmp_path):
    on_time_row = (1, august(2), 1, 10, 3.0, None)
    late_row = (2, august(2), 2, 10, 4.0, None)
    output_dir = tmp_path / "output"

    def run_job(*sales):
        input_dir = write_tables(
            tmp_path / "input",
            {"daily_sales": sales, "products": [(10, "Bread", 1, 0, 1.0)]},
        )
        return collect_sorted_rows(
            family_daily_sales(spark, input_dir, str(output_dir))
        )

    assert run_job(on_time_row) == [(august(2), "Bread", 3.0)]
    files_before = set(output_dir.rglob("*"))
    assert run_job(on_time_row) == [(august(2), "Bread", 3.0)]
    assert set(output_dir.rglob("*")) == files_before
    assert run_job(on_time_row, late_row) == [(august(2), "Bread", 7.0)]
    assert run_job() == []


def test_rerun_reflects_corrected_sales_and_families(spark, sample, tmp_path):
    input_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for name in "daily_sales", "sales_feed", "products":
        (input_dir / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")
    updated_products_df = TableCatalog(spark, sample)["products"].withColumn(
        "family", upper("family")
    )
    before = collect_sorted_rows(
        family_daily_sales(spark, str(input_dir), str(output_dir))
    )
    for apply_update in partial(
        upsert_sales_feed, spark, sample, str(input_dir)
    ), partial(store, updated_products_df, f"{input_dir}/products"):
        apply_update()
        after = collect_sorted_rows(
            family_daily_sales(spark, str(input_dir), str(output_dir))
        )
        assert (
            after
            == list(
                map(
                    pytest.approx,
                    collect_sorted_rows(family_daily_sales(spark, str(input_dir))),
                )
            )
            != before
        )
        before = after
    assert not list(output_dir.rglob("counted_cells"))


def test_dedup_state_from_uncommitted_batch_does_not_drop_rows(
    spark, awkward, tmp_path
):
    catalog = TableCatalog(spark, awkward)
    totals = RunningTotals(str(tmp_path), catalog["products"])
    with interrupt_at_commit("totals", version=1), pytest.raises(InterruptedError):
        totals.merge(catalog.sales())
    for condition in ("month(date) = 8", "month(date) <> 8"):
        totals.merge(catalog.sales().filter(condition))
    assert_matches_sql(totals.read(), FAMILY_DAILY_SALES, awkward)


def test_dedup_state_tracks_each_day_of_month_in_one_row(spark, awkward, tmp_path):
    sales_df = spark.createDataFrame(
        [(day, august(day), 1, 10, float(day), None) for day in range(1, 32)],
        SALES_SCHEMA,
    )
    totals = RunningTotals(str(tmp_path), TableCatalog(spark, awkward)["products"])
    for condition in ("id % 2 = 1", "true"):
        totals.merge(sales_df.filter(condition))
    assert collect_sorted_rows(totals.read().filter("unit_sales <> 0")) == [
        (august(day), "Bread", day) for day in range(1, 32)
    ]
    assert VersionedTable(spark, str(tmp_path / "counted_cells")).read().count() == 1
