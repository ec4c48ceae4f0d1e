"""Tests for the files and tables that jobs write. CSV outputs are read back without Spark."""

import csv
import gzip
import math
import re
from pathlib import Path

import pytest

from demandcast.jobs import JOBS
from demandcast.sources.stored_table import VersionedTable
from demandcast.sources.versions import current_paths
from tests.support import connect, collect_sorted_rows, session_settings


def read_parts(output_dir: Path, suffix: str) -> list[dict]:
    part_files = sorted(output_dir.glob("part-*"))
    rows = []
    assert part_files
    for part_file in part_files:
        assert part_file.name.endswith(suffix)
        with (gzip.open if suffix == ".csv.gz" else open)(
            part_file, "rt", newline="", encoding="utf-8"
        ) as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture
def written(spark, tmp_path):
    def read_output(name: str, suffix: str = ".csv.gz") -> list[dict]:
        [output_dir] = current_paths(spark, str(tmp_path / name))
        return read_parts(Path(output_dir), suffix)

    return read_output


@pytest.mark.parametrize(
    ("job", "output", "suffix", "decimals"),
    [
        ("forecast_promo_mean_log", "forecast_promo_mean_log", ".csv.gz", None),
        ("forecast_mean_log", "forecast_mean_log", ".csv.gz", 3),
        ("forecast_median", "forecast_median", ".csv", None),
        ("forecast_known_pairs", "forecast_known_pairs", ".csv.gz", 3),
        ("blend_forecasts", "blend", ".csv.gz", 3),
        ("restore_forecast_units", "restored_forecast", ".csv.gz", 4),
    ],
)
def test_csv_output_matches_latest_forecast(
    spark, sample, awkward, tmp_path, written, job, output, suffix, decimals
):
    JOBS[job](spark, sample, str(tmp_path))
    forecast_rows = collect_sorted_rows(JOBS[job](spark, awkward, str(tmp_path)))
    records = written(output, suffix)
    assert [int(record["id"]) for record in records] == [
        row_id for row_id, _ in forecast_rows
    ]
    for record, (_, unit_sales) in zip(records, forecast_rows):
        if unit_sales is None:
            assert record["unit_sales"] == ""
        elif decimals is None:
            assert float(record["unit_sales"]) == unit_sales
        else:
            assert re.fullmatch(rf"-?\d+\.\d{{{decimals}}}", record["unit_sales"])
            assert float(record["unit_sales"]) == pytest.approx(
                unit_sales, rel=0, abs=0.5001 * 10**-decimals
            )


def test_every_input_id_is_blended_or_rejected(spark, awkward, tmp_path, written):
    blended_ids = {
        row.id
        for row in JOBS["blend_forecasts"](spark, awkward, str(tmp_path)).collect()
    }
    rejected_ids = [
        int(record["id"]) for record in written("blend_rejected_ids", ".csv")
    ]
    input_ids = connect(awkward).sql(
        "SELECT DISTINCT id FROM stored_forecasts WHERE run_name IN ('alpha', 'beta')"
    )
    assert rejected_ids
    assert sorted([*blended_ids, *rejected_ids]) == sorted(
        row_id for row_id, in input_ids.fetchall()
    )


def test_each_run_is_exported_to_its_own_sorted_output(spark, awkward, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_rows = (
            JOBS["export_forecasts"](spark, awkward, str(tmp_path))
            .orderBy("position")
            .collect()
        )
    expected_ids_by_run = {}
    for row in result_rows:
        expected_ids_by_run.setdefault(row.run_name, []).append(row.id)
    [output_dir] = current_paths(spark, str(tmp_path / "exported_forecasts"))
    exported_ids = [
        [int(record["id"]) for record in read_parts(run_dir, ".csv.gz")]
        for run_dir in Path(output_dir).glob("run=*")
    ]
    assert sorted(exported_ids) == sorted(expected_ids_by_run.values())
    assert all(ids == sorted(ids) for ids in exported_ids)


def test_coverage_report_lists_new_and_retired_pairs(spark, awkward, tmp_path, written):
    JOBS["pair_coverage_report"](spark, awkward, str(tmp_path))
    for name in ("new_pairs", "retired_pairs"):
        reported_pairs = sorted(
            (int(record["item_nbr"]), int(record["store_nbr"]))
            for record in written(name, ".csv")
        )
        assert reported_pairs and reported_pairs == collect_sorted_rows(
            JOBS[name](spark, awkward)
        )


def test_one_hot_output_has_row_per_store_and_column_per_indicator(
    spark, awkward, tmp_path, written
):
    indicator_rows = JOBS["one_hot_stores"](spark, awkward, str(tmp_path)).collect()
    records = written("one_hot_stores", ".csv")
    assert len(records) == 5
    assert len({name.lower() for name in records[0]}) == 1 + indicator_rows[0].width
    assert sum(
        value == "true" for record in records for value in record.values()
    ) == len(indicator_rows)


def test_label_encoded_products_are_written(spark, awkward, tmp_path, written):
    encoded_rows = JOBS["label_encode_products"](
        spark, awkward, str(tmp_path)
    ).collect()
    codes_by_item = {
        int(record["item_nbr"]): record["family_code"]
        for record in written("coded_products/coded", ".csv")
    }
    assert codes_by_item == {
        row.item_nbr: "" if row.family_code is None else str(row.family_code)
        for row in encoded_rows
    }


def test_pivot_has_one_column_per_family(spark, awkward, tmp_path):
    families = (
        JOBS["family_sales_pivot"](spark, awkward, str(tmp_path)).first().families
    )
    assert len(
        VersionedTable(spark, str(tmp_path / "family_sales_pivot")).read().columns
    ) == 1 + len(families)


def test_every_non_header_feed_line_is_loaded_or_quarantined(spark, awkward, tmp_path):
    JOBS["ingest_sales_feed"](spark, awkward, str(tmp_path))
    output_dfs = [
        VersionedTable(spark, str(tmp_path / name)).read()
        for name in ("valid_lines", "rejected_lines")
    ]
    expected = connect(awkward).sql(
        "SELECT line_id FROM sales_feed WHERE raw_line IS NULL OR raw_line NOT LIKE 'id,%onpromotion' ORDER BY 1"
    )
    assert (
        sorted(
            row
            for df in output_dfs
            for row in collect_sorted_rows(df.select("line_id"))
        )
        == expected.fetchall()
    )
