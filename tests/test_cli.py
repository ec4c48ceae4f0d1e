"""Tests for the command-line interface."""

import pytest

from demandcast.cli import build_parser, main
from demandcast.jobs import JOBS
from demandcast.sources.stored_table import VersionedTable
from tests.support import august, collect_sorted_rows, write_tables


@pytest.fixture
def tables(tmp_path):
    sales = [(1, august(1), 1, 10, 3.0, False), (2, august(20), 1, 10, 8.0, False)]
    return write_tables(
        tmp_path / "input",
        {"daily_sales": sales, "horizon": [(7, august(25), 1, 10, False)]},
    )


def test_help_lists_all_jobs():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_as_of_date_shifts_validation_windows(spark, tmp_path, tables):
    result_path = str(tmp_path / "folds")
    main(
        [
            "extract_validation_folds",
            "--input",
            tables,
            "--as-of",
            "2017-09-15",
            "--result",
            result_path,
        ]
    )
    assert collect_sorted_rows(
        VersionedTable(spark, result_path).read().select("id", "fold")
    ) == [(1, 1), (2, 2)]
