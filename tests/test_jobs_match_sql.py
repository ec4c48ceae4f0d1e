"""Tests that each job with a DuckDB reference query returns the same result as that query."""

from __future__ import annotations

import importlib
import importlib.util
from datetime import date

import pytest

from demandcast.jobs import JOBS
from demandcast.workspace import map_concurrently
from tests.awkward_tables import build_edge_case_tables
from tests.support import assert_matches_sql, write_tables


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, job in JOBS.items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            statements[name] = sql
    return statements


SQL_STATEMENTS = _collect_sql_statements()
STREAMING_JOBS = [name for name in SQL_STATEMENTS if name.startswith("stream_")]


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if name not in STREAMING_JOBS]
)
def test_batch_job_matches_reference_sql(spark, sample, awkward, empty, name):
    def assert_job_matches_sql(input_dir):
        assert_matches_sql(
            JOBS[name](spark, input_dir), SQL_STATEMENTS[name], input_dir
        )

    map_concurrently(spark, assert_job_matches_sql, [sample, awkward, empty])


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_matches_reference_sql(spark, request, name, tables):
    """The edge-case tables are covered, including stream restarts, in ``test_streaming``."""
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, input_dir), SQL_STATEMENTS[name], input_dir)


@pytest.mark.parametrize(
    "name", ["densify_horizon_pairs", "rolling_backtest", "family_daily_sales"]
)
def test_job_matches_reference_sql_with_outlier_dates(spark, tmp_path, name):
    tables = build_edge_case_tables()
    outlier_rows = [
        (-1, date(1017, 8, 1), 1, 10, 2.0, None),
        (-2, date.max, 1, 10, 3.0, True),
    ]
    input_dir = write_tables(
        tmp_path, tables | {"daily_sales": [*tables["daily_sales"], *outlier_rows]}
    )
    assert_matches_sql(JOBS[name](spark, input_dir), SQL_STATEMENTS[name], input_dir)
