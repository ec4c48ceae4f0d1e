"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward_tables import build_edge_case_tables
from tests.support import sample_folder, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--all-trees",
        action="store_true",
        help="train every tree model to its full size (slow)",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Use a time zone far from UTC so that a date mishandled as a timestamp shifts to the wrong day.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the data folder with the smallest sample tables."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a data folder with small edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a data folder in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
