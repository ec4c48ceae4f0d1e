"""Helpers for comparing Spark results with DuckDB, and for building small tables."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.schemas import TABLE_SCHEMAS
from demandcast.sources.versions import VersionedFolder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def august(day: int) -> date:
    """Return the date for the given day of August 2017."""
    return date(2017, 8, day)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to ``data_dir``; those missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write one Parquet file with the schema of an input table."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set Spark configs and unset them on exit. Use only for keys the shared session leaves at their defaults."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def interrupt_at_commit(
    output_name: str, version: int, *, after: bool = False
) -> AbstractContextManager:
    """Interrupt the job just before, or just after, it commits a version of the named output."""
    original_commit = VersionedFolder.commit

    def patched_commit(folder, previous_version, *args):
        should_interrupt = (
            Path(folder.path).name == output_name
            and previous_version.number + 1 == version
        )
        if after or not should_interrupt:
            original_commit(folder, previous_version, *args)
        if should_interrupt:
            raise InterruptedError

    return patch.object(VersionedFolder, "commit", patched_commit)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order and float rounding."""
    actual, expected = result_df.toArrow(), connect(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending") for field in actual.schema if _is_exact(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _is_exact(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))


def _assert_same_values(actual: pa.Array, expected: pa.Array, column_name: str) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{column_name} is null in different rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{column_name} has different lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), column_name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-9,
            atol=1e-9,
            equal_nan=False,
            err_msg=column_name,
        )
    else:
        assert actual.equals(
            expected
        ), f"{column_name} differs:\n{actual.diff(expected)[:1000]}"
