"""CSV readers and writers that round-trip strings losslessly and fail fast on malformed lines."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from demandcast.functions.checks import require
from demandcast.functions.dates import date_of_index
from demandcast.sources.schemas import CELL_KEY
from demandcast.sources.versions import VersionedFolder, current_paths

# Quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Strings may span lines, but multiLine makes files unsplittable, so only tables with string columns use it.
# The null sentinel matches no real value, so an unquoted empty field reads as null and a quoted one as "".
_TEXT_OPTIONS = {"multiLine": True, "nullValue": "\x00\uffff"}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    compressed: bool = False,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
    **metadata,
) -> None:
    """Write ``df`` to ``path`` as CSV files with a header, replacing the previous version.

    Gzip files are not splittable, so use ``rows_per_file`` to limit how much a single task must read.
    """
    output = VersionedFolder(df.sparkSession, path)
    previous_version = output.current()
    folder = previous_version.next_folder()
    writer = df.write.options(
        header=True, compression="gzip" if compressed else "none", **_DIALECT
    )
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy(*partition_by).csv(output.locate(folder))
    output.commit(previous_version, [folder], metadata)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, header: bool = True
) -> DataFrame:
    """Read plain or gzip CSV with an explicit schema and ISO dates.

    A malformed line, or a header that differs from the schema, fails the job.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    has_text = any(isinstance(field.dataType, StringType) for field in schema)
    reader = _create_reader(spark, header=header, has_text=has_text).schema(schema)
    return reader.options(enforceSchema=False, dateFormat="yyyy-MM-dd").csv(
        current_paths(spark, path)
    )


def read_cell_csv(
    spark: SparkSession, path: str, schema: str, *, header: bool, day_numbers: bool
) -> DataFrame:
    """Read sales or horizon CSV, parsing ``date`` as a day index if ``day_numbers`` is set, else as an ISO date.

    A line with a null id, date, store or item fails the job. NaN unit sales are converted to null.
    """
    read_schema = StructType.fromDDL(schema)
    if day_numbers:
        read_schema = StructType(
            [
                StructField("date", IntegerType()) if field.name == "date" else field
                for field in read_schema
            ]
        )
    df = read_csv(spark, path, read_schema, header=header)
    has_required_keys = reduce(
        and_, (col(name).isNotNull() for name in ("id", *CELL_KEY))
    )
    df = df.filter(
        require(
            has_required_keys,
            lit(f"a line in {path} lacks its id, date, store or item"),
        )
    )
    if "unit_sales" in df.columns:
        df = df.withColumn("unit_sales", nanvl("unit_sales", lit(None)))
    return df.withColumn("date", date_of_index("date")) if day_numbers else df


def read_csv_by_name(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of ``schema`` by header name, in any order. Extra columns are ignored."""
    target_schema = StructType.fromDDL(schema)
    header = _read_header(spark, path)
    if missing := [name for name in target_schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    fields = [
        (
            target_schema[name]
            if name in target_schema.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    return read_csv(spark, path, StructType(fields)).select(target_schema.names)


def read_csv_inferred(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read CSV with schema inference. ``text_columns`` are read as strings even if they look numeric."""
    inferred_schema = (
        _create_reader(spark).csv(current_paths(spark, path), inferSchema=True).schema
    )
    fields = [
        StructField(field.name, StringType()) if field.name in text_columns else field
        for field in inferred_schema
    ]
    return read_csv(spark, path, StructType(fields))


def read_indicator_csv(spark: SparkSession, path: str, key_column: str) -> DataFrame:
    """Read a one-hot table, deriving the schema from its header. All columns except ``key_column`` are boolean."""
    fields = [
        StructField(name, LongType() if name == key_column else BooleanType())
        for name in _read_header(spark, path)
    ]
    return read_csv(spark, path, StructType(fields))


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return _create_reader(spark).csv(current_paths(spark, path)).columns


def _create_reader(
    spark: SparkSession, *, header: bool = True, has_text: bool = True
) -> DataFrameReader:
    return spark.read.options(
        header=header,
        mode="FAILFAST",
        **_DIALECT,
        **(_TEXT_OPTIONS if has_text else {}),
    )
