"""Helpers to union, deduplicate and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, to_json
from pyspark.sql.types import StructType

from demandcast.functions.arrays import array_literal
from demandcast.functions.checks import require


def union_with_label(
    dfs: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union ``dfs``, prepending a ``label_column`` with the key of each row's source DataFrame.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    labelled = (df.select(lit(key).alias(label_column), "*") for key, df in dfs.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove exact duplicates. Fail the job if ``key`` contains a null or conflicting rows share a key."""
    record = struct(*df.columns)
    deduplicated = df.groupBy(*key).agg(
        F.min(record).alias("row"), (F.min(record) == F.max(record)).alias("alike")
    )
    is_valid = reduce(and_, (col(name).isNotNull() for name in key), col("alike"))
    message = concat(lit(f"missing or ambiguous {', '.join(key)}: "), to_json("row"))
    return deduplicated.filter(require(is_valid, message)).select("row.*")


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, retaining ``keep`` and dropping null values."""
    strings = {name: col(name).cast("string") for name in columns}
    entries = (
        struct(lit(name).alias("column_name"), value.alias("value"))
        for name, value in strings.items()
    )
    return df.select(*keep, inline(array(*entries))).filter(col("value").isNotNull())


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of scores) from literals, so reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    literal_rows = array_literal(
        (dict(zip(row_type.names, row)) for row in rows), row_type.simpleString()
    )
    return spark.range(1, numPartitions=1).select(inline(literal_rows))
