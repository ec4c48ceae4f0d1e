"""Row numbering, ordered splits and top-N selection without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from demandcast.periods import TRAIN, VALIDATION
from demandcast.workspace import broadcast_if_small, checkpoint, repartition_by_keys


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order_by``, and ``out_of``, the size of the row's group.

    Like ``row_number``, but scales to any group size: the range sort distributes even one group across all tasks.
    """
    return number_rows_in_stored_order(
        df.orderBy(*within, *order_by), spark_partition_id(), within
    )


def number_rows_in_stored_order(
    df: DataFrame, chunk: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` and ``out_of`` using the existing row order.

    ``chunk`` identifies a contiguous run of rows, such as a partition or a file. Chunks are numbered in
    ascending order, and only their sizes are shuffled. Checkpointing pins the row order, so a retried
    task sees the same sequence that was counted.
    """
    helper_columns = {
        "_group": struct(lit(0), *within),
        "_chunk": chunk,
        "_sequence": monotonically_increasing_id(),
    }
    indexed = checkpoint(df.withColumns(helper_columns))
    chunks = indexed.groupBy("_group", "_chunk").agg(
        F.count("*").alias("size"), F.max("_sequence").alias("last")
    )
    group_window = Window.partitionBy("_group")
    offsets = chunks.select(
        "_group",
        "_chunk",
        (F.sum("size").over(group_window.orderBy("_chunk")) - col("last")).alias(
            "_shift"
        ),
        F.sum("size").over(group_window).alias("out_of"),
    )
    joined = indexed.join(broadcast_if_small(offsets), ["_group", "_chunk"])
    return joined.select(
        *df.columns, (col("_sequence") + col("_shift")).alias("position"), "out_of"
    )


def split_in_order(
    df: DataFrame, order_by: Sequence[str], train_fraction: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Add ``position`` and ``role``, assigning the first ``train_fraction`` of rows (rounded down) to training."""
    is_train = (
        col("position") * train_fraction.denominator
        <= col("out_of") * train_fraction.numerator
    )
    return (
        number_rows(df, order_by)
        .withColumn("role", when(is_train, TRAIN).otherwise(VALIDATION))
        .drop("out_of")
    )


def take_first_rows(
    df: DataFrame, key: Sequence[str], count: int, *, descending: bool = False
) -> DataFrame:
    """Return the first ``count`` rows, sorted and deduplicated by a non-null ``key``, with their ``position``.

    The result must fall within the first ``count`` distinct values of the leading key column, so only
    those rows are deduplicated (in bounded-size partitions) and sorted.
    """
    direction = desc if descending else asc
    first_values = (
        df.select(key[0]).distinct().orderBy(direction(key[0])).limit(count).collect()
    )
    candidates = df.filter(col(key[0]).isin([row[0] for row in first_values]))
    top = (
        repartition_by_keys(candidates, key, candidates.count())
        .dropDuplicates(list(key))
        .orderBy(*map(direction, key))
        .limit(count)
    )
    record = struct(*key, *(name for name in df.columns if name not in key))
    ordered = top.agg(
        sort_array(collect_list(record), asc=not descending).alias("records")
    )
    numbered = ordered.select(posexplode("records").alias("offset", "record"))
    return numbered.select((col("offset") + 1).alias("position"), "record.*").select(
        "position", *df.columns
    )
