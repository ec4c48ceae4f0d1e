"""Document keys and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Join and sort key for documents. Both columns are non-null, so joins do not need to be null-safe.
DOC_KEY = ["doc_order", "doc_variant"]

_MAX_ID = 2**63 - 1
# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def add_document_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``doc_id`` and non-null ``text``, plus the original row as the struct ``row``."""
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        coalesce(doc_id, lit(_MAX_ID)).alias("doc_order"),
        xxhash64(doc_id, text).alias("doc_variant"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each document whose ``DOC_KEY`` is in ``keys``."""
    unique_docs = add_document_key(docs).select(*DOC_KEY, "row").dropDuplicates(DOC_KEY)
    return unique_docs.join(keys.select(DOC_KEY).distinct(), DOC_KEY).select("row.*")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(text, _IRREGULAR_SPACE, " ")


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
