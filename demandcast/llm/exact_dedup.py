"""Exact deduplication by 128-bit content hash, verified by byte-for-byte comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, sha2, struct, unhex

from demandcast.llm.documents import (
    DOC_KEY,
    add_document_key,
    select_documents_by_key,
    normalize_whitespace,
)
from demandcast.llm.staging import lookup, staged

Hasher = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 digest of ``text``. Crafted collisions are harmless because matches are verified."""
    return unhex(md5(text))


def exact_duplicates(docs: DataFrame, hasher: Hasher = md5_bytes) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are compared after collapsing ASCII whitespace runs to one space, with null treated as empty. Each group
    keeps the document with the smallest id. Repeated rows of one document all count towards ``group_size`` and
    share the same ``kept`` value. The corpus-wide aggregation uses only hashes; texts are compared only when
    their hashes match.
    """
    return _flag_duplicates(docs, hasher).drop(*DOC_KEY)


def drop_exact_duplicates(docs: DataFrame, hasher: Hasher = md5_bytes) -> DataFrame:
    """Deduplicate ``docs``, returning one full row for the kept document of each ``exact_duplicates`` group."""
    return select_documents_by_key(docs, _flag_duplicates(docs, hasher).filter("kept"))


def _flag_duplicates(docs: DataFrame, hasher: Hasher) -> DataFrame:
    def hash_content(df: DataFrame) -> DataFrame:
        normalized = df.select(
            *DOC_KEY, "doc_id", normalize_whitespace(col("text")).alias("content")
        )
        return normalized.withColumn("digest", hasher(col("content")))

    keyed = add_document_key(docs)
    digests = staged(
        hash_content(keyed)
        .withColumn("text_sha256", sha2("content", 256))
        .drop("content"),
        "digests",
    )
    dup_digests = staged(
        digests.groupBy("digest").count().filter("count > 1").select("digest"), "shared"
    )
    candidate_keys = lookup(
        digests.join(dup_digests, "digest", "left_semi").select(DOC_KEY).distinct(),
        "suspects",
    )
    candidates = staged(
        hash_content(keyed.join(candidate_keys, DOC_KEY, "left_semi")), "copies"
    )

    # Including the text in the grouping key separates hash collisions.
    # Partial aggregation still combines duplicates before the shuffle.
    group_key = ["digest", "content"]
    doc_ref = struct(*DOC_KEY, "doc_id")
    groups = staged(
        candidates.groupBy(group_key).agg(
            F.min(doc_ref).alias("first"), count("*").alias("copies")
        ),
        "groups",
    )
    confirmed = staged(
        candidates.join(groups, group_key)
        .select(*DOC_KEY, "first", "copies")
        .distinct(),
        "confirmed",
    )

    canonical_ref = coalesce("first", doc_ref)
    return digests.join(confirmed, DOC_KEY, "left").select(
        *DOC_KEY,
        "doc_id",
        canonical_ref["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical_ref == doc_ref).alias("kept"),
        "text_sha256",
    )
