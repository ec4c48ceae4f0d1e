"""Tests for exact deduplication against reference SQL and under forced hash collisions."""

from pyspark.sql.functions import length

from demandcast.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from demandcast.llm.jobs import exact_duplicate_groups
from demandcast.llm.jobs_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_equals_sql, documents
from tests.support import collect_sorted_rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \n b",
    " a b",
    "\n\na b",
    "a b ",
    "a b",
    "A b",
    " ",
]


def test_job_matches_reference_sql(spark, sample, sample_documents):
    assert_equals_sql(
        exact_duplicate_groups(spark, sample), EXACT_DUPLICATE_GROUPS, sample_documents
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(
        spark,
        [
            (20 - index, text)
            for index, text in enumerate(2 * EDGE_CASE_TEXTS + WHITESPACE_VARIANTS)
        ],
    )
    assert_equals_sql(
        exact_duplicates(docs, hasher=lambda text: length(text) % 2),
        EXACT_DUPLICATE_GROUPS,
        docs,
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    docs = documents(
        spark, [(5, "a"), (5, "a"), (None, "a"), (5, "b"), (7, "b"), (None, "c")]
    )
    assert collect_sorted_rows(exact_duplicates(docs).drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 5, 3, False),
        (5, 5, 2, True),
        (5, 5, 3, True),
        (5, 5, 3, True),
        (7, 5, 2, False),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (None, "c"),
        (5, "a"),
        (5, "b"),
    ]
