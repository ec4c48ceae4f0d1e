"""Tests for Lempel-Ziv fingerprints against the exact Jaccard similarity of phrase sets."""

import pytest
from pyspark.sql.functions import col

from demandcast.llm.fingerprints import (
    SIGNATURE_SIZE,
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    extract_lz78_phrases,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows


def test_lz78_extracts_shortest_unseen_phrases():
    assert extract_lz78_phrases("aababcaba😀") == {"a", "ab", "abc", "aba", "😀"}
    assert extract_lz78_phrases("aaaaaaa") == {"a", "aa", "aaa"}
    assert extract_lz78_phrases("") == set()


def test_fingerprints_full_text_of_every_row(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one"),
        (99, long_text + generate_text(2, 3000)),
    ]
    actual = collect_sorted_rows(fingerprint_documents(documents(spark, rows)))
    fingerprints = dict(actual)
    assert len(actual) == len(rows)
    assert all(
        len(fingerprints[doc_id])
        == min(len(extract_lz78_phrases(text or "")), SIGNATURE_SIZE)
        for doc_id, text in rows
    )
    assert fingerprints[None] == fingerprints[3] != fingerprints[4]
    assert fingerprints[99] != fingerprints[EDGE_CASE_TEXTS.index(long_text)]


def test_estimate_jaccard_approximates_exact_similarity(spark):
    text = generate_text(1, 2000)
    exact_pairs = [("", None), ("", "a"), ("abab", "abba"), (text, text)]
    approx_pairs = [
        (text, f"{generate_text(1, n_shared)} {generate_text(2, 2000 - n_shared)}")
        for n_shared in (0, 1000, 1800)
    ]
    pairs_df = spark.createDataFrame(exact_pairs + approx_pairs, "a string, b string")
    actual = [
        row[0]
        for row in pairs_df.select(
            estimate_jaccard(fingerprint(col("a")), fingerprint(col("b")))
        ).collect()
    ]
    assert actual[:4] == [1.0, 0.0, 0.5, 1.0]
    expected = [
        len(extract_lz78_phrases(a) & extract_lz78_phrases(b))
        / len(extract_lz78_phrases(a) | extract_lz78_phrases(b))
        for a, b in approx_pairs
    ]
    assert actual[4:] == sorted(actual[4:]) == pytest.approx(expected, abs=0.08)
