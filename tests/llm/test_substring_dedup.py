"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm.fm_index import CompressedSequence, FmIndex
from demandcast.llm.jobs import repeated_passages
from demandcast.llm.jobs_sql import REPEATED_PASSAGES
from demandcast.llm.substring_dedup import SubstringDedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    documents,
    replace_words,
    generate_text,
    words_of,
)
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(texts, window_size):
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        yield len(words), len(removed), sorted(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=200))
def test_compressed_sequence_ranks_match_stable_sort(symbols):
    symbols = np.array(symbols)
    [ranks] = CompressedSequence(symbols).sorted_rank(
        symbols, np.arange(len(symbols))[None]
    )
    assert ranks.tolist() == np.argsort(np.argsort(symbols, kind="stable")).tolist()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80),
    st.lists(st.integers(1, 9), min_size=1),
    st.integers(1, 6),
)
def test_matching_statistics_agree_with_brute_force(text, query, depth):
    ends = np.arange(1, len(query) + 1)
    lengths, _ = FmIndex(np.array([*text, 0]), depth).matching_statistics(
        np.array(query), ends
    )
    for end, length in zip(ends, lengths, strict=True):
        assert length == max(
            n
            for n in range(min(end, depth) + 1)
            if bytes(query[end - n : end]) in bytes(text)
        )


def test_job_matches_reference_sql(spark, sample, sample_documents):
    assert_equals_sql(
        repeated_passages(spark, sample), REPEATED_PASSAGES, sample_documents
    )


@pytest.mark.parametrize(
    "dedup", [SubstringDedup(20, 300, 5), SubstringDedup(50), SubstringDedup(3, 1000)]
)
def test_removes_only_later_occurrences_regardless_of_sharding(spark, dedup):
    rng = random.Random(0)
    passage = generate_text(2, 70)
    variants = [replace_words(passage, rng.sample(range(70), n % 3)) for n in range(30)]
    texts = [
        *(
            f"{generate_text(n + 10, n)} {variant}\n{generate_text(n + 50, 9)}"
            for n, variant in enumerate(variants)
        ),
        *(generate_text(seed, 400, vocabulary=2) for seed in range(10)),
        *(generate_text(3, length) for length in (19, 20, 21)),
        f"{generate_text(4, 55)} between {generate_text(4, 55)}",
        "again " * 21,
        *EDGE_CASE_TEXTS,
        replace_words(EDGE_CASE_TEXTS[-1], range(0, 30_000, 37)),
    ]
    actual = [
        (
            n_words,
            n_removed,
            [index for start, end in removed_spans for index in range(start, end)],
            words_of(text),
        )
        for _, n_words, n_removed, removed_spans, text in collect_sorted_rows(
            dedup.apply(documents(spark, enumerate(texts)))
        )
    ]
    assert actual == list(brute_force_substring_dedup(texts, dedup.window))


def test_handles_duplicate_rows_null_ids_and_whitespace(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, " x\ny a\tb  c\nz\n"),
        (1, "d e f"),
        (2, None),
    ]
    result_df = (
        SubstringDedup(window=3)
        .apply(documents(spark, rows))
        .select("doc_id", "n_removed", "text")
    )
    assert collect_sorted_rows(result_df) == [
        (None, 3, " x\ny z\n"),
        (1, 0, "a b c"),
        (1, 0, "a b c"),
        (1, 0, "d e f"),
        (2, 0, ""),
    ]
