"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from bisect import bisect_left
from itertools import product

import pytest

from demandcast.llm import line_dedup
from demandcast.llm.documents import add_document_key
from demandcast.llm.line_dedup import (
    BANDING,
    _distinct_lines,
    _Shingler,
    dedup_lines,
    drop_repeated_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    words_of,
)
from tests.support import get_executed_plan, collect_sorted_rows, session_settings


def shingles(line):
    return (
        {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        if words_of(line)
        else set()
    )


def brute_force_line_dedup(texts):
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in (text or "").split("\n")
    ]
    roots = brute_force_components([shingles(line) for _, line in lines], 80)
    for doc_id, text in enumerate(texts):
        doc_lines = [
            (line, roots[index] == index)
            for index, (line_doc_id, line) in enumerate(lines)
            if line_doc_id == doc_id
        ]
        kept_lines = [line for line, is_root in doc_lines if is_root]
        yield doc_id, sum(bool(words_of(line)) for line, _ in doc_lines), len(
            doc_lines
        ) - len(kept_lines), text and "\n".join(kept_lines)


def test_keeps_first_line_per_component_without_python_udfs(spark, written_plans):
    rng = random.Random(0)

    def generate_line():
        variant = replace_words(
            generate_text(rng.randrange(12), 40),
            rng.sample(range(40), rng.randrange(5)),
            "é😀",
        )
        return rng.choice(
            [
                variant,
                variant,
                variant,
                "",
                "  ",
                "short",
                "Short",
                generate_text(rng.random(), 9),
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 9)))
        for _ in range(60)
    ] + 2 * EDGE_CASE_TEXTS
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df) == list(brute_force_line_dedup(texts))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        "".join([*written_plans, get_executed_plan(result_df)]),
    )


def test_high_recall_at_threshold_and_no_matches_below(spark):
    # Each document holds a line and a prefix of it with exactly 80% of its shingles, or one shingle fewer.
    cases = list(product((10, 25, 200), (0, 1)))
    rows = []
    for index, (n_shingles, n_below_threshold) in enumerate(500 * cases):
        line = generate_text(index, 50)[: n_shingles + 7]
        rows.append(
            (index, f"{line}\n{line[: n_shingles * 4 // 5 + 7 - n_below_threshold]}")
        )
    removed_counts = [
        row[2] for row in collect_sorted_rows(dedup_lines(documents(spark, rows)))
    ]
    for index, (_, n_below_threshold) in enumerate(cases):
        n_matches = sum(removed_counts[index :: len(cases)])
        assert n_matches == 0 if n_below_threshold else n_matches >= 0.98 * 500


def test_at_most_one_false_negative_in_3000_pairs_at_threshold(spark):
    # Each document holds a line with 100 shingles and a prefix that shares 80 of them.
    lines = [generate_text(seed, 20)[:107] for seed in range(3000)]
    result_df = dedup_lines(
        documents(spark, enumerate(f"{line}\n{line[:87]}" for line in lines))
    )
    assert result_df.where("n_removed = 1").count() >= len(lines) - 1


def test_preserves_duplicate_rows_and_drops_emptied_documents(spark):
    rows = [
        (2, "a\nb\na"),
        (2, "a\nb\na"),
        (None, "b\nc"),
        (3, "b\n\na"),
        (4, None),
        (5, " "),
        (1, "d"),
        (1, "e"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (None, "c"),
        (1, "d"),
        (1, "e"),
        (2, "a\nb"),
        (2, "a\nb"),
        (4, None),
        (5, " "),
    ]
    assert [row[:2] for row in collect_sorted_rows(deduped_df)] == expected


def test_signature_codegen_size_is_bounded(spark, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        _distinct_lines(
            add_document_key(documents(spark, [(1, generate_text(1, 20))])),
            _Shingler(8),
            BANDING,
        ).explain("codegen")
    assert 100_000 < len(capsys.readouterr().out) < 2_000_000


@pytest.mark.parametrize("n_cuts", [1, 63, 72, 130])
def test_count_hashes_below_cuts_matches_binary_search(spark, n_cuts):
    rng = random.Random(n_cuts)
    cuts = [index * 2**32 // n_cuts - 2**31 for index in range(n_cuts)]
    boundary_values = [
        max(cut + offset, -(2**31)) for cut in cuts for offset in (-1, 0, 1)
    ] + [2**31 - 1]
    rows = [sorted(rng.choices(boundary_values, k=32)) for _ in range(50)] + [
        [value] * 32 for value in boundary_values
    ]
    strides_df, count_cols = line_dedup._count_hashes_below_cuts(
        spark.createDataFrame(zip(rows), "hashes array<int>"), n_cuts
    )
    for hashes, *actual in strides_df.select("hashes", *count_cols).collect():
        assert actual == [bisect_left(hashes, cut) for cut in cuts]
