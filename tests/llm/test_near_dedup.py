"""Tests for near-duplicate detection and connected components against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm import stars
from demandcast.llm.components import connected_components
from demandcast.llm.jobs import near_duplicate_groups
from demandcast.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from demandcast.llm.near_dedup import MinHasher, drop_near_duplicates, near_duplicates
from demandcast.llm.stars import LshBanding, similar_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    words_of,
)
from tests.support import collect_sorted_rows


def shingles(text):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
    } - {()}


def test_job_matches_reference_sql(spark, sample, sample_documents):
    assert_equals_sql(
        near_duplicate_groups(spark, sample), NEAR_DUPLICATE_GROUPS, sample_documents
    )


def test_chains_clusters_and_threshold_pairs_match_brute_force(spark):
    rng = random.Random(0)
    chain = [
        replace_words(generate_text(2, 100), range(0, 5 * n_edits, 5))
        for n_edits in range(0, 20, 2)
    ]
    cluster = [
        replace_words(
            generate_text(3, 120), rng.sample(range(120), rng.randrange(8)), n % 3
        )
        for n in range(150)
    ]
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; 16 falls below it.
    threshold_texts = [
        generate_text(4, 22),
        generate_text(4, 19),
        generate_text(5, 22),
        generate_text(5, 18),
    ]
    texts = [
        *chain,
        *cluster,
        *threshold_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é a b",
        "É a b",
    ]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    expected = [
        (index - 50, len(shingle_sets[index]), root - 50, index == root)
        for index, root in enumerate(brute_force_components(shingle_sets, 85))
    ]
    assert (
        collect_sorted_rows(
            near_duplicates(documents(spark, enumerate(texts, start=-50)), 3, 85)
        )
        == expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(6, 200)
    other_text = generate_text(7, 200)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (9, replace_words(text, [50])),
        (3, other_text),
    ]
    docs_df = documents(spark, [*rows, (None, "alone"), (1, ""), (2, None)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_rows(deduped_df)] == [
        (None, "alone"),
        (1, ""),
        (2, None),
        *sorted([rows[0], rows[4]]),
    ]


def test_links_leaves_similar_only_to_each_other_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(stars, "TILE_SIDE", 7)
    rng = random.Random(1)
    hash_pools = [[rng.getrandbits(64) - 2**63 for _ in range(14)] for _ in range(6)]
    shingle_sets = [
        set(rng.sample(rng.choice(hash_pools), rng.randrange(9, 14))) for _ in range(60)
    ]
    rows = [(item_id, [0], list(hashes)) for item_id, hashes in enumerate(shingle_sets)]
    single_bucket_df = spark.createDataFrame(
        rows, "item long, buckets array<long>, content array<long>"
    )
    components_df = similar_components(
        single_bucket_df,
        LshBanding(80, 1, 0.5),
        lambda df: df.select("item", "content"),
    )
    assert collect_sorted_rows(components_df) == [
        (node, root)
        for node, root in enumerate(brute_force_components(shingle_sets, 80))
        if root != node
    ]


def test_connected_components_converges_quickly_on_long_paths(spark, written_plans):
    shuffled_nodes = random.Random(2).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (5000, 5000),
        (1, 0),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == [
        (root + offset, root) for root in (0, 1000) for offset in range(1, 100)
    ]
    assert len(written_plans) <= 2 * 12


@pytest.mark.parametrize("n_words", [4, 40, 4000])
def test_minhash_estimates_jaccard_regardless_of_empty_bins(n_words):
    hasher = MinHasher(shingle_words=1, bands=200, rows=6)
    texts = [
        generate_text(8, n_words),
        generate_text(8, n_words // 2),
        generate_text(9, n_words),
    ]
    full_signature, half_signature, unrelated_signature = hasher.signatures(
        hasher.shingle_sets(pa.array(texts))
    )
    assert np.mean(full_signature == half_signature) == pytest.approx(0.5, abs=0.05)
    assert np.mean(full_signature == unrelated_signature) < 0.01


def test_banding_uses_fewest_bands_for_target_false_negative_rate():
    bands = LshBanding(85, 6, 1e-6).bands
    assert (1 - 0.85**6) ** bands <= 1e-6 < (1 - 0.85**6) ** (bands - 1)
    assert LshBanding(100, 6, 1e-6).bands == 1
    with pytest.raises(ValueError, match="percent"):
        LshBanding(0, 6, 1e-6)
