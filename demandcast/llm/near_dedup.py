"""Near-duplicate document detection with one-permutation MinHash.

Each word shingle is hashed once into a multi-bin signature (Li, Owen and Zhang, 2012), and empty bins are filled from
non-empty ones by optimal densification (Shrivastava, 2017). Signature bands are hashed to LSH buckets, and ``stars``
builds connected components from the buckets, verifying each edge against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, monotonically_increasing_id, struct

from demandcast.llm.batches import (
    WordBatch,
    to_list_array,
    distinct,
    hash_ngrams,
    lengths_to_offsets,
    mix64,
    slices,
)
from demandcast.llm.components import add_component_root
from demandcast.llm.documents import DOC_KEY, add_document_key, select_documents_by_key
from demandcast.llm.staging import lookup, staged
from demandcast.llm.stars import LshBanding, similar_components

BAND_ROWS = 6
MISS_RATE = 1e-6


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Documents are linked if their word shingle sets, with A-Z lowercased, have a Jaccard similarity of at least
    ``percent``. A text shorter than a shingle yields a single shingle. Null texts and texts without words have no
    shingles and are never linked. Duplicate rows are treated as one document, so they share the same ``kept`` flag.
    """
    return _flag_duplicates(docs, shingle_words, percent).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one full row per ``near_duplicates`` component, taken from its first document."""
    return select_documents_by_key(
        docs, _flag_duplicates(docs, shingle_words, percent).filter("kept")
    )


def _flag_duplicates(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    banding = LshBanding(percent, BAND_ROWS, MISS_RATE)
    hasher = MinHasher(shingle_words, banding.bands, banding.rows)
    texts = add_document_key(docs).drop("row")
    schema = "doc_order long, doc_variant long, doc_id long, n_shingles long, digest binary, buckets array<long>"
    signatures = staged(texts.mapInArrow(hasher.sign, schema), "signatures")

    # Collapse documents with identical shingle sets into one item before grouping by bucket.
    sort_key = struct(*DOC_KEY, "doc_id")
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    items = by_digest.agg(
        F.min(sort_key).alias("first"), first("buckets").alias("buckets")
    )
    items = staged(items.withColumn("item", monotonically_increasing_id()), "sets")

    def fetch_shingle_sets(candidates: DataFrame) -> DataFrame:
        candidate_keys = lookup(
            candidates.select("item", "first.doc_order", "first.doc_variant"),
            "candidates",
        )
        candidate_texts = (
            texts.join(candidate_keys, DOC_KEY)
            .select("item", "text")
            .dropDuplicates(["item"])
        )
        return candidate_texts.mapInArrow(
            hasher.list_shingles, "item long, content array<long>"
        )

    components = add_component_root(
        items.drop("buckets"),
        similar_components(items, banding, fetch_shingle_sets),
        "item",
        "root",
    )
    components = staged(components, "roots")
    canonical_docs = staged(
        components.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )
    labelled = signatures.drop("buckets").join(
        components.join(canonical_docs, "root").select("digest", "leader"),
        "digest",
        "left",
    )
    canonical_key = coalesce("leader", sort_key)
    return labelled.withColumns(
        {"component_id": canonical_key["doc_id"], "kept": canonical_key == sort_key}
    ).drop("digest", "leader")


@dataclass(frozen=True)
class MinHasher:
    """Computes shingle sets, MinHash signatures and LSH buckets on the executors."""

    shingle_words: int
    bands: int
    rows: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each text with the size and 128-bit digest of its shingle set, and one LSH bucket per band."""
        for batch in slices(batches):
            sets = self.shingle_sets(batch["text"])
            signatures = self.signatures(sets).reshape(len(sets), self.bands, self.rows)
            buckets = np.arange(self.bands, dtype=np.uint64)
            for row in range(self.rows):
                buckets = mix64(buckets + signatures[:, :, row])
            offsets = np.arange(len(sets) + 1) * self.bands
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
                )
                .append_column(
                    "buckets", to_list_array(buckets.ravel().view(np.int64), offsets)
                )
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each text with its full shingle set."""
        for batch in slices(batches):
            sets = self.shingle_sets(batch["text"])
            content = to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(hashes) for hashes in sets]),
            )
            yield batch.drop_columns("text").append_column("content", content)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
        words = WordBatch.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingles = hash_ngrams(word_hashes, range(self.shingle_words))
        return [
            (
                distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else hash_ngrams(word_hashes[start:end], range(max(end - start, 1)))
            )
            for start, end in pairwise(words.offsets)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per sorted set with the minimum hash in each equal-width bin. Empty sets yield zeros."""
        n_bins = self.bands * self.rows
        bin_edges = np.arange(n_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_bins
        )
        min_hashes = np.zeros((len(sets), n_bins), np.uint64)
        is_filled = np.ones((len(sets), n_bins), bool)
        for i, hashes in enumerate(sets):
            if len(hashes):
                bin_starts = np.searchsorted(hashes, bin_edges)
                min_hashes[i] = hashes.take(bin_starts, mode="clip")
                is_filled[i] = bin_starts < np.append(bin_starts[1:], len(hashes))

        # Densify: each empty bin follows its own probe sequence, shared by all sets, until it finds a non-empty bin.
        set_idx, empty_bins = np.nonzero(~is_filled)
        for attempt in count(1):
            if not len(set_idx):
                return min_hashes
            probe_bins = (
                mix64(
                    np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)
                )
                % n_bins
            )[empty_bins]
            is_hit = is_filled[set_idx, probe_bins]
            min_hashes[set_idx[is_hit], empty_bins[is_hit]] = min_hashes[
                set_idx[is_hit], probe_bins[is_hit]
            ]
            set_idx = set_idx[~is_hit]
            empty_bins = empty_bins[~is_hit]
