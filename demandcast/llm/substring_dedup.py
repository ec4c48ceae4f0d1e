"""Exact substring deduplication: remove word sequences that occur earlier in the corpus, with one FM-index per shard.

Querying every shard's index with every document would take quadratic time, so the corpus is sharded by content:

1. A window's *anchor* is its minimizer, the smallest hash among its word n-grams, so identical windows share an
   anchor. Consecutive windows with the same anchor form a *passage*, and the anchor is the passage's shard key.
2. A passage whose anchor is unique in the corpus cannot match, and is filtered out. Identical passages are
   deduplicated. Anchors that remain hot keys have their passages split into windows, each sharded by its own hash.
3. Each shard indexes its passages in corpus order and queries the index with those same passages. It emits an
   interval wherever the matching statistic reaches the window length and the match starts earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from demandcast.llm.batches import (
    WordBatch,
    to_list_array,
    hash_ngrams,
    slices,
    segment_indices,
)
from demandcast.llm.documents import DOC_KEY, WORD_PATTERN, add_document_key
from demandcast.llm.fm_index import FmIndex
from demandcast.llm.staging import lookup, staged

_PASSAGE_KEY = [*DOC_KEY, "start"]
_INTERVALS_TYPE = "array<struct<first: int, end: int>>"
_MIN_ANCHOR_WORDS = 8
_ANCHOR_CHOICES = 32
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Each index holds about ``shard_passages`` distinct passages. An anchor with more than ``hot_passages`` passages is
    spread across all shards to avoid skew. Neither setting affects the result.
    """

    window: int = 20
    shard_passages: int = 20_000
    hot_passages: int = 2_000

    def __post_init__(self) -> None:
        if min(self.window, self.shard_passages) < 1:
            raise ValueError("windows and shards cannot be empty")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word intervals and remaining ``text``.

        An earlier occurrence is in a preceding document or starts earlier in the same one. Windows are matched against
        the original input. Retained words keep their trailing whitespace. Null text is treated as empty, and text
        shorter than a window is unchanged. Duplicate rows count as one document and do not match each other.
        """
        texts = add_document_key(docs).drop("row")
        passages = staged(self._shared_passages(texts), "passages")
        distinct_passages = staged(
            _first_occurrences(_with_words(texts, passages)), "distinct"
        )
        hot_anchors = lookup(
            distinct_passages.groupBy("anchor")
            .count()
            .filter(col("count") > self.hot_passages),
            "hot",
        )
        windows = self._single_windows(
            distinct_passages.join(hot_anchors, "anchor", "left_semi")
        )
        distinct_windows = staged(_first_occurrences(windows), "windows")

        matches = self._search_shards(
            distinct_passages.join(hot_anchors, "anchor", "left_anti").unionByName(
                distinct_windows
            )
        )
        intervals = matches.union(
            _duplicate_intervals(passages, distinct_passages)
        ).union(_duplicate_intervals(windows, distinct_windows))
        intervals = staged(
            intervals.groupBy(DOC_KEY).agg(
                collect_set(struct("first", "end")).alias("found")
            ),
            "intervals",
        )
        with_intervals = texts.join(intervals, DOC_KEY, "left").select(
            "doc_id", "text", "found.first", "found.end"
        )
        return with_intervals.mapInArrow(
            _remove_intervals_from_batches,
            f"doc_id long, n_words long, n_removed long, removed {_INTERVALS_TYPE}, text string",
        )

    def _shared_passages(self, texts: DataFrame) -> DataFrame:
        """Return the position, ``length`` and ``anchor`` of each passage whose anchor occurs more than once."""
        schema = "doc_order long, doc_variant long, start int, length int, anchor long"
        passages = staged(
            texts.drop("doc_id").mapInArrow(
                partial(_find_passages, self.window), schema
            ),
            "anchors",
        )
        shared_anchors = staged(
            passages.groupBy("anchor").count().filter("count > 1").select("anchor"),
            "shared",
        )
        return passages.join(shared_anchors, "anchor", "left_semi")

    def _single_windows(self, passages: DataFrame) -> DataFrame:
        """Explode the passages into single-window passages, each anchored by its own hash."""
        words = passages.withColumn("words", split("passage", " "))
        windows = words.withColumn(
            "step", explode(sequence(lit(0), size("words") - self.window))
        )
        passage = array_join(F.slice("words", col("step") + 1, self.window), " ")
        position_cols = {
            "start": col("start") + col("step"),
            "length": lit(self.window),
        }
        return windows.withColumns(
            {**position_cols, "passage": passage, "anchor": xxhash64(passage)}
        )

    def _search_shards(self, passages: DataFrame) -> DataFrame:
        """Shard the passages by anchor and return the word intervals that occur earlier in the same shard."""
        window = self.window
        n_shards = max(1, math.ceil(passages.count() / self.shard_passages))

        def search(shard: pa.Table) -> pa.Table:
            return _find_repeated_intervals(window, shard)

        shards = passages.withColumn(
            "shard", pmod(F.hash("anchor"), n_shards)
        ).repartitionById(n_shards, "shard")
        return shards.groupBy("shard").applyInArrow(
            search, "doc_order long, doc_variant long, first int, end int"
        )


def _with_words(texts: DataFrame, passages: DataFrame) -> DataFrame:
    passages_by_doc = passages.groupBy(DOC_KEY).agg(
        collect_set(struct("start", "length", "anchor")).alias("wanted")
    )
    words = texts.join(passages_by_doc, DOC_KEY).withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    passage = array_join(F.slice("words", col("start") + 1, "length"), " ")
    return words.select(*DOC_KEY, "words", inline("wanted")).withColumn(
        "passage", passage
    )


def _first_occurrences(passages: DataFrame) -> DataFrame:
    """Deduplicate the passages, keeping the earliest position of each."""
    earliest = passages.groupBy("anchor", "passage").agg(
        F.min(struct(*_PASSAGE_KEY)).alias("first")
    )
    return earliest.select("anchor", "passage", "first.*")


def _duplicate_intervals(
    passages: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the word intervals of passages that are exact duplicates of an earlier passage."""
    duplicates = passages.join(first_occurrences, _PASSAGE_KEY, "left_anti")
    return duplicates.select(
        *DOC_KEY,
        col("start").alias("first"),
        (col("start") + col("length")).alias("end"),
    )


def _find_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_candidates = min(max(window - _MIN_ANCHOR_WORDS + 1, 1), _ANCHOR_CHOICES)
    for batch in slices(batches):
        words = WordBatch.of(batch["text"])
        ngram_hashes = hash_ngrams(words.hashes(), range(window - n_candidates + 1))
        # Store each n-gram's offset within the window in the low bits, so the minimum also gives its position.
        high_bits = ngram_hashes - ngram_hashes % _ANCHOR_CHOICES
        n_windows = max(len(ngram_hashes) - n_candidates + 1, 0)
        minimizers = high_bits[:n_windows].copy()
        for offset in range(1, n_candidates):
            np.minimum(
                minimizers,
                high_bits[offset : offset + n_windows] + np.uint64(offset),
                out=minimizers,
            )

        doc_indices, starts = segment_indices(np.maximum(words.counts - window + 1, 0))
        positions = words.offsets[doc_indices] + starts
        anchor_positions = positions + (minimizers[positions] % _ANCHOR_CHOICES).astype(
            np.int64
        )
        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        yield (
            batch.select(DOC_KEY)
            .take(doc_indices[run_starts])
            .append_column("start", pa.array(starts[run_starts], pa.int32()))
            .append_column(
                "length",
                pa.array(
                    np.diff(run_starts, append=len(positions)) + window - 1, pa.int32()
                ),
            )
            .append_column(
                "anchor",
                pa.array(ngram_hashes[anchor_positions[run_starts]].view(np.int64)),
            )
        )


def _find_repeated_intervals(window: int, shard: pa.Table) -> pa.Table:
    """Return the word intervals, keyed by document, whose text occurs earlier in the shard."""
    shard = shard.sort_by([(name, "ascending") for name in _PASSAGE_KEY])
    words = WordBatch.of(shard["passage"].combine_chunks())
    frequency_ranks = (
        np.argsort(np.argsort(-np.bincount(words.codes))).astype(np.int32) + 1
    )
    text = np.insert(frequency_ranks[words.codes], words.offsets[1:], 0)
    index = FmIndex(text, window)

    passage_indices, window_offsets = segment_indices(words.counts - window + 1)
    positions = words.offsets[passage_indices] + passage_indices + window_offsets
    # The query text is itself indexed, so require two occurrences to exclude self-matches.
    lengths, rows = index.matching_statistics(text, positions + window, least=2)
    matches = np.flatnonzero(lengths == window)
    duplicates = matches[index.first_places(rows[matches]) < positions[matches]]

    starts = (shard["start"].to_numpy()[passage_indices] + window_offsets).astype(
        np.int32
    )
    run_starts = duplicates[np.diff(positions[duplicates], prepend=-2) > 1]
    run_ends = duplicates[np.diff(positions[duplicates], append=len(text) + 1) > 1]
    intervals = (
        shard.select(DOC_KEY)
        .take(passage_indices[run_starts])
        .append_column("first", pa.array(starts[run_starts]))
    )
    return intervals.append_column("end", pa.array(starts[run_ends] + window))


def _remove_intervals_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = zip(
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["first"],
            batch["end"],
        )
        n_words, starts, ends, texts = zip(
            *(_remove_intervals_from_text(*row) for row in rows)
        )
        removed = pa.StructArray.from_arrays(
            [np.concatenate(starts), np.concatenate(ends)], ["first", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(
                    [(end - start).sum() for start, end in zip(starts, ends)],
                    pa.int64(),
                ),
                "removed": to_list_array(removed, np.cumsum([0, *map(len, starts)])),
                "text": pa.array(texts, pa.string()),
            }
        )


def _remove_intervals_from_text(
    text: bytes, starts: pa.ListScalar, ends: pa.ListScalar
) -> tuple[int, np.ndarray, np.ndarray, bytes]:
    """Return the original word count, the starts and ends of the merged intervals, and the text with them removed."""
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    if not starts.is_valid:
        return len(word_starts), np.empty(0, np.int32), np.empty(0, np.int32), text
    starts = np.sort(starts.values)
    ends = np.sort(ends.values)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    byte_offsets = np.append(word_starts, len(text))
    retained_ranges = zip([0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)])
    return (
        len(word_starts),
        starts,
        ends,
        b"".join(text[start:end] for start, end in retained_ranges),
    )
