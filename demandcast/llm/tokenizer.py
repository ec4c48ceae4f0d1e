"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from demandcast.llm.batches import WordBatch, to_list_array, lengths_to_offsets, slices

CACHED_WORDS = 1_500_000
_SLICE_BYTES = 6 << 20
_CALL_BYTES = 64 << 10
_RUN_WORDS = 64
_PLAIN_WORD = r"^\pL*(?:\pL|[A-Za-z][.,])$"
_ID_LISTS = pa.list_(pa.uint32())
_PROBE = "It's  one line,\nand\tanother."
_PROBE_PARTS = ["It's", "one", "line", ",", "and", "another", "."]


def tokenizer_path(name: str) -> str:
    """Resolve ``name`` relative to ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


@dataclass(frozen=True)
class TextEncoder:
    """Encodes each text as token ids, without special tokens, and appends ``end_id``."""

    shared: Broadcast
    end_id: int
    bits: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, *, by_word: bool = False
    ) -> TextEncoder:
        """Load a vocabulary file on the driver and broadcast it to the executors.

        ``by_word`` requires a tokenizer that discards whitespace and splits on whitespace and punctuation. It produces
        the same ids several times faster, because each worker caches the ids of recently seen words.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            _encode(tokenizer, pa.array(texts)).flatten()
            for texts in ([_PROBE], _PROBE_PARTS)
        )
        if by_word and not full_text_ids.equals(per_word_ids):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        bits = max(1, end_id, *tokenizer.get_vocab().values()).bit_length()
        return cls(
            spark.sparkContext.broadcast({"tokenizer": tokenizer, "by_word": by_word}),
            end_id,
            bits,
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column in a task, yielding each batch slice with its token ids and per-text offsets."""
        # Spark already runs one task per core, so the library's own threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse their copy of a broadcast value across tasks, so a word cache stored in it persists too.
        worker_state = self.shared.value
        if worker_state["by_word"] and "cache" not in worker_state:
            worker_state["cache"] = _WordCache(worker_state["tokenizer"])
        for batch in slices(batches, size=_SLICE_BYTES):
            if worker_state["by_word"]:
                words = WordBatch.of(batch["text"])
                ids = worker_state["cache"].encode(words.vocabulary).take(words.codes)
                offsets = ids.offsets.to_numpy()[words.offsets]
            else:
                ids = _encode(worker_state["tokenizer"], batch["text"])
                offsets = ids.offsets.to_numpy()
            yield batch, np.insert(
                ids.flatten().to_numpy(), offsets[1:], self.end_id
            ), lengths_to_offsets(np.diff(offsets) + 1)


class _WordCache:
    """An LRU cache mapping words to token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._closing_ids = np.array(
            [
                vocabulary[token]
                for token in vocabulary
                if suffix and token.endswith(suffix)
            ]
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word and update the cache. ``words`` must be distinct."""
        words = words.cast(pa.string())
        input_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_positions >= 0)
        take_indices = np.full(len(words), -1)
        take_indices[input_positions[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids.take(hits), self._encode_new(words.take(misses))]
        ).take(take_indices)

        is_unused = pa.array(input_positions < 0)
        self._words = pa.concat_arrays([words, self._words.filter(is_unused)])
        self._ids = pa.concat_arrays([ids, self._ids.filter(is_unused)])
        capacity = min(
            CACHED_WORDS,
            np.searchsorted(self._ids.offsets.to_numpy()[1:], 8 * CACHED_WORDS),
        )
        self._words, self._ids = self._words[:capacity], self._ids[:capacity]
        return ids

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._encode_plain(words.filter(is_plain)),
            _encode(self._tokenizer, words.filter(~is_plain)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode the words as space-joined text, which is faster, then split the ids at end-of-word tokens.

        Each word yields at least one such token, and trailing punctuation another, so a matching total implies that
        every per-word count matches. Otherwise, fall back to encoding the words individually.
        """
        if len(words) and len(self._closing_ids):
            word_groups = to_list_array(
                words, np.append(np.arange(0, len(words), _RUN_WORDS), len(words))
            )
            ids = _encode(self._tokenizer, pc.binary_join(word_groups, " ")).flatten()
            boundaries = np.append(
                0, np.flatnonzero(np.isin(ids, self._closing_ids)) + 1
            )
            boundary_indices = lengths_to_offsets(
                1
                + pc.match_substring_regex(words, "[.,]$").to_numpy(
                    zero_copy_only=False
                )
            )
            if boundary_indices[-1] == len(boundaries) - 1:
                return to_list_array(ids, boundaries[boundary_indices])
        return _encode(self._tokenizer, words)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    parts = [pa.array([], _ID_LISTS)]
    for batch in slices([pa.record_batch({"text": texts})], size=_CALL_BYTES):
        strings = batch["text"].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        parts.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
    return pa.concat_arrays(parts)
