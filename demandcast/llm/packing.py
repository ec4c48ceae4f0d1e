"""Pack documents into training windows that each contain the sources in their target proportions.

Source queues are scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In each round, a queue is credited
with its share of a window, emits as many whole tokens as its credit covers, and carries the remainder as its deficit.
The state after any round can be computed from the round number, so each task derives its starting deficits
independently and the output matches that of a single sequential scheduler.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from demandcast.llm.apportion import allocate_sainte_lague
from demandcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    slices,
    segment_indices,
)
from demandcast.llm.documents import DOC_KEY, add_document_key
from demandcast.llm.queues import SHARD_ROWS, SourceQueues, Weights
from demandcast.llm.staging import staged
from demandcast.llm.tokenizer import TextEncoder

WINDOW_TOKENS = 4096
# Credit units per token. Integer credit ensures that all tasks compute exactly the same schedule.
TOKEN_COST = 1 << 16
_PIECES_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class RoundRobinScheduler:
    """Serves queues of ``totals`` tokens in index order, crediting them with ``quanta`` in each round."""

    totals: np.ndarray
    quanta: np.ndarray

    @classmethod
    def sharing(
        cls, window: int, totals: Sequence[int], weights: Sequence[float]
    ) -> RoundRobinScheduler:
        """Build a scheduler that splits one window per round by ``weights``.

        Every quantum is at least 1, so all queues eventually drain.
        """
        quanta = np.array(allocate_sainte_lague(weights, window * TOKEN_COST), np.int64)
        return cls(np.array(totals, np.int64), np.maximum(quanta, 1))

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``rounds`` rounds."""
        total = self.totals[queue]
        return np.minimum(
            np.minimum(rounds, self.round_of(queue, total) + 1)
            * self.quanta[queue]
            // TOKEN_COST,
            total,
        )

    def round_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at ``token_idx``."""
        return ((token_idx + 1) * TOKEN_COST - 1) // self.quanta[queue]

    def turns(
        self, queue: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split ranges of queued tokens at turn boundaries.

        Return each segment's range index, first token index, length and output position.
        """
        first_round = self.round_of(queue, start)
        # A queue credited with less than one token per round skips rounds and emits one token at a time.
        range_idx, step = segment_indices(
            np.minimum(self.round_of(queue, end - 1) - first_round + 1, end - start)
        )
        queue = queue[range_idx]
        token_idx = np.maximum(
            start[range_idx] + step, self.sent(queue, first_round[range_idx] + step)
        )
        rounds = self.round_of(queue, token_idx)
        length = np.minimum(end[range_idx], self.sent(queue, rounds + 1)) - token_idx
        output_pos = token_idx - self.sent(queue, rounds)
        for other_queue in range(len(self.totals)):
            output_pos += self.sent(other_queue, rounds + (other_queue < queue))
        return range_idx, token_idx, length, output_pos


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int = WINDOW_TOKENS,
    weights: Weights | None = None,
    *,
    seed: int = 0,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Tokenize documents and split them into pieces, packed so that every window but the last is full.

    Each piece has ``doc_id``, ``source``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32. ``weights`` default
    to the sources' token counts, which keeps the mixture constant to the end. If a source is exhausted early, the
    others take over its share. Null is treated as its own source, null text encodes to just the end-of-text token,
    and duplicate rows are packed separately.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    stored_type = np.min_scalar_type((1 << encoder.bits) - 1)
    schema = "doc_order long, doc_variant long, doc_id long, source string, size long, ids binary"
    texts = add_document_key(docs).select(
        *DOC_KEY, "doc_id", col("row.source").cast("string").alias("source"), "text"
    )
    encoded = staged(
        texts.mapInArrow(partial(_encode_batches, encoder, stored_type), schema),
        "tokens",
    )
    queues = SourceQueues.of(encoded, seed, shard_rows)
    schedule = RoundRobinScheduler.sharing(
        window,
        queues.totals,
        queues.totals if weights is None else queues.weigh(weights),
    )
    queued = queues.end_to_end().select(
        "doc_id", "source", "queue", "offset", "size", "ids"
    )
    return queued.mapInArrow(
        partial(_split_into_pieces, schedule, window, stored_type), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``ids`` padded to ``window``, ``n_tokens`` and piece ``offsets`` for each window."""

    def concat_and_pad(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sequence_id, parts in zip(batch["sequence_id"], batch["parts"]):
                ids = np.frombuffer(
                    b"".join(parts.values.field("ids").to_pylist()), "<i4"
                )
                yield pa.record_batch(
                    {
                        "sequence_id": [sequence_id],
                        "ids": [
                            np.pad(ids, (0, window - len(ids)), constant_values=pad_id)
                        ],
                        "n_tokens": [len(ids)],
                        "offsets": [parts.values.field("offset").to_numpy()],
                    }
                )

    windows = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return windows.mapInArrow(
        concat_and_pad,
        "sequence_id long, ids array<int>, n_tokens long, offsets array<long>",
    )


def _encode_batches(
    encoder: TextEncoder, stored_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, ids, offsets in encoder.encode(batches):
        with_size = batch.drop_columns("text").append_column(
            "size", pa.array(np.diff(offsets))
        )
        yield with_size.append_column(
            "ids", to_binary_array(ids.astype(stored_type), offsets)
        )


def _split_into_pieces(
    schedule: RoundRobinScheduler,
    window: int,
    stored_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ids"):
        queue, doc_start, doc_size = (
            batch[name].to_numpy() for name in ("queue", "offset", "size")
        )
        doc_idx, token_idx, turn_length, output_pos = schedule.turns(
            queue, doc_start, doc_start + doc_size
        )
        # A turn that crosses a window boundary continues in the next window.
        turn_idx, step = segment_indices(
            (output_pos + turn_length - 1) // window - output_pos // window + 1
        )
        sequence_id = output_pos[turn_idx] // window + step
        piece_starts = np.maximum(output_pos[turn_idx], sequence_id * window)
        piece_lengths = (
            np.minimum((output_pos + turn_length)[turn_idx], (sequence_id + 1) * window)
            - piece_starts
        )
        row_idx = doc_idx[turn_idx]
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), stored_type).astype(
            "<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "source": batch["source"].take(row_idx),
                "start": token_idx[turn_idx]
                - doc_start[row_idx]
                + piece_starts
                - output_pos[turn_idx],
                "length": piece_lengths,
                "doc_tokens": doc_size[row_idx],
                "sequence_id": sequence_id,
                "offset": piece_starts % window,
                "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
            }
        )
