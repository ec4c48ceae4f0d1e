"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The block budget is allocated to sources by highest quotient, then to each source's shards in the same way. Each shard
arranges its documents in a ring in seeded order and samples its quota as consecutive blocks from a seeded start block.
As a result, no document repeats until its whole shard has been sampled, and at most two per shard are partly sampled.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from demandcast.llm.apportion import allocate_capped_shares, allocate_sainte_lague
from demandcast.llm.documents import DOC_KEY, add_document_key, word_count
from demandcast.llm.queues import SHARD, SHARD_ROWS, SourceQueues, Weights

# The block size shrinks until the smallest target spans this many blocks, which bounds each source's rounding error.
_MIN_BLOCKS = 200


@dataclass(frozen=True)
class Mixture:
    """Splits a budget of ``scale`` times the corpus word count across sources according to ``weights``.

    Each target is capped at ``max_epochs`` times its source's word count, and the excess is redistributed to the
    other sources. Null is treated as its own source.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_rows: int = SHARD_ROWS
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_words, self.shard_rows) < 1
        ):
            raise ValueError(
                "the scale cannot be negative, and epochs, blocks and shards must be at least 1"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return a deterministic sampling plan with one row per input row.

        The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words sampled),
        ``source`` and ``copies`` (``taken`` rounded to whole documents). Null texts and texts without words are never
        sampled. Duplicate rows count as separate documents.
        """
        return self._plan(docs).drop("row")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each input row repeated according to its ``copies`` in the plan."""
        return (
            self._plan(docs)
            .select("row", explode(array_repeat(lit(0), "copies")))
            .select("row.*")
        )

    def _plan(self, docs: DataFrame) -> DataFrame:
        sized_docs = add_document_key(docs).select(
            *DOC_KEY,
            "doc_id",
            "row.source",
            word_count(col("text")).alias("size"),
            "row",
        )
        queues = SourceQueues.of(sized_docs, self.seed, self.shard_rows)
        totals = queues.totals
        limits = [self.max_epochs * total for total in totals]
        targets = allocate_capped_shares(
            Fraction(self.scale) * sum(totals), queues.weigh(self.weights), limits
        )
        block_size = max(
            1,
            min(
                [
                    self.block_words,
                    *(target // _MIN_BLOCKS for target in targets if target),
                ]
            ),
        )
        blocks_per_source = allocate_sainte_lague(
            targets, round(sum(targets) / block_size)
        )

        def allocate_shard_quotas(shards: pa.Table) -> pa.Table:
            shards = shards.sort_by("shard")
            queue = shards["queue"][0].as_py()
            quotas = allocate_sainte_lague(
                shards["shard_size"].to_pylist(), blocks_per_source[queue]
            )
            return (
                shards.append_column("quota", pa.array(quotas, pa.int64()))
                .append_column("source_size", pa.repeat(totals[queue], len(quotas)))
                .append_column("target", pa.repeat(float(targets[queue]), len(quotas)))
            )

        schema = "queue long, shard long, shard_size long, quota long, source_size long, target double"
        quotas = queues.shards.groupBy("queue").applyInArrow(
            allocate_shard_quotas, schema
        )
        sampled_words = self._taken(block_size)
        copies = coalesce(F.round(try_divide(sampled_words, "size")), lit(0)).cast(
            "int"
        )
        return queues.rows.join(quotas, SHARD).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
            copies.alias("copies"),
            "row",
        )

    def _taken(self, block_size: int) -> Column:
        """Count a document's words within its shard's sampled blocks, including repeats from wraparound."""
        ring_size = greatest("shard_size", lit(1))
        start = (
            pmod(
                xxhash64(lit(self.seed), "source", "shard"),
                ceil(ring_size / block_size),
            )
            * block_size
        )
        end = start + least(col("quota") * block_size, self.max_epochs * ring_size)

        def count_words_before(position: Column) -> Column:
            last_epoch_words = least(
                greatest(position % ring_size - col("offset"), lit(0)), "size"
            )
            return (
                call_function("div", position, ring_size) * col("size")
                + last_epoch_words
            )

        return count_words_before(end) - count_words_before(start)
