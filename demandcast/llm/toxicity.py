"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013), whose L1 penalty leaves most weights at exactly zero.
Shards of the training set are fitted in parallel and their weights averaged (Mann et al., 2009).
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from demandcast.llm.batches import (
    WordBatch,
    distinct,
    hash_ngrams,
    slices,
    hash_strings,
)
from demandcast.llm.documents import DOC_KEY, add_document_key
from demandcast.llm.staging import lookup

# Prior log-odds of toxicity, chosen so that a model with no training examples rejects nothing.
PRIOR_LOGIT = -2.0


@dataclass(frozen=True)
class HashedFeatures:
    """Extracts hashed text features. Words are lowercased and stripped of leading and trailing punctuation.

    Each entry of ``grams`` lists word offsets: ``(0, 1)`` is a bigram and ``(0, 2)`` is a skip-gram. ``stems`` lists
    word prefix lengths, which help the model generalize to other forms of a word.
    """

    grams: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stems: tuple[int, ...] = (3, 4, 5, 6, 7)
    bits: int = 22
    short_words: int = 100

    @property
    def bias(self) -> int:
        """The index of the bias term, which comes after all hashed features."""
        return 1 << self.bits

    def extract(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, float]]:
        """Yield each text's distinct feature indices and their shared value, which is scaled down for long texts."""
        for batch in slices([pa.record_batch({"text": texts})]):
            words = WordBatch.of(batch["text"])
            vocabulary = pc.utf8_trim(
                pc.utf8_lower(words.vocabulary), string.punctuation
            )
            hashes = hash_strings(vocabulary)[words.codes]
            feature_groups = [
                (hash_ngrams(hashes, offsets), offsets[-1]) for offsets in self.grams
            ]
            feature_groups += [
                (
                    hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, n))[
                        words.codes
                    ],
                    0,
                )
                for n in self.stems
            ]
            feature_groups = [
                ((hashed >> (64 - self.bits)).astype(np.int32), max_offset)
                for hashed, max_offset in feature_groups
            ]
            for start, end in pairwise(words.offsets):
                indices = np.concatenate(
                    [
                        hashed[start : max(start, end - max_offset)]
                        for hashed, max_offset in feature_groups
                    ]
                )
                yield distinct(indices), math.sqrt(
                    self.short_words / max(end - start, self.short_words)
                )


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL-proximal optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 4

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, float]],
        labels: np.ndarray,
        bias: int,
        seed: int,
    ) -> np.ndarray:
        """Train for ``epochs`` passes, shuffled using ``seed``, and return the weights of indices 0 through ``bias``."""
        z, squared_grad_sums = np.zeros((2, bias + 1), np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                indices, value = examples[example_index]
                values = np.append(
                    np.full(len(indices), value, np.float32), np.float32(1)
                )
                indices = np.append(indices, bias)
                active_z = z[indices]
                old_sums = squared_grad_sums[indices]
                weights = self.weights(active_z, old_sums)
                gradient = (
                    np.float32(_probability(weights @ values) - labels[example_index])
                    * values
                )
                squared_grad_sums[indices] = new_sums = old_sums + gradient**2
                z[indices] = (
                    active_z
                    + gradient
                    - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
                )
        return self.weights(z, squared_grad_sums)

    def weights(self, z: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        """Return the closed-form weights, which are zero wherever the gradient accumulator has ``abs(z) <= l1``."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of non-zero ``weights`` and their ``indices``: at most one per hash bucket, typically a few thousand."""

    features: HashedFeatures
    indices: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1, based only on its text.

        Null and empty texts are scored on the bias alone.
        """
        return self._scored(docs).select("doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their original columns."""
        return self._scored(docs).filter(col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        features = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.indices, self.weights)
        )

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(features.bias + 1, np.float32)
            np.put(weights, *broadcast_weights.value)
            for texts in batches:
                margins = [
                    weights[indices].sum() * value
                    for indices, value in features.extract(texts)
                ]
                yield pa.array(
                    _probability(np.array(margins, np.float64) + weights[-1])
                )

        return add_document_key(docs).withColumn("score", score("text"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    learner: FtrlLearner = FtrlLearner(),
    *,
    max_examples: int = 100_000,
    shard_examples: int = 6_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict the ``toxic`` column (0 or 1) of ``labels`` from document text, joined on ``doc_id``.

    At most ``max_examples`` labels are sampled, using ``seed``. Null labels and labels with no matching document are
    ignored, a document with conflicting labels is treated as toxic, and duplicate rows count as one example.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    seeded_hash = xxhash64("doc_id", lit(seed))
    sample = lookup(
        doc_labels.orderBy(seeded_hash, "doc_id").limit(max_examples), "labels"
    )
    n_shards = max(1, math.ceil(sample.count() / shard_examples))
    examples = (
        add_document_key(docs)
        .join(sample, "doc_id")
        .select(pmod(seeded_hash, n_shards).alias("shard"), *DOC_KEY, "text", "toxic")
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        # Sort by document key so the weights do not depend on input row order.
        order = pc.sort_indices(
            shard, [(name, "ascending") for name in DOC_KEY]
        ).to_numpy()
        feature_vectors = [
            example
            for texts in shard["text"].chunks
            for example in features.extract(texts)
        ]
        weights = learner.fit(
            [feature_vectors[row] for row in order],
            shard["toxic"].to_numpy()[order],
            features.bias,
            seed,
        )
        indices = np.append(np.flatnonzero(weights[:-1]), features.bias)
        counts = np.full(len(indices), len(order))
        return pa.table(
            {"index": indices, "weight": weights[indices] * counts, "examples": counts}
        )

    shards = (
        examples.dropDuplicates(DOC_KEY)
        .repartition(n_shards * 4, "shard")
        .groupBy("shard")
    )
    shard_weights = shards.applyInArrow(
        fit_shard, "index long, weight double, examples long"
    )
    sums = shard_weights.groupBy("index").sum("weight", "examples").toArrow()
    indices, weights, counts = (column.to_numpy() for column in sums.columns)
    # Every shard emits its bias term, so the maximum count is the total number of examples.
    return ToxicityModel(
        features, indices, (weights / counts.max(initial=1)).astype(np.float32)
    )


def _probability(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((margin + PRIOR_LOGIT) / 2)
