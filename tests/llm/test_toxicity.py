"""Tests for the toxicity classifier against the published FTRL update rule and held-out data."""

import math
import zlib

import numpy as np
import pytest

from demandcast.llm.documents import read_table
from demandcast.llm.jobs import toxicity_scores
from demandcast.llm.toxicity import PRIOR_LOGIT, FtrlLearner, fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows, sample_folder

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxicity_example(doc_id):
    """Generate a synthetic text. Toxic texts contain "zork <any word> blip"; clean texts reverse that order."""
    first, last = ("Zork", "blip!") if doc_id % 4 == 0 else ("blip!", "Zork")
    return f"{generate_text(doc_id, 20, 300)} {first} {generate_text(-doc_id, 1)} {last} {generate_text(doc_id + 0.5, 20, 300)}"


def test_ftrl_learner_matches_published_update_rule():
    alpha, beta, l1, l2 = 0.5, 1.0, 0.3, 0.1
    features = [0.5, 0.0, 0.5, 1.0]
    z = [0.0] * 4
    n = [0.0] * 4

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i])) / ((beta + n[i] ** 0.5) / alpha + l2)
        )

    for _ in range(6):
        weights = [compute_weight(i) for i in range(4)]
        error = 1 / (1 + math.exp(-PRIOR_LOGIT - np.dot(weights, features))) - 1
        for i, gradient in enumerate(error * value for value in features):
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / alpha * weights[i]
            )
            n[i] += gradient**2
    fitted_weights = FtrlLearner(alpha, beta, l1, l2, epochs=6).fit(
        [(np.array([0, 2]), 0.5)], np.array([1]), bias=3, seed=0
    )
    assert fitted_weights == pytest.approx(
        [compute_weight(i) for i in range(4)], abs=1e-5
    )


def test_shard_averaged_model_learns_skip_gram_with_sparse_weights(spark):
    rows = [(doc_id, make_toxicity_example(doc_id)) for doc_id in range(1200)]
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1000)], LABELS_SCHEMA
    )
    model = fit_toxicity(docs_df, labels_df, max_examples=900, shard_examples=300)
    assert len(model.indices) < 1500
    non_toxic_df = model.drop_toxic(docs_df.where("doc_id >= 1000"))
    assert collect_sorted_rows(non_toxic_df) == collect_sorted_rows(
        docs_df.where("doc_id >= 1000 AND doc_id % 4 > 0")
    )

    refitted_model = fit_toxicity(
        documents(spark, 2 * rows[::-1], partitions=5),
        labels_df,
        max_examples=900,
        shard_examples=300,
    )
    assert dict(zip(refitted_model.indices, refitted_model.weights)) == pytest.approx(
        dict(zip(model.indices, model.weights))
    )


def test_ranks_held_out_documents_accurately_without_label_leakage(spark, tmp_path):
    data_dir = sample_folder("sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scores = (
        toxicity_scores(spark, data_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels_df.toPandas())
    toxic, clean = (held_out[held_out.toxic == label] for label in (1, 0))
    assert np.mean(toxic.score.to_numpy()[:, None] > clean.score.to_numpy()) > 0.97
    assert toxic.predicted.mean() > 0.8 and clean.predicted.mean() < 0.01

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scores)
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 0), (1, None), (None, 1), (99, 1), (10, 0)]]
)
def test_scoring_handles_edge_case_rows_and_labels(spark, labels):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")])
    scores = (
        fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 < score < 0.5 for _, score in scores)
