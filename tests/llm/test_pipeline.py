"""End-to-end pipeline test on synthetic data, and empty-input tests for every job."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from demandcast.llm import jobs
from demandcast.sources.versions import current_paths
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    token_ids,
)

FOOTER = generate_text(-1, 40)


def write_corpus(spark, data_dir, rows, labels):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs_df


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_documents")
    write_corpus(spark, data_dir, [], [])
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # "zork" is a placeholder for a toxic word.
    bodies = {
        n: generate_text(n + 10, 60) + " you zork" * (n % 5 == 4) for n in range(300)
    }
    rows = [
        (n, f"{body}\n{replace_words(FOOTER, [n % 40])}", f"source {n % 3}")
        for n, body in bodies.items()
    ]
    duplicate_row = (1000, rows[0][1], "source 0")
    rewrapped_row = (1001, bodies[1].replace(" ", "\n", 30), "source 1")
    edge_case_rows = [
        (2000 + n, text, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        if text != "ONE"
    ] + [(None, "no id", None)]
    labels = [(n, int(n % 5 == 4)) for n in range(200)]
    docs_df = write_corpus(
        spark,
        tmp_path,
        [*rows, duplicate_row, rewrapped_row, *edge_case_rows, rows[2]],
        labels,
    )

    segments = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages")
    ).collect()
    stage_paths = [
        current_paths(spark, str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    stage_dfs = [spark.read.parquet(*paths) for paths in stage_paths]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    non_toxic_rows, line_deduped_rows, near_deduped_rows, mixture_rows = (
        df.collect() for df in stage_dfs
    )

    clean_id_counts = Counter(
        [*(n for n in bodies if n % 5 != 4), *(row[0] for row in edge_case_rows)]
    )
    assert Counter(row.doc_id for row in non_toxic_rows) == clean_id_counts + Counter(
        [1000, 1001, 2]
    )
    assert Counter(
        row.doc_id for row in line_deduped_rows
    ) == clean_id_counts + Counter([1001, 2])
    assert Counter(row.doc_id for row in near_deduped_rows) == clean_id_counts
    for row in near_deduped_rows:
        if row.doc_id in bodies:
            assert (row.text, row.n_chars) == (
                text := bodies[row.doc_id] if row.doc_id else rows[0][1],
                len(text),
            )
    assert (
        set(mixture_rows) <= set(near_deduped_rows)
        and max(Counter(mixture_rows).values()) == 2
    )

    packed_token_counts = Counter()
    for segment in segments:
        packed_token_counts[segment.doc_id] += segment.length
    encoded = token_ids((row.text for row in mixture_rows), 2)
    assert packed_token_counts == Counter(
        row.doc_id for row, ids in zip(mixture_rows, encoded) for _ in ids
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.mixture_plan,
        jobs.toxicity_scores,
        jobs.token_files,
        jobs.near_duplicate_groups,
        jobs.document_fingerprints,
        jobs.personal_data,
        jobs.exact_duplicate_groups,
        jobs.training_windows,
        jobs.deduplicated_lines,
        jobs.repeated_passages,
    ],
)
def test_empty_input_returns_no_rows(spark, no_documents, job):
    assert job(spark, no_documents).collect() == []
