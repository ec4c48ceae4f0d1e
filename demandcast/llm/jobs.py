"""Jobs that run each operator on the full ``documents`` table of a directory and return an auditable report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    trim,
)

from demandcast.llm import recipe
from demandcast.llm.documents import read_table, normalize_whitespace
from demandcast.llm.exact_dedup import exact_duplicates
from demandcast.llm.fingerprints import fingerprint_documents
from demandcast.llm.line_dedup import dedup_lines
from demandcast.llm.near_dedup import near_duplicates
from demandcast.llm.packing import assemble_sequences
from demandcast.llm.pii import TERM_KIND, Sanitiser
from demandcast.llm.pii_patterns import BASE_KINDS
from demandcast.llm.substring_dedup import SubstringDedup
from demandcast.llm.token_files import read_token_files, write_token_files
from demandcast.llm.toxicity import fit_toxicity
from demandcast.workspace import resolve_output_path

_FOLDS = 5


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the standard data mixture takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    return recipe.standard_mixture(docs).plan(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)
    scores = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, end_id: int = 1
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read them back to report each document's offset and checksum."""
    path = resolve_output_path(spark, output_dir, "token_files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        recipe.standard_encoder(spark, end_id),
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Group near-duplicates by word shingle similarity and flag the document to keep in each group."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, percent
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lempel-Ziv fingerprint of every document."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask PII and the terms that could reveal it, and report counts and spans per document."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    sanitised = Sanitiser().apply(read_table(spark, data_dir, "documents"))
    return sanitised.select(
        "doc_id",
        *(count_spans(kind.name) for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitised_text"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and flag the document to keep in each group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and report each chunk's position and checksum."""
    return recipe.pack(spark, read_table(spark, data_dir, "documents"), data_dir).drop(
        "ids"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Remove repeated passages and report each document's removed word count and a digest of the remaining text."""
    deduplicated = SubstringDedup(window).apply(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2(trim(normalize_whitespace(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return the padded token ids of each training sequence."""
    return assemble_sequences(
        recipe.pack(spark, read_table(spark, data_dir, "documents"), data_dir)
    )
