"""The standard pipeline from raw documents to packed training sequences.

Each stage takes the session, the previous stage's documents and the corpus directory. All stages except packing
preserve the input columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from demandcast.llm.documents import read_table
from demandcast.llm.line_dedup import drop_repeated_lines
from demandcast.llm.mixing import Mixture
from demandcast.llm.near_dedup import drop_near_duplicates
from demandcast.llm.packing import pack_documents
from demandcast.llm.queues import count_sources
from demandcast.llm.staging import materialize_parquet
from demandcast.llm.tokenizer import TextEncoder, tokenizer_path
from demandcast.llm.toxicity import fit_toxicity
from demandcast.sources.versions import VersionedFolder
from demandcast.workspace import resolve_output_path

VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)

StageFn = Callable[[SparkSession, DataFrame, str], DataFrame]


def standard_encoder(spark: SparkSession, end_id: int) -> TextEncoder:
    """Load an encoder for the standard vocabulary in ``TOKENIZER_DIR``."""
    return TextEncoder.load(spark, tokenizer_path(VOCABULARY), end_id, by_word=True)


def standard_mixture(docs: DataFrame) -> Mixture:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sorted sources, targeting 150% of the words in at most two epochs."""
    return Mixture(
        dict(zip(count_sources(docs), cycle(SOURCE_WEIGHTS))), scale=1.5, max_epochs=2
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a classifier on the ``labels`` table in ``data_dir`` and drop the documents it flags as toxic."""
    return fit_toxicity(docs, read_table(spark, data_dir, "labels")).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines (keeping the first), drop documents with no lines left, and recompute ``n_chars``."""
    cleaned = drop_repeated_lines(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity over five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample whole documents to match the standard source weights."""
    return standard_mixture(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into evenly mixed sequences and return each chunk with a checksum of its token ids."""
    chunks = pack_documents(docs, standard_encoder(spark, PACKING_END_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, StageFn]],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply ``stages`` to the ``documents`` table in ``data_dir``, materializing each result as Parquet for the next.

    Each output is versioned under its stage name, so a rerun replaces it atomically.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        output = VersionedFolder(spark, resolve_output_path(spark, output_dir, name))
        previous = output.current()
        folder = previous.next_folder()
        docs = materialize_parquet(stage(spark, docs, data_dir), output.locate(folder))
        output.commit(previous, [folder], {})
    return docs
