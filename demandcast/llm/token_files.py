"""Read and write a corpus as bit-packed token files, sorted by ascending ``doc_id``.

Each task attempt writes uniquely named files, and a file is committed only once the versioned ``manifest`` table
lists it. A lost executor or an aborted job therefore leaves the previous output intact, and a rerun replaces it.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from demandcast.llm.batches import to_binary_array, iter_row_ranges
from demandcast.llm.bit_packing import TokenReader, TokenWriter
from demandcast.llm.documents import DOC_KEY, add_document_key
from demandcast.llm.tokenizer import TextEncoder
from demandcast.sources.stored_table import VersionedTable
from demandcast.sources.versions import VersionedFolder

FILE_TOKENS = 1 << 27
_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, encoder: TextEncoder, file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Write every row's token ids under ``path`` and return the manifest: ``file``, ``start`` and ``n_tokens``.

    Null text is encoded as just the end id, duplicate rows are preserved, and null ``doc_id`` values sort last.
    Documents never span files: a task rolls over to a new file soon after the current one reaches ``file_tokens``.
    """
    spark = docs.sparkSession
    sorted_docs = (
        add_document_key(docs)
        .drop("row")
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(DOC_KEY)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_files, VersionedFolder(spark, path).uri(), encoder, file_tokens
    )
    files = sorted_docs.mapInArrow(
        write_partition, "task long, number long, file string, n_tokens long"
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("task", "number")) - col("n_tokens")
    manifest = _manifest(spark, path)
    manifest.replace(files.select("file", start.alias("start"), "n_tokens"))
    return manifest.read()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    files = _manifest(spark, path).read()
    read_partition = partial(_read_files, VersionedFolder(spark, path).uri())
    partitioned_files = files.repartition(max(1, files.count()))
    return partitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _manifest(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, posixpath.join(path, "manifest"))


def _write_files(
    uri: str, encoder: TextEncoder, file_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    encoded_batches = encoder.encode(batches)
    for file_index, first_batch in enumerate(encoded_batches):
        name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.bin"
        fs.create_dir(folder)
        with fs.open_output_stream(posixpath.join(folder, name)) as sink:
            writer = TokenWriter(sink, encoder.bits)
            for batch, ids, offsets in chain([first_batch], encoded_batches):
                writer.add(batch["doc_id"], ids, offsets)
                if writer.n_tokens >= file_tokens:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "task": [partition_id],
                "number": [file_index],
                "file": [name],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(posixpath.join(folder, entry["file"])) as source:
            reader = TokenReader(source)
            for start, end in iter_row_ranges(reader.offsets, _BATCH_TOKENS):
                offsets = reader.offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                        "ids": to_binary_array(
                            reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which is not percent-encoded and may use ``s3a`` for S3."""
    scheme, host, path = re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri).groups()
    if scheme == "file":
        return LocalFileSystem(), path
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return fs, root.rstrip("/") + path
