"""Lempel-Ziv (LZJD) fingerprints that approximate compression-based text similarity (Raff and Nicholas, 2017)."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
    try_divide,
)

from demandcast.llm.batches import to_list_array, distinct, lengths_to_offsets, mix64

SIGNATURE_SIZE = 256


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return the ``doc_id`` and text ``fingerprint`` of each row, without a shuffle."""
    return docs.select("doc_id", fingerprint(col("text"), size).alias("fingerprint"))


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest LZ78 phrase hashes in ascending order, or an empty array for null or empty text."""
    return fingerprint_texts(array(text), size)[0]


def fingerprint_texts(texts: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Compute the ``fingerprint`` of each text in an array. Duplicate texts within a batch are parsed only once."""

    @arrow_udf("array<array<int>>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        cache, signatures = {}, []
        for text in batch.flatten():
            text = text.as_py() or ""
            if (digest := xxhash.xxh3_128_digest(text.encode())) not in cache:
                cache[digest] = _compute_signature(text, size)
            signatures.append(cache[digest])
        return to_list_array(
            pa.array(signatures, pa.list_(pa.int32())),
            lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy()),
        )

    return compute_signatures(texts)


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    The ``size`` smallest hashes of the union (a bottom-k sketch) are a uniform sample of all phrases, and the
    estimate is the fraction of that sample found in both fingerprints. It is exact when the union has at most
    ``size`` phrases. Two empty fingerprints have similarity 1.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(array_intersect(left, right), sample)
    return coalesce(try_divide(F.size(intersection), F.size(sample)), lit(1.0))


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly taking the shortest unseen prefix of the remaining text."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signature(text: str, size: int) -> np.ndarray:
    checksums = np.fromiter(
        map(zlib.crc32, map(str.encode, extract_lz78_phrases(text))), np.uint64
    )
    return distinct(mix64(checksums).astype(np.int32))[:size].copy()
