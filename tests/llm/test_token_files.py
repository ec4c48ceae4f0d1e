"""Round-trip tests for bit-packed token files against the token IDs from full-text encoding."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from demandcast.llm import tokenizer
from demandcast.llm.bit_packing import TokenReader, TokenWriter, pack, unpack
from demandcast.llm.jobs import token_files
from demandcast.llm.recipe import VOCABULARY, standard_encoder
from demandcast.llm.token_files import read_token_files, write_token_files
from demandcast.llm.tokenizer import TextEncoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, token_ids
from tests.support import collect_sorted_rows, session_settings, interrupt_at_commit


def build_expected_layout(rows, vocabulary=VOCABULARY):
    encoded = token_ids((row[1] for row in rows), 1, vocabulary)
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, encoded)
    ]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_reads_arbitrary_token_ranges(bits):
    rng = np.random.default_rng(bits)
    ids = np.append(rng.integers(2**bits, size=999), 2**bits - 1).astype(np.uint32)
    assert len(pack(ids, bits)) == 125 * bits
    assert unpack(pack(ids, bits), bits, 0, 1000).tolist() == ids.tolist()

    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink, bits, block_tokens=37)
    writer.add(pa.array([-4, 2**62]), ids[:600], np.array([0, 1, 600]))
    writer.add(pa.array([None], pa.int64()), ids[600:], np.array([0, 400]))
    writer.finish()
    reader = TokenReader(pa.BufferReader(sink.getvalue()))
    assert reader.doc_ids.to_pylist() == [-4, 2**62, None]
    assert reader.document(1).tolist() == ids[1:600].tolist()
    for start, stop in [
        (0, 0),
        (1000, 1000),
        (0, 1000),
        *np.sort(rng.integers(1001, size=(50, 2))),
    ]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()


def test_rejects_oversized_ids_and_truncated_files():
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)
    with pytest.raises(ValueError, match="complete"):
        TokenReader(pa.BufferReader(bytes(100)))


def test_per_word_encoding_matches_full_text_encoding_despite_cache_overflow(
    spark, monkeypatch
):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 20)
    encoders = [
        TextEncoder.load(spark, tokenizer_path(VOCABULARY), 1, by_word=flag)
        for flag in (True, False)
    ]
    characters = st.sampled_from("ab's. \n\t ́Σ") | st.characters(codec="utf-8")

    @settings(deadline=None)
    @given(st.lists(st.text(characters), min_size=1))
    def assert_encodings_match(texts):
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        [(_, *per_word_output)], [(_, *full_text_output)] = (
            encoder.encode([batch]) for encoder in encoders
        )
        assert all(map(np.array_equal, per_word_output, full_text_output))

    assert_encodings_match()
    with pytest.raises(ValueError, match="white space"):
        TextEncoder.load(spark, tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)


def test_job_round_trips_all_documents_at_two_bytes_per_token(
    spark, sample, sample_documents, tmp_path
):
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in build_expected_layout(
            collect_sorted_rows(sample_documents)
        )
    ]
    assert collect_sorted_rows(token_files(spark, sample, str(tmp_path))) == expected
    total_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.bin"))
    assert total_bytes == pytest.approx(2 * sum(row[2] for row in expected), rel=0.02)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_edge_case_rows_are_ordered_across_tasks_and_files(
    spark, tmp_path, monkeypatch, vocabulary
):
    monkeypatch.setattr(tokenizer, "_SLICE_BYTES", 500)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(60))]
    rows = [
        *enumerate(texts, start=-5),
        (2**62, "repeated"),
        (2**62, "repeated"),
        (None, "without an id"),
    ]
    encoder = TextEncoder.load(
        spark, tokenizer_path(vocabulary), 1, by_word=vocabulary == VOCABULARY
    )
    path = str(tmp_path / "a folder")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            write_token_files(
                documents(spark, rows[::-1]), path, encoder, file_tokens=300
            ).count()
            > 8
        )
    assert sorted(
        collect_sorted_rows(read_token_files(spark, path)), key=lambda row: row[1]
    ) == build_expected_layout(rows, vocabulary)


def test_only_committed_writes_replace_existing_files(spark, tmp_path):
    docs_df = documents(spark, [(1, "old")])
    encoder = standard_encoder(spark, 1)
    write_token_files(docs_df, str(tmp_path), encoder)
    updated_df = docs_df.withColumn("text", lit("quite new"))
    with interrupt_at_commit("manifest", version=2), pytest.raises(InterruptedError):
        write_token_files(updated_df, str(tmp_path), encoder)
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path))
    ) == build_expected_layout([(1, "old")])
    write_token_files(updated_df, str(tmp_path), encoder)
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path))
    ) == build_expected_layout([(1, "quite new")])
