"""Bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All integers are little-endian::

    blocks          BLOCK_TOKENS ids each, LSB first; blocks are byte-aligned and the last may be partial
    block offsets   int64 x (blocks + 1), in bytes
    token offsets   int64 x (documents + 1): number of tokens before each document
    document ids    int64 x documents
    null mask       uint8 x documents: 1 where the document id is null
    footer          "TOKBITS1", bits per id, ids per block, blocks, documents (int64 each)
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from demandcast.llm.batches import lengths_to_offsets

BLOCK_TOKENS = 1 << 14
_MAGIC = b"TOKBITS1"
_FOOTER = "<8s4q"
_FOOTER_SIZE = struct.calcsize(_FOOTER)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids using ``bits`` bits per id."""
    if not 0 < bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids do not fit in {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits].ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Decode the token ids at positions ``[start, stop)`` from bit-packed data."""
    # View the data as overlapping 64-bit words, one per byte offset. Each fully contains any id starting in that byte.
    words = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    return (
        words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64) & ((1 << bits) - 1)
    ).astype(np.uint32)


class TokenWriter:
    """Streaming writer for a token file. Only the index and one partial block are buffered in memory."""

    def __init__(
        self, sink: pa.NativeFile, bits: int, block_tokens: int = BLOCK_TOKENS
    ):
        self._sink = sink
        self._bits = bits
        self._block_tokens = block_tokens
        self._pending = np.empty(0, np.uint32)
        self._block_bytes: list[int] = []
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append a batch of documents, where document ``i`` is ``token_ids[offsets[i]:offsets[i + 1]]``."""
        self._doc_ids += doc_ids.to_pylist()
        self._lengths += np.diff(offsets).tolist()
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_tokens:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and footer."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.array(self._doc_ids, pa.int64())
        for section in (
            lengths_to_offsets(self._block_bytes),
            lengths_to_offsets(self._lengths),
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._sink.write(section.astype("<i8").tobytes())
        self._sink.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        footer_fields = (
            self._bits,
            self._block_tokens,
            len(self._block_bytes),
            len(doc_ids),
        )
        self._sink.write(struct.pack(_FOOTER, _MAGIC, *footer_fields))

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_tokens])
        self._block_bytes.append(self._sink.write(pack(block, self._bits)))


class TokenReader:
    """Random-access reader for a token file. Document ``doc_ids[i]`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_SIZE
        if footer_offset < 0 or source.read_at(len(_MAGIC), footer_offset) != _MAGIC:
            raise ValueError("not a complete token file")
        footer = source.read_at(_FOOTER_SIZE, footer_offset)
        _, self.bits, self._block_tokens, n_blocks, n_docs = struct.unpack(
            _FOOTER, footer
        )
        n_entries = n_blocks + 2 * n_docs + 2
        index_size = 8 * n_entries + n_docs
        index = source.read_at(index_size, footer_offset - index_size)
        entries = np.frombuffer(index, "<i8", n_entries)
        self._blocks, self.offsets, doc_ids = np.split(
            entries, [n_blocks + 1, n_entries - n_docs]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool)[8 * n_entries :]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids {start} to {stop}")
        size = self._block_tokens
        chunks = [np.empty(0, np.uint32)]
        for block in range(start // size, -(-stop // size)):
            byte_start, byte_end = self._blocks[block : block + 2]
            data = self._source.read_at(byte_end - byte_start, byte_start)
            chunks.append(
                unpack(
                    data,
                    self.bits,
                    max(start - block * size, 0),
                    min(stop - block * size, size),
                )
            )
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position ``index`` in the file."""
        return self.tokens(self.offsets[index], self.offsets[index + 1])
