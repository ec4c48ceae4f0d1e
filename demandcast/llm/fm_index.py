"""A compressed FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from demandcast.llm.batches import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._counts = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._counts[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word = positions >> 6
        return self._counts.take(word) + np.bitwise_count(
            self._words.take(word) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A balanced wavelet tree in matrix layout (Claude and Navarro, 2012), least significant bit first."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in range(bits):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol and position, count all smaller symbols plus the equal symbols before that position."""
        for bit, level in enumerate(self._levels):
            n_ones = level.rank(positions)
            positions = np.where(
                symbols >> bit & 1, n_ones + level.zeros, positions - n_ones
            )
        return positions


class CompressedSequence:
    """Alphabet-partitioned wavelet trees (Barbay et al., 2010) that encode smaller symbols in fewer bits.

    One tree stores each symbol's bit length, and one tree per length stores the remaining bits. When symbols are
    numbered by descending frequency, the size approaches the entropy of the sequence.
    """

    def __init__(self, symbols: np.ndarray):
        lengths = _bit_lengths(symbols)
        self._starts = lengths_to_offsets(np.bincount(lengths))
        self._lengths = WaveletTree(lengths, (len(self._starts) - 1).bit_length())
        self._rests = [
            WaveletTree(symbols[lengths == n], n - 1)
            for n in range(len(self._starts) - 1)
        ]

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute ranks as in ``WaveletTree.sorted_rank``. ``positions`` is a 2-D array with one column per symbol."""
        lengths = np.minimum(_bit_lengths(symbols), len(self._rests))
        positions = self._lengths.sorted_rank(lengths, positions)
        for length, (start, tree) in enumerate(zip(self._starts, self._rests)):
            cols = np.flatnonzero(lengths == length)
            if len(cols):
                positions[:, cols] = start + tree.sorted_rank(
                    symbols[cols], positions.take(cols, axis=1) - start
                )
        return positions


class FmIndex:
    """An FM-index for patterns of up to ``depth`` symbols.

    The text must end with the separator 0, which patterns cannot contain. The index stores only the Burrows-Wheeler
    transform and the first position of each repeated substring of length ``depth``.
    """

    def __init__(self, text: np.ndarray, depth: int):
        suffixes, is_group_start = _build_suffix_array(text, depth)
        self._size, self._depth = len(text), depth
        self._transform = CompressedSequence(text[suffixes - 1])
        is_sampled = is_group_start & ~np.append(is_group_start[1:], True)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled].astype(np.int32)

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, least: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each end offset, find the longest suffix of ``query[:end]`` found ``least`` or more times in the text.

        Returns the match lengths, capped at the index depth, and the first suffix array row of each match.
        """
        lengths, rows = np.zeros((2, len(ends)), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in range(1, self._depth + 1):
            positions = ends[active] - length
            bounds = self._transform.sorted_rank(query[positions], bounds)
            matches = np.flatnonzero(
                (bounds[1] - bounds[0] >= least)
                & (positions >= 0)
                & (query[positions] != 0)
            )
            active = active[matches]
            bounds = bounds.take(matches, axis=1)
            lengths[active], rows[active] = length, bounds[0]
        return lengths, rows

    def first_places(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each match's first occurrence, given its suffix array row.

        Only valid for full-depth matches that occur more than once.
        """
        return self._samples[self._sampled.rank(rows)]


def _bit_lengths(symbols: np.ndarray) -> np.ndarray:
    return np.frexp(symbols)[1].astype(np.uint8)


def _build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array sorted by the first ``depth`` symbols, with ties broken by position.

    Also returns a mask marking the start of each group of equal prefixes. Uses prefix doubling: each iteration
    pairs a suffix's rank with the rank at a later offset, extending the sorted prefix to up to twice its length.
    """
    suffixes = np.arange(len(text))
    keys = text.astype(np.int64)
    length = 1
    while True:
        suffixes = suffixes[np.argsort(keys[suffixes], kind="stable")]
        is_group_start = np.diff(keys[suffixes], prepend=-1) != 0
        if length == depth:
            return suffixes, is_group_start
        ranks = np.zeros(len(text) + depth, np.int64)
        ranks[suffixes] = np.cumsum(is_group_start)
        shift = min(length, depth - length)
        keys = ranks[: len(text)] << 32 | ranks[shift : shift + len(text)]
        length = length + shift
