"""FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000). All queries are vectorized."""

from __future__ import annotations

import numpy as np

from peakcast.llm.texts import counts_to_offsets

TERMINATOR = 0


class BitVector:
    """Bit vector packed into 64-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._blocks))
        self.n_zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & lower_bits_mask
        )


class WaveletTree:
    """Balanced wavelet tree with one bit vector per level, stored as a wavelet matrix (Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range((n_symbols - 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_start = np.zeros(n_symbols, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for shift, level in self._levels:
            positions = self._descend(level, symbols & (1 << shift) != 0, positions)
        return positions - self._leaf_start[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level.at(positions)
            symbols = symbols << 1 | bits
            positions = self._descend(level, bits, positions)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        level: BitVector, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        n_ones = level.rank(positions)
        return np.where(bits, level.n_zeros + n_ones, positions - n_ones)


class FMIndex:
    """Burrows-Wheeler transform of a sequence, with a suffix array sampled every ``sample_rate`` text positions.

    Symbols must be in the range 1 to ``n_symbols - 1``.
    """

    def __init__(
        self, symbols: np.ndarray, n_symbols: int, sample_rate: int = 16
    ) -> None:
        symbols = np.append(symbols, TERMINATOR).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._first_row = counts_to_offsets(np.bincount(symbols, minlength=n_symbols))
        self._transform = WaveletTree(symbols[suffix_array - 1], n_symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the half-open range of rows whose suffixes start with each ``pattern`` slice, using backward search."""
        unknown_prefix_counts = counts_to_offsets(
            np.diff(self._first_row)[pattern] == 0
        )
        ends = starts + lengths
        active = np.flatnonzero(
            unknown_prefix_counts[ends] == unknown_prefix_counts[starts]
        )
        low, high = np.zeros((2, len(starts)), np.int64)
        high[active] = self._first_row[-1]
        n_matched = 0
        while len(
            active := active[
                (lengths[active] > n_matched) & (low[active] < high[active])
            ]
        ):
            n_matched += 1
            symbols = pattern[ends[active] - n_matched]
            ranks = self._transform.rank(symbols, np.stack([low[active], high[active]]))
            low[active], high[active] = self._first_row[symbols] + ranks
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + n_steps
            )
            symbols, ranks = self._transform.read(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            n_steps += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a terminated sequence by prefix doubling, re-sorting only tied suffixes."""
    last_index = len(symbols) - 1
    rank_bits = max(last_index, int(symbols.max())).bit_length()
    suffix_array = np.arange(last_index + 1)
    tied = np.arange(last_index + 1)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys, sort_indices = _sort_with_indices(
            rank[suffixes] << rank_bits
            | rank[np.minimum(suffixes + prefix_length, last_index)],
            2 * rank_bits,
        )
        suffix_array[tied] = suffixes = suffixes[sort_indices]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return suffix_array


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Packing indices in spare bits is much faster than ``argsort``."""
    spare_bits = 63 - key_bits
    if len(keys) >> spare_bits:
        sort_indices = np.argsort(keys)
        return keys[sort_indices], sort_indices
    packed = np.sort(keys << spare_bits | np.arange(len(keys)))
    return packed >> spare_bits, packed & ((1 << spare_bits) - 1)
