"""An FM-index over a sequence of integer symbols, with vectorized batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is stored level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np


class BitVector:
    """A packed bit vector with constant-time rank queries (number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _bit_mask(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        preceding_bits = self._words[word_indices] & (
            _bit_mask(positions) - np.uint64(1)
        )
        return self._ones_before[word_indices] + np.bitwise_count(preceding_bits)


class WaveletTree:
    """A wavelet tree for symbol rank queries, with one bit vector per bit position.

    Levels run from the least to the most significant bit, so the symbols are stably sorted after
    the last level. A top-down traversal therefore yields the count of all smaller symbols plus the
    symbol's own rank, which is the LF mapping used by the FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols that precede each position.

        If `symbols` is omitted, use the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            is_set = level[positions] if symbols is None else symbols & (1 << bit) != 0
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A substring index over positive symbols that stores neither the input nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_interval == 0
        self._rows = len(terminated)
        self._largest_symbol = terminated.max()
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range of each pattern `symbols[start:start + length]`.

        Runs backward search on all patterns at once, dropping each as soon as its range is empty.
        Non-positive symbols never match.
        """
        ranges = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active = np.flatnonzero(lengths)
        suffix_length = 0
        while len(active):
            suffix_length += 1
            query_symbols = symbols[starts[active] + lengths[active] - suffix_length]
            in_alphabet = (query_symbols > 0) & (query_symbols <= self._largest_symbol)
            new_ranges = (
                self._preceding.sorted_rank(ranges[:, active], query_symbols)
                * in_alphabet
            )
            ranges[:, active] = new_ranges
            active = active[
                (new_ranges[0] < new_ranges[1]) & (lengths[active] > suffix_length)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._is_sampled[rows]
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[active[is_sampled]] = samples + steps
            active = active[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be the only 0.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    prefix_length = 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffix_array[tied_rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        tied_rows = tied_rows.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return suffix_array


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)
