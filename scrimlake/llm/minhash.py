"""Shingling, MinHash signatures, and pairwise comparison of a bounded number of shingle sets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from scrimlake.llm.texts import Texts, sorted_distinct, split_words

# Signature prefilter tolerance in standard deviations. It misses about one true match in a million.
_SIGNATURE_SLACK = 5.2
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """The near-duplicate criteria and the LSH banding parameters used to find candidate pairs.

    A pair with Jaccard similarity s shares no band with probability (1 - s ** rows) ** bands. With
    the defaults, that is 5e-6 at the threshold and 7e-14 at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 40
    rows: int = 6

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows) < 1:
            raise ValueError("Shingles, bands and rows must each number at least one.")
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("The threshold must be from 1 to 100 percent.")

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
        `shingle_words` words produces one shingle of all its words. One with no words has none.
        """
        words = split_words(texts.lowered())
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct()), np.uint64)
        padding = self.shingle_words - 1
        padded = np.insert(hashes[words.ids], np.repeat(words.offsets[1:], padding), 0)
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = _mix64(shingles + padded[offset : offset + len(shingles)])
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [
            sorted_distinct(shingles[a:b].view(np.int64)) for a, b in zip(starts, ends)
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, using `bands * rows` universal multiply-shift hashes."""
        minima = np.full(len(self._multipliers), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].view(np.uint64)
            np.minimum(
                minima,
                np.multiply.outer(batch, self._multipliers).min(axis=0),
                out=minima,
            )
        return (minima >> 32).astype(np.uint32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band. Different bands get different keys."""
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for row in range(self.rows):
            keys = _mix64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        shared = np.count_nonzero(
            first.take(first.searchsorted(second), mode="clip") == second
        )
        return 100 * shared >= self.threshold_percent * (
            len(first) + len(second) - shared
        )

    def spanning_links(
        self,
        labels: np.ndarray,
        signatures: np.ndarray,
        sets: Sequence[np.ndarray],
        num_probes: int,
    ) -> dict[int, int]:
        """Merge the labels of similar sets and map each changed label to its component's minimum.

        The first `num_probes` sets are compared with the rest; with no probes, all pairs are
        compared. Exact similarity is computed only for pairs that have enough matching signature
        values and are not yet in the same component.
        """
        threshold = self.threshold_percent / 100
        num_hashes = self.bands * self.rows
        stddev = math.sqrt(num_hashes * threshold * (1 - threshold))
        min_matches = num_hashes * threshold - _SIGNATURE_SLACK * stddev
        roots = labels.copy()
        for i in range(num_probes or len(sets)):
            start = num_probes or i + 1
            candidates = start + np.flatnonzero(roots[start:] != roots[i])
            match_counts = (signatures[candidates] == signatures[i]).sum(axis=1)
            for j in candidates[match_counts >= min_matches]:
                if roots[j] != roots[i] and self.are_similar(sets[i], sets[j]):
                    lower, higher = sorted(roots[[i, j]])
                    roots[roots == higher] = lower
        changed = roots != labels
        return dict(zip(labels[changed].tolist(), roots[changed].tolist()))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.random.PCG64(0).random_raw(self.bands * self.rows) | 1


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
