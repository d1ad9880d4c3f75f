"""Flat array representations of texts and words for vectorized processing within tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

ASCII_WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: Iterable[str]) -> "Texts":
        encoded = [string.encode() for string in strings]
        return cls(
            b"".join(encoded), lengths_to_offsets([len(text) for text in encoded])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased and other characters unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask indicating whether each byte is in `byte_values`."""
        lookup_table = bytes(code in byte_values for code in range(256))
        return np.frombuffer(self.data.translate(lookup_table), bool)


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded words or other terms, stored as indices into a per-block `vocabulary`.

    Text `i` consists of `ids[offsets[i]:offsets[i + 1]]`.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, offsets: np.ndarray) -> "Terms":
        encoded = terms.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> list:
        """Return the vocabulary as a Python list."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: Texts, separators: bytes = ASCII_WHITESPACE) -> Terms:
    """Split texts into words on any of the separator bytes."""
    starts, ends = word_bounds(texts, separators)
    words = binary_array(
        texts.data.translate(None, separators), lengths_to_offsets(ends - starts)
    )
    return Terms.of(words, np.searchsorted(starts, texts.offsets))


def word_bounds(texts: Texts, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each word in `texts.data`."""
    in_word = np.concatenate(([False], ~texts.among(separators), [False]))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_to_segment_ids(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def group_by_segment(
    values: pa.Array, segment_ids: np.ndarray, num_segments: int
) -> pa.ListArray:
    """Group values into one list per segment. `segment_ids` must be sorted in ascending order."""
    offsets = np.searchsorted(segment_ids, np.arange(num_segments + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than hash-based `np.unique` for numbers."""
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
