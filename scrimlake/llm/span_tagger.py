"""Train a character-level span tagger and run inference on full texts."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scrimlake.llm.adam import Adam
from scrimlake.llm.lstm_crf import LstmCrf, decode_windows
from scrimlake.llm.texts import (
    Texts,
    expand_ranges,
    lengths_to_offsets,
    positions_to_segment_ids,
)

# Only a window's core is tagged. Its margins overlap the adjacent cores and provide context.
CORE_CHARS, MARGIN_CHARS = 336, 24

_WINDOW_BATCH_SIZE = 512
_EMBEDDING_DIM = 7
_CROP_CHARS, _CROPS_PER_STEP = 96, 48
_LEARNING_RATE = 0.03
_GRADIENT_CLIP_THRESHOLD = 5.0 * _CROPS_PER_STEP

# Each ASCII character has its own symbol, and all others share one. Texts are padded with newlines.
_BYTE_TO_SYMBOL = bytes(min(code, 0x80) for code in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PADDING = b"\n"
_SYMBOL_CLASSES = (
    string.digits,
    string.ascii_lowercase + "\x80",
    string.ascii_uppercase,
    " \t\r\n",
)


class Span(NamedTuple):
    """A labelled text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


# A training example: a text and all of its labelled spans.
Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanTagger:
    """A trained BIO tagger. Tag 0 is outside any span, 2k + 1 begins kind k, 2k + 2 continues it."""

    kinds: tuple[str, ...]
    network: LstmCrf

    def find(self, texts: Texts) -> list[list[Span]]:
        """Return the spans in each text, tagging every character in batches of sliding windows."""
        symbols = [_encode_symbols(text) for text in texts]
        lengths = np.array([len(text) for text in symbols])
        window_counts = -(-lengths // CORE_CHARS)
        margin = _PADDING * MARGIN_CHARS
        padded = [
            text.ljust(size, _PADDING)
            for text, size in zip(symbols, window_counts * CORE_CHARS)
        ]
        stream = np.frombuffer(margin + margin.join(padded) + margin, np.uint8)
        spans = [[] for _ in symbols]
        if not window_counts.any():
            return spans

        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        window_starts = np.arange(len(text_ids)) * CORE_CHARS + text_ids * MARGIN_CHARS
        tags = self._tag_windows(
            stream, window_starts, np.diff(text_ids, prepend=-1) == 0
        )
        offsets = lengths_to_offsets(window_counts * CORE_CHARS)
        tags[
            expand_ranges(offsets[:-1] + lengths, window_counts * CORE_CHARS - lengths)
        ] = 0

        tagged_positions = np.flatnonzero(tags)
        is_span_start = (tags[tagged_positions] % 2 == 1) | np.isin(
            tagged_positions, offsets
        )
        first_indices = tagged_positions[is_span_start]
        last_indices = tagged_positions[np.roll(is_span_start, -1)]
        for text_id, first, last in zip(
            positions_to_segment_ids(first_indices, offsets),
            first_indices,
            last_indices,
        ):
            kind = self.kinds[(tags[first] - 1) // 2]
            offset = offsets[text_id]
            spans[text_id].append(
                Span(kind, int(first - offset), int(last + 1 - offset))
            )
        return spans

    def _tag_windows(
        self, stream: np.ndarray, starts: np.ndarray, is_continuation: np.ndarray
    ):
        """Return the concatenated tags of all cores. Each batch reads one extra window per side."""
        windows = sliding_window_view(stream, CORE_CHARS + 2 * MARGIN_CHARS)
        tags = np.empty((len(starts), CORE_CHARS), np.uint8)
        for batch_indices in np.array_split(
            np.arange(len(starts)), -(-len(starts) // _WINDOW_BATCH_SIZE)
        ):
            first = max(batch_indices[0] - 1, 0)
            end = batch_indices[-1] + 2
            emissions = self.network.emissions(windows[starts[first:end]].T)
            continuation_mask = np.append(False, is_continuation[first + 1 : end])
            decoded = decode_windows(
                emissions, self.network.transitions, MARGIN_CHARS, continuation_mask
            )
            tags[batch_indices] = decoded.T[batch_indices - first]
        return tags.ravel()


def train_tagger(
    examples: Sequence[Example], hidden_size: int, steps: int
) -> SpanTagger:
    """Train a tagger with `hidden_size` LSTM units per direction. Training is deterministic.

    Each step uses a mini-batch of short crops, mostly sampled near spans because spans are rare.
    """
    kinds = tuple(sorted({span[0] for _, spans in examples for span in spans}))
    if not kinds:
        raise ValueError("The examples have no spans to learn from.")
    symbols, tags, span_centres = _concatenate_examples(examples, kinds)
    rng = np.random.default_rng(0)
    network = LstmCrf.untrained(
        _init_embedding(rng), hidden_size, _allowed_transitions(len(kinds)), rng
    )
    optimizer = Adam(network.parameters, _LEARNING_RATE, steps)
    for _ in range(steps):
        jittered_centres = rng.choice(span_centres, _CROPS_PER_STEP) + rng.integers(
            -16, 17, _CROPS_PER_STEP
        )
        uniform_centres = rng.integers(len(symbols), size=_CROPS_PER_STEP)
        crop_centres = np.where(
            rng.random(_CROPS_PER_STEP) < 0.6, jittered_centres, uniform_centres
        )
        crop_indices = (
            np.arange(_CROP_CHARS)[:, None] + crop_centres - _CROP_CHARS // 2
        ) % len(symbols)
        _, gradients = network.loss_and_gradients(
            symbols[crop_indices], tags[crop_indices]
        )
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        optimizer.step(
            [
                gradient / max(1.0, norm / _GRADIENT_CLIP_THRESHOLD)
                for gradient in gradients
            ]
        )
    return SpanTagger(kinds, network)


def _encode_symbols(text: bytes) -> bytes:
    """Encode UTF-8 text as one symbol per code point."""
    return text.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES)


def _concatenate_examples(
    examples: Sequence[Example], kinds: tuple[str, ...]
) -> tuple[np.ndarray, ...]:
    """Return the examples' concatenated symbols and tags, and the centre of each span."""
    texts = [
        _encode_symbols(text.encode()) + _PADDING * MARGIN_CHARS for text, _ in examples
    ]
    offsets = lengths_to_offsets([len(text) for text in texts])
    tags = np.zeros(offsets[-1], np.uint8)
    span_centres = []
    for offset, (_, spans) in zip(offsets, examples):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1
            span_centres.append(offset + (start + end) // 2)
    return np.frombuffer(b"".join(texts), np.uint8), tags, np.array(span_centres)


def _init_embedding(rng: np.random.Generator) -> np.ndarray:
    """Initialise symbols of the same character class with similar embeddings to speed up training."""
    embedding = rng.normal(0, 1, (_EMBEDDING_DIM, max(_BYTE_TO_SYMBOL) + 1))
    for symbol_class in _SYMBOL_CLASSES:
        codes = [ord(char) for char in symbol_class]
        embedding[:, codes] = embedding[:, codes[:1]] + 0.1 * embedding[:, codes]
    return embedding.astype(np.float32)


def _allowed_transitions(num_kinds: int) -> np.ndarray:
    """Return the BIO transition mask: B and O may follow any tag, I only a tag of the same kind."""
    prev_tag, next_tag = np.indices((2 * num_kinds + 1, 2 * num_kinds + 1))
    return (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )
