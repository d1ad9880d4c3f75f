"""Tokenizer loading, text chunking and caching shared by token counting and encoding.

A chunk is a word with its leading whitespace, or the punctuation following a word. Supported
tokenizers never produce tokens that cross chunk boundaries, so chunks can be tokenized
independently and the results cached for repeated chunks.
"""

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scrimlake.llm.texts import (
    ASCII_WHITESPACE,
    Terms,
    Texts,
    binary_array,
    lengths_to_offsets,
)

# Each task's chunk cache is cleared once it exceeds this size.
MEMO_BYTES = 32 << 20

_PUNCTUATION = ".,;:!?"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = f"^ ?[{_LATIN_LETTERS}]+$"

# Non-ASCII whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in _UNICODE_SPACES
]

_CHUNKWISE_NORMALIZERS = {"NFC", "NFD", "Lowercase"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Split pattern used by word-level tokenizers that discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer_config(path: str | os.PathLike) -> str:
    """Return the tokenizer's JSON config with truncation and padding disabled.

    Raises ValueError if the tokenizer does not support chunking.
    """
    definition = json.loads(Path(path).read_text("utf-8"))
    if not _supports_chunking(definition):
        raise ValueError(
            f"{path} is not a BPE tokenizer whose tokens end at white space."
        )
    return json.dumps(definition | {"truncation": None, "padding": None})


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """Parse a tokenizer from JSON. Cached per worker, since each parse grows the heap slightly."""
    return Tokenizer.from_str(definition)


def split_chunks(texts: Texts) -> Terms:
    """Split texts into chunks that can be tokenized independently.

    Splits before each whitespace run, between a letter and trailing punctuation, and between a
    single newline and the letter that follows it.
    """
    is_space = texts.among(ASCII_WHITESPACE)
    codes = texts.codes
    is_letter = texts.among(string.ascii_letters.encode())
    is_punct = texts.among(_PUNCTUATION.encode())
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    after_multibyte = 2 + np.flatnonzero(is_boundary[2:] & (codes[1:] >= 0x80))
    suffixes = (
        codes[after_multibyte - 2].astype(np.int32) << 8 | codes[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[1:-1] |= is_boundary[:-2] & (codes[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Terms.of(
        binary_array(texts.data, offsets), np.searchsorted(offsets, texts.offsets)
    )


class PreTokenizer:
    """Splits chunks into pre-tokens for BPE merging, exactly as the tokenizer does."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(get_special_tokens(tokenizer), key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        # A plain word is a single pre-token, so a per-character translation table is sufficient.
        self._spelling = {
            ord(char): "".join(self._ordinary(char)) for char in f" {_LATIN_LETTERS}"
        }

    def __call__(self, chunks: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return all pre-tokens and their per-chunk offsets. Special tokens are kept intact."""
        chunks = chunks.cast(pa.large_string())
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        strings = chunks.to_numpy(zero_copy_only=False)
        fallback_splits = [self._split_any(chunk) for chunk in strings[~is_plain]]
        counts = np.ones(len(strings), np.int64)
        counts[~is_plain] = list(map(len, fallback_splits))

        pre_tokens = np.empty(counts.sum(), object)
        plain_mask = is_plain.repeat(counts)
        pre_tokens[plain_mask] = (
            "\0".join(strings[is_plain]).translate(self._spelling).split("\0")
        )
        pre_tokens[~plain_mask] = list(chain.from_iterable(fallback_splits))
        return pre_tokens.tolist(), lengths_to_offsets(counts)

    def _split_any(self, chunk: str) -> list[str]:
        parts = enumerate(self._specials.split(chunk))
        return [
            token
            for i, part in parts
            for token in ([part] if i % 2 else self._ordinary(part))
        ]

    def _ordinary(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._split(self._normalize(text))]


def get_special_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Map added tokens to their IDs. These are extracted before any other text processing."""
    return {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }


class ChunkCache:
    """Size-limited cache holding one result of the given Arrow type per chunk."""

    def __init__(self, result_type: pa.DataType):
        self._chunks = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def results(
        self, chunks: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each chunk's result, calling `compute` on cache misses. Chunks must be unique."""
        if self._chunks.nbytes + self._results.nbytes > MEMO_BYTES:
            self._chunks, self._results = self._chunks[:0], self._results[:0]
        input_indices = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._results = pa.concat_arrays([self._results, compute(misses)])
        return self._results.take(cache_indices)


def _supports_chunking(definition: dict) -> bool:
    normalizers = _steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        definition["model"]["type"] == "BPE"
        and not definition["model"].get("dropout")
        and all(
            n["type"] in _CHUNKWISE_NORMALIZERS or n == _COLLAPSE_WHITESPACE_NORMALIZER
            for n in normalizers
        )
        and any(_is_whitespace_splitter(step) for step in pre_tokenizers[:1])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and not any(
            any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _is_whitespace_splitter(step: dict) -> bool:
    if step["type"] == "ByteLevel":
        return step.get("use_regex", True)
    return (
        step.get("pattern") == {"Regex": _WORD_PATTERN}
        and step["behavior"] == "Removed"
    )


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
