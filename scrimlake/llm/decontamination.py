"""Detect and remove passages in training documents that overlap with a benchmark.

Each task processes its documents one shard at a time: it builds a word-level FM-index, searches it
for all benchmark n-grams, locates the matches and merges them into removal spans. Words are
compared exactly, not by hash, and the corpus is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.llm.corpus import unique_column_name, sanitized_text
from scrimlake.llm.fm_index import FMIndex
from scrimlake.llm.tasks import annotate
from scrimlake.llm.texts import (
    Terms,
    Texts,
    expand_ranges,
    group_by_segment,
    positions_to_segment_ids,
    sorted_distinct,
    split_words,
    word_bounds,
)
from scrimlake.operators.sequences import running_totals
from scrimlake.sources.storage import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 32 << 20

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SPANS_SCHEMA = "array<struct<first_word: bigint, end_word: bigint>>"
_BETWEEN_DOCUMENTS, _FIRST_WORD_SYMBOL = 1, 2
# An n-gram of this length rarely appears in a shard by chance.
_ANCHOR_WORDS = 4


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag every `window`-word n-gram that also appears in a benchmark item (`item_id`, `text`).

    A word is a sequence of ASCII alphanumeric or non-ASCII characters; only A-Z is lowercased.
    Items shorter than `window` are matched in full, and items with no words are ignored. Adds:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `item_ids`: the IDs of the matched items as sorted strings, excluding null IDs;
    - `removal_spans`: the merged ranges of matched words, zero-based and end-exclusive;
    - `clean_text`: the text with those spans removed. It is not rescanned for new matches.

    Null and empty texts have no words and are left unchanged. A text larger than a shard is indexed
    in full, and matches never cross document boundaries. All rows are kept, including duplicates;
    benchmark items are deduplicated; either input may be empty. Other columns pass through
    unchanged, including nulls, unless an added column of the same name overwrites them.

    Each shard holds up to `shard_bytes` of text. The benchmark is broadcast in blocks of
    `benchmark_block_bytes` plus at most one item. A larger benchmark requires one pass over the
    corpus per block and produces the same result.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    new_items_col = unique_column_name(docs_df, "new_items")
    output_schema = (
        f"n_words bigint, n_hit bigint, {new_items_col} array<string>, removal_spans {_SPANS_SCHEMA},"
        " clean_text string"
    )
    annotated_df = docs_df.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "removal_spans": F.array().cast(_SPANS_SCHEMA),
        }
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, benchmark_block_bytes)
    ):
        searcher = _ShardSearcher(
            docs_df.sparkSession.sparkContext.broadcast(_BenchmarkNgrams(items, window))
        )
        # Materialize between passes so that a task never holds more than one benchmark block.
        input_df = (
            materialize(annotated_df.drop("clean_text"))
            if block_index
            else annotated_df
        )
        annotated_df = (
            annotate(
                input_df, output_schema, searcher, [F.col("removal_spans")], shard_bytes
            )
            .withColumn(
                "item_ids", F.array_union("item_ids", F.array_compact(new_items_col))
            )
            .drop(new_items_col)
        )
    return annotated_df.withColumns(
        {
            "item_ids": F.sort_array("item_ids"),
            "clean_text": F.coalesce("clean_text", "text"),
        }
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    offsets_df = running_totals(items_df, [], ["item_id", "text"], {"end": item_bytes})
    block_expr = F.expr(f"(end - 1) div {block_bytes}")
    blocks_df = materialize(
        offsets_df.select("item_id", "text", block_expr.alias("block"))
    )
    for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.filter(F.col("block") == block_id).drop("block").toArrow()


class _BenchmarkNgrams:
    """Benchmark n-grams, grouped so that consecutive n-grams in a group share a few anchor words."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        self._words = split_words(
            Texts.of(items["text"].to_pylist()).lowered(), _SEPARATORS
        )
        ngram_lengths = np.minimum(self._words.counts, window)
        ngram_counts = np.where(
            ngram_lengths > 0, self._words.counts - ngram_lengths + 1, 0
        )
        group_size = max(window - _ANCHOR_WORDS, 0) + 1
        group_counts = -(-ngram_counts // group_size)
        group_offsets = (
            expand_ranges(np.zeros_like(group_counts), group_counts) * group_size
        )
        self._items = np.repeat(np.arange(len(items)), group_counts)
        self._starts = self._words.offsets[self._items] + group_offsets
        self._windows = np.minimum(
            ngram_counts[self._items] - group_offsets, group_size
        )
        self._lengths = ngram_lengths[self._items]

    def search(self, index: FMIndex, shard_words: Terms) -> tuple[np.ndarray, ...]:
        """Return the item index, length and FM-index row range of each n-gram found in a shard.

        Anchors act as a prefilter: if a group's anchor is absent, none of its n-grams can match.
        """
        symbols = self._symbols_in(shard_words)
        anchor_offsets = self._windows - 1
        low, high = index.search(
            symbols, self._starts + anchor_offsets, self._lengths - anchor_offsets
        )
        candidates = np.flatnonzero(low < high)
        starts = expand_ranges(self._starts[candidates], self._windows[candidates])
        group_ids = np.repeat(candidates, self._windows[candidates])
        low, high = index.search(symbols, starts, self._lengths[group_ids])
        found = low < high
        return (
            self._items[group_ids[found]],
            self._lengths[group_ids[found]],
            low[found],
            high[found],
        )

    def _symbols_in(self, shard_words: Terms) -> np.ndarray:
        """Encode benchmark words as the shard's index symbols, with 0 for out-of-vocabulary words."""
        vocab_indices = pc.index_in(self._words.vocabulary, shard_words.vocabulary)
        symbols = (
            vocab_indices.fill_null(-_FIRST_WORD_SYMBOL).to_numpy() + _FIRST_WORD_SYMBOL
        )
        return symbols[self._words.ids]


class _ShardSearcher:
    def __init__(self, ngrams_broadcast: Broadcast):
        self._phrases = ngrams_broadcast

    def __call__(self, texts: Texts, previous_spans: pa.ListArray) -> tuple:
        words = split_words(texts.lowered(), _SEPARATORS)
        doc_indices, starts, ends, item_ids = self._occurrences(words)
        previous_starts, previous_ends = previous_spans.flatten().flatten()
        previous_doc_indices = np.repeat(
            np.arange(len(texts)), previous_spans.value_lengths()
        )
        doc_indices, starts, ends = _merge_spans(
            np.concatenate((doc_indices, previous_doc_indices)),
            np.concatenate((starts, previous_starts)),
            np.concatenate((ends, previous_ends)),
        )
        clean_texts = [None] * len(texts)
        for doc_index, offset, count in zip(
            *np.unique(doc_indices, return_index=True, return_counts=True)
        ):
            clean_texts[doc_index] = _remove_spans(
                texts[doc_index],
                starts[offset : offset + count],
                ends[offset : offset + count],
            )
        spans = pa.StructArray.from_arrays([starts, ends], ["first_word", "end_word"])
        hit_counts = np.bincount(doc_indices, ends - starts, len(texts)).astype(
            np.int64
        )
        return (
            words.counts,
            hit_counts,
            item_ids,
            group_by_segment(spans, doc_indices, len(texts)),
            clean_texts,
        )

    def _occurrences(
        self, words: Terms
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return each match's document index and word span, plus the item IDs matched per document."""
        ngrams = self._phrases.value
        symbols = np.insert(
            words.ids + _FIRST_WORD_SYMBOL, words.offsets[1:], _BETWEEN_DOCUMENTS
        )
        doc_starts = words.offsets + np.arange(len(words.offsets))
        index = FMIndex(symbols)
        item_indices, lengths, low, high = ngrams.search(index, words)

        # Identical n-grams share a start row and length, so deduplicate to locate each only once.
        ngram_keys = low << 32 | lengths
        _, unique_indices, ngram_ids = np.unique(
            ngram_keys, return_index=True, return_inverse=True
        )
        counts = high[unique_indices] - low[unique_indices]
        positions = index.locate(expand_ranges(low[unique_indices], counts))
        match_ngram_ids = np.repeat(np.arange(len(unique_indices)), counts)
        doc_indices = positions_to_segment_ids(positions, doc_starts)
        starts = positions - doc_starts[doc_indices]

        item_doc_indices, item_indices = _join_pairs(
            (doc_indices, match_ngram_ids), (ngram_ids, item_indices)
        )
        item_ids = group_by_segment(
            ngrams.item_ids.take(item_indices), item_doc_indices, len(words.counts)
        )
        return (
            doc_indices,
            starts,
            starts + lengths[unique_indices][match_ngram_ids],
            item_ids,
        )


_Pairs = tuple[np.ndarray, np.ndarray]


def _join_pairs(left: _Pairs, right: _Pairs) -> _Pairs:
    """Inner join (a, b) pairs with (b, c) pairs on b and return the sorted distinct (a, c) pairs."""
    (left_values, left_keys), (right_keys, right_values) = _distinct_pairs(
        *left
    ), _distinct_pairs(*right)
    starts = np.searchsorted(right_keys, left_keys)
    counts = np.searchsorted(right_keys, left_keys, side="right") - starts
    return _distinct_pairs(
        np.repeat(left_values, counts), right_values[expand_ranges(starts, counts)]
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> _Pairs:
    return np.divmod(sorted_distinct(left << 32 | right), 1 << 32)


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    if not len(doc_indices):
        return doc_indices, starts, ends
    start_keys = np.sort(doc_indices << 32 | starts)
    end_keys = np.sort(doc_indices << 32 | ends)
    has_gap = start_keys[1:] > end_keys[:-1]
    doc_indices, starts = np.divmod(start_keys[np.append(True, has_gap)], 1 << 32)
    return doc_indices, starts, end_keys[np.append(has_gap, True)] % (1 << 32)


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    word_starts, word_ends = word_bounds(
        Texts(text, np.array([0, len(text)])), _SEPARATORS
    )
    retained_ranges = zip([0, *word_ends[ends - 1]], [*word_starts[starts], len(text)])
    return b"".join(text[start:end] for start, end in retained_ranges).decode()
