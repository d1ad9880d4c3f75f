"""Test the FM-index against a linear scan, and decontamination against naive n-gram matching."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrimlake.llm.decontamination import decontaminate
from scrimlake.llm.fm_index import FMIndex, build_suffix_array
from scrimlake.llm.queries import benchmark_overlap
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm import corpora as c


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_ngram_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(window, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(words) if n else 0):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions |= set(range(i, i + n))
                matched_ids |= {str(item_id)} - {"None"}
    return len(words), len(hit_positions), sorted(matched_ids)


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(c.to_arrow_table(items, "item_id"))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=150))
def test_suffix_array_matches_naive_sort(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda i: terminated[i:])
    assert build_suffix_array(np.array(terminated)).tolist() == expected


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 5]), max_size=200),
    st.lists(st.sampled_from([0, 1, 2, 3, 5, 9]), min_size=1, max_size=4),
    st.integers(1, 70),
)
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_interval):
    index = FMIndex(np.array(symbols, int), sample_interval)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_merges_overlapping_and_adjacent_hits_into_one_removal_span(spark):
    docs_df = c.documents(
        spark, [(1, "Día uno: A b, c d e-f; keep X_Y!"), (2, "a b"), (3, "c d")], 1
    )
    benchmark_df = benchmark(
        spark, [(10, "a b c d"), (9, "E F"), (8, "x y"), (7, "DÍA"), (6, "...")]
    )
    first, second, third = sorted(
        decontaminate(docs_df, benchmark_df, window=3).collect()
    )

    assert (first.n_words, first.n_hit, first.item_ids) == (11, 8, ["10", "8", "9"])
    assert first.removal_spans == [(2, 8), (9, 11)]
    assert first.clean_text == "Día uno: ; keep !"
    assert (second.n_hit, second.clean_text, third.n_hit) == (0, "a b", 0)


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 100, "benchmark_block_bytes": 150}]
)
def test_matches_reference_regardless_of_shard_and_block_size(spark, limits):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcD", k=rng.randrange(30))) for _ in range(70)]
    items = [
        *enumerate(texts[:8]),
        (0, texts[0]),
        (1, "d d"),
        (None, "c a c"),
        (20, None),
    ]
    rows = list(enumerate(texts[5:]))
    result_rows = decontaminate(
        c.documents(spark, rows), benchmark(spark, items), 4, **limits
    ).collect()

    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in result_rows]
    assert_same_rows(
        actual,
        [(doc_id, *reference_ngram_overlap(text, items, 4)) for doc_id, text in rows],
    )
    assert all(
        len(split_words(row.clean_text)) == row.n_words - row.n_hit
        for row in result_rows
    )


@pytest.mark.parametrize("window", [5, 10])
def test_matches_every_full_ngram_but_no_partial_ngram(spark, window):
    words_by_size = {
        size: [f"w{size}x{i}" for i in range(size)] for size in range(1, 3 * window)
    }
    items = [(size, " ".join(words)) for size, words in words_by_size.items()]
    ngrams = [
        words[i : i + window]
        for words in words_by_size.values()
        for i in range(len(words))
    ]
    variants = (
        variant for ngram in ngrams for variant in (ngram, ngram[1:], ngram[:-1])
    )
    rows = list(
        enumerate(" ".join(["before", *variant, "after"]) for variant in variants)
    )
    # Use one shard per document so that no match can rely on words from another document.
    result_df = decontaminate(
        c.documents(spark, rows, 8), benchmark(spark, items), window, 1
    )

    expected = [
        (doc_id, *reference_ngram_overlap(text, items, window)) for doc_id, text in rows
    ]
    assert_same_rows(
        rows_of(result_df.select("doc_id", "n_words", "n_hit", "item_ids")), expected
    )


def test_searches_edge_case_rows_without_truncation(spark):
    items = [
        (1, c.EDGE_CASE_TEXTS[-1][-200:]),
        (2, "LA"),
        (3, "two words"),
        (4, c.EDGE_CASE_TEXTS[12]),
    ]
    result_df = decontaminate(
        c.edge_case_documents(spark), benchmark(spark, items), shard_bytes=1000
    )
    expected = [
        (doc_id, *reference_ngram_overlap(text, items, 10))
        for doc_id, text in c.EDGE_CASE_ROWS
    ]
    assert_same_rows(
        rows_of(result_df.select("doc_id", "n_words", "n_hit", "item_ids")), expected
    )
    assert result_df.filter("n_hit = 0 AND NOT clean_text <=> text").isEmpty()
    output_columns = "n_words", "n_hit", "item_ids", "removal_spans", "clean_text"
    c.assert_other_columns_preserved(result_df, *output_columns)


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontaminate(c.documents(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    result_df = decontaminate(
        c.documents(spark, [(1, "a b"), (2, None)], 5), benchmark(spark, [])
    )
    assert rows_of(result_df.select("n_hit", "clean_text")) == [(0, "a b"), (0, None)]


def test_sample_corpus_matches_crosscheck_sql(spark, medium_dir):
    overlap_df = benchmark_overlap(spark, medium_dir)
    assert assert_matches_sql(overlap_df, benchmark_overlap, medium_dir) == 1000
    assert 0 < overlap_df.filter("contaminated").count() < 100
