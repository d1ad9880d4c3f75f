"""Test sequence packing against a naive best-two-fit, and check that token ids round-trip."""

import math
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scrimlake.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from scrimlake.llm.queries import PACKING_TOKENIZER, packed_pieces
from scrimlake.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows, rows_of
from tests.llm import corpora as c


def reference_pack(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining:
        sequence = []
        for length in sorted(remaining, reverse=True):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        while len(sequence) > 1:
            smallest = min(sequence)
            available = capacity - sum(sequence) + smallest
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if smallest < sum(pair) <= available
            ]
            if not pairs:
                break
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
            sequence.remove(smallest)
            remaining.append(smallest)
        sequences.append(sorted(sequence))
    return sequences


def pack_with_histogram(lengths: list[int], capacity: int) -> list[list[int]]:
    runs = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, repeats in runs for _ in range(repeats)
    ]


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def validated_sequence_lengths(packed_df) -> list[list[int]]:
    """Assert that each sequence's pieces are contiguous, and return their sorted lengths."""
    sequences = defaultdict(list)
    for seq_id, offset, length in sorted(
        rows_of(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[seq_id])
        sequences[seq_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return [sorted(lengths) for lengths in sequences.values()]


def test_replaces_smallest_piece_with_better_fitting_pair():
    assert pack_with_histogram([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@settings(database=None, deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 7), max_size=9))
def test_histogram_packing_matches_reference(counts):
    lengths = [length for length, count in counts.items() for _ in range(count)]
    assert pack_with_histogram(lengths, 40) == reference_pack(lengths, 40)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    histogram = np.random.default_rng(0).integers(0, 4 * 10**9, 513) * (
        np.arange(513) > 0
    )
    runs = list(best_two_fit(histogram))
    assert len(runs) <= 4 * 512
    assert (
        sum(pattern.total() * repeats for pattern, repeats in runs) == histogram.sum()
    )


def test_edge_case_rows_round_trip_through_sequences(spark, as_on_a_cluster):
    pieces_df = tokenize_and_split(
        c.edge_case_documents(spark),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        401,
        end_id=1,
    )
    packed_df = pack_pieces(c.with_conflicting_columns(pieces_df), 401)
    expected = expected_pieces(c.EDGE_CASE_ROWS, 401)

    assert validated_sequence_lengths(packed_df) == reference_pack(
        [piece[3] for piece in expected], 401
    )
    token_bytes = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    placements = rows_of(
        packed_df.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    actual = [
        (*key, n, token_bytes[seq_id][4 * offset : 4 * (offset + n)])
        for *key, n, seq_id, offset in placements
    ]
    assert_same_rows(actual, expected)
    c.assert_other_columns_preserved(
        packed_df, "ids", "length", "sequence_id", "offset"
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 7, 1 + id % 50) AS length"
    pieces_df = spark.range(3000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    packed_df = pack_pieces(pieces_df, 50)
    baseline_rows = rows_of(packed_df)
    assert max(map(sum, validated_sequence_lengths(packed_df))) == 50
    assert rows_of(pack_pieces(pieces_df.repartition(5), 50)) == baseline_rows


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    empty_df = tokenize_and_split(
        c.documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 8, end_id=1
    )
    assert pack_pieces(empty_df, 8).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_single_null_text_yields_one_end_token(spark, tmp_path):
    packed_df = packed_pieces(spark, c.write_corpus(tmp_path, [(5, None)]))
    assert rows_of(packed_df) == [(5, 0, 0, 1, zlib.crc32(b"\1\0\0\0"), 0, 0)]


def test_sample_corpus_packing_is_near_optimal(spark, medium_dir):
    packed_df = packed_pieces(spark, medium_dir)
    expected = expected_pieces(c.read_texts(medium_dir).items(), 4096)
    checksums = [(*piece[:4], zlib.crc32(piece[4])) for piece in expected]
    assert_same_rows(rows_of(packed_df.drop("sequence_id", "offset")), checksums)
    sizes = list(map(sum, validated_sequence_lengths(packed_df)))
    assert max(sizes) <= 4096 and len(sizes) <= math.ceil(sum(sizes) / 4096) + 1
