"""Tests for PII patterns, the LSTM-CRF and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from scrimlake.llm.lstm_crf import LstmCrf, decode_windows
from scrimlake.llm.pii import find_pii, fit_pii_tagger
from scrimlake.llm.pii_examples import generate_synthetic_examples
from scrimlake.llm.pii_patterns import (
    PII_KINDS,
    find_cards_in_number_runs,
    find_pattern_spans,
)
from scrimlake.llm.queries import personal_data
from scrimlake.llm.span_tagger import CORE_CHARS
from scrimlake.llm.texts import Texts
from tests.comparing import assert_same_rows, rows_of
from tests.llm import corpora as c

CARD = "4111111111111111"
GROUPED_CARD = "5555 5555 5555 4444"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    best_scores = np.zeros(len(transitions))
    backpointers = []
    for emission in scores:
        candidates = best_scores[:, None] + transitions
        backpointers.append(candidates.argmax(axis=0))
        best_scores = candidates.max(axis=0) + emission
    path = [best_scores.argmax()]
    for backpointer in backpointers[:0:-1]:
        path.append(backpointer[path[-1]])
    return path[::-1]


@pytest.fixture
def network() -> LstmCrf:
    rng = np.random.default_rng(0)
    allowed_transitions = np.array([[1, 1, 0], [1, 1, 1], [1, 1, 1]], bool)
    model = LstmCrf.untrained(rng.normal(size=(2, 5)), 3, allowed_transitions, rng)
    model.transitions[:] += rng.normal(size=(3, 3))
    return model


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(doc_id, c.generate_text(60, doc_id)) for doc_id in range(300)]
    return fit_pii_tagger(
        c.with_conflicting_columns(c.documents(spark, rows + c.EDGE_CASE_ROWS))
    )


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from([*"a@._+- (0é", "@b.c", "1.", "255", "256", "+1 555", CARD])
    )
)
def test_linear_search_matches_reference_patterns(parts):
    text = "".join(parts)
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_pattern_search_scales_to_long_character_runs():
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 9000}1.2.3.4 {'@' * 100_000}"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]
    assert (
        len(list(find_cards_in_number_runs(f"{text} {f'{CARD} ' * 20_000}"))) == 20_000
    )


@pytest.mark.parametrize(
    ("text", "cards"),
    [
        (f"{GROUPED_CARD} 04/31", [GROUPED_CARD]),
        (f"7 {CARD} {GROUPED_CARD} 123", [CARD, GROUPED_CARD]),
        ("3782 822463 10005 2031", ["3782 822463 10005"]),
        (f"{CARD[:-1]}2 04/31", []),
        (f"10 20 {GROUPED_CARD} 30 40", []),
    ],
)
def test_detects_cards_next_to_other_numbers_but_not_in_numeric_tables(text, cards):
    assert [
        text[start:end] for _, start, end in find_cards_in_number_runs(text)
    ] == cards


def test_crf_loss_matches_brute_force_over_all_paths(network):
    symbols = np.array([[0], [3], [1], [4]])
    tags = np.array([[0], [1], [2], [0]])
    scores = network.emissions(symbols)[..., 0]

    def score_path(path) -> float:
        return (
            scores[range(4), path].sum()
            + network.transitions[path[:-1], path[1:]].sum()
        )

    log_partition = np.logaddexp.reduce(
        [score_path(path) for path in product(range(3), repeat=4)]
    )
    loss, _ = network.loss_and_gradients(symbols, tags)
    assert loss == pytest.approx(log_partition - score_path(tags[:, 0]))


def test_gradients_match_finite_differences(network):
    symbols = np.random.default_rng(1).integers(5, size=(6, 2))
    tags = np.array([[0, 1, 2, 2, 0, 1], [2, 0, 0, 1, 1, 2]]).T
    _, gradients = network.loss_and_gradients(symbols, tags)
    for param, gradient in zip(network.parameters, gradients):
        for index in np.ndindex(param.shape):
            losses = []
            for delta in (1e-5, -2e-5, 1e-5):
                param[index] += delta
                losses.append(network.loss_and_gradients(symbols, tags)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-6
            )


@pytest.mark.parametrize("seed", range(8))
def test_windowed_decoding_matches_full_sequence_viterbi(seed):
    # The penalty for switching tags is too high for a window to be decoded correctly in isolation.
    margin, core_size, num_windows = 2, 5, 30
    scores = np.random.default_rng(seed).normal(
        size=(num_windows * core_size + 2 * margin, 3)
    )
    transitions = 6 * np.eye(3)
    emissions = sliding_window_view(scores, core_size + 2 * margin, axis=0)[
        ::core_size
    ].T.copy()
    expected = viterbi(scores[:-margin], transitions)[margin:]

    def decode(is_continuation: np.ndarray) -> list[int]:
        return (
            decode_windows(emissions, transitions, margin, is_continuation)
            .T.ravel()
            .tolist()
        )

    assert decode(np.arange(num_windows) > 0) == expected
    assert decode(np.zeros(num_windows, bool)) != expected


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    examples = generate_synthetic_examples(
        [c.generate_text(25, seed) for seed in range(1000, 1400)], 400, seed=9
    )
    predictions = tagger.find(Texts.of(text for text, _ in examples))
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predictions, examples)
    )
    assert true_positives >= 0.97 * sum(map(len, predictions))
    assert true_positives >= 0.97 * sum(len(expected) for _, expected in examples)


def test_detects_spans_across_window_and_batch_boundaries(tagger):
    segment = f"{c.generate_text(100, 7)[: CORE_CHARS - 15]} (415) 555-0134 "
    (spans,) = tagger.find(Texts.of([segment * 700]))
    starts = [i * len(segment) + segment.index("(") for i in range(700)]
    assert len(segment) == CORE_CHARS + 1
    assert spans == [("phone", start, start + 14) for start in starts]


def test_redacts_pii_missed_by_patterns_without_false_positives(spark, tagger):
    cases = {
        "né 😀 ima [at] example [dot] org or": "né 😀 [EMAIL] or",
        f"kalo +1 (415) 555-0134 {CARD} mi": "kalo [PHONE] [CARD] mi",
        f"kalo {GROUPED_CARD} 04/31 mi": "kalo [CARD] 04/31 mi",
        f"sa {CARD} {CARD} vel": "sa [CARD] [CARD] vel",
        "tu 10.0.0.1@example.org, sa 192.0.2.7.": "tu [EMAIL], sa [IP].",
        "ren version 2.0. pa 2031-04-12 le $1,250.00 an": None,
    }
    rows = find_pii(c.documents(spark, enumerate(cases)), tagger).collect()
    assert {row.text: row.redacted_text for row in rows} == {
        k: v or k for k, v in cases.items()
    }
    assert all(set(row.base_spans) <= set(row.spans) for row in rows)


def test_tagger_learns_custom_pii_kinds_from_labelled_examples(spark):
    texts = [
        f"{c.generate_text(9, n)[:20]} ZX~{1000 + 29 * n} {c.generate_text(6, n + 1)}"
        for n in range(301)
    ]
    rows = [(text, [("badge", 21, 28)]) for text in texts[:300]] + [(None, None)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    labelled_df = spark.createDataFrame(rows, schema)
    custom_tagger = fit_pii_tagger(
        c.documents(spark, []), labelled_df, max_rows=300, steps=150
    )
    row = find_pii(c.documents(spark, [(1, texts[300])]), custom_tagger).first()
    assert row.spans == [("badge", 21, 28)]


def test_edge_case_rows_without_pii_are_unchanged(spark, tagger):
    redacted_df = find_pii(c.edge_case_documents(spark), tagger)
    expected = [(doc_id, text, []) for doc_id, text in c.EDGE_CASE_ROWS]
    assert_same_rows(
        rows_of(redacted_df.select("doc_id", "redacted_text", "spans")), expected
    )
    c.assert_other_columns_preserved(
        redacted_df, "base_spans", "spans", "redacted_text"
    )
    assert find_pii(c.documents(spark, []), tagger).isEmpty()
    assert find_pii(c.documents(spark, [(1, None)]), tagger).first().spans == []


def test_pii_report_matches_reference_on_sample_corpus(spark, medium_dir):
    texts = c.read_texts(medium_dir)
    rows = rows_of(personal_data(spark, medium_dir))
    assert len(rows) == len(texts) and any(row[-1] for row in rows)
    for doc_id, *counts, digest, spans in rows:
        base_spans = reference_pii_spans(texts[doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert base_spans or not spans or "555-" in texts[doc_id]
