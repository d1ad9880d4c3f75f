"""Tests for positive-unlabelled learning on a known mixture and on held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from scrimlake.llm.corpus import read_table
from scrimlake.llm.quality_classifier import (
    fit_on_features,
    fit_quality_model,
    minimize_risk,
    extract_text_features,
)
from scrimlake.llm.queries import quality_model, quality_scores
from scrimlake.llm.texts import Texts
from tests.comparing import assert_same_rows, rows_of
from tests.llm import corpora as c


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_class_prior_and_separates_positives_from_negatives(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    outlier_shift = (
        rng.choice([-7, 7], (4000, 1)) * np.eye(3)[rng.integers(3, size=4000)]
    )
    unlabelled = rng.normal(size=(4000, 3)) + outlier_shift * ~is_positive[:, None]
    model = fit_on_features(rng.normal(size=(2000, 3)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert ((model.probabilities(unlabelled) >= 0.3) == is_positive).mean() >= 0.97


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    rng = np.random.default_rng(0)
    positives, unlabelled = (
        np.c_[np.ones(40), rng.random((40, 300)) < 0.02] for _ in range(2)
    )
    weights = minimize_risk(positives, unlabelled, prior=0.8)
    risk = (
        np.logaddexp(0, unlabelled @ weights).mean()
        - 0.8 * np.logaddexp(0, positives @ weights).mean()
    )
    assert risk == pytest.approx(0, abs=0.01)


def test_features_are_independent_of_batching():
    texts = [text or "" for text in c.EDGE_CASE_TEXTS] + ["la la", "la la", "a b a b a"]
    unbatched_features = np.vstack(
        [extract_text_features(Texts.of([text])) for text in texts]
    )
    assert np.isfinite(unbatched_features).all()
    assert np.array_equal(extract_text_features(Texts.of(texts)), unbatched_features)


def test_counts_repeated_ngrams_of_one_two_three_and_five_words():
    features = extract_text_features(Texts.of(["a b c d e f A b c d e"]))[0]
    assert features[-6:-2] ** 2 * (11 + 10) == pytest.approx([5, 4, 3, 1])


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_classifies_held_out_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_df = quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.1


def test_training_ignores_held_out_and_negative_labels(spark, small_dir, tmp_path):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pydict()
    original_labels = dict(zip(labels["doc_id"], labels["quality"]))
    held_out_ids = {
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    modified_labels = dict.fromkeys(
        [*filter(original_labels.get, original_labels), *held_out_ids], 1
    )
    data_dir = c.write_corpus(
        tmp_path, c.read_texts(small_dir).items(), labels=modified_labels
    )
    scores = rows_of(quality_scores(spark, small_dir))
    assert rows_of(quality_scores(spark, data_dir)) == scores
    assert {row[0] for row in scores if row[1]} == held_out_ids


def test_edge_case_scores_depend_only_on_text(spark, small_dir):
    model = quality_model(spark, small_dir)
    scored_df = model.score(c.edge_case_documents(spark))
    local_scores = model.probabilities(
        extract_text_features(Texts.of(text or "" for _, text in c.EDGE_CASE_ROWS))
    )
    expected = [
        (doc_id, score)
        for (doc_id, _), score in zip(c.EDGE_CASE_ROWS, local_scores.tolist())
    ]
    assert ((local_scores >= 0) & (local_scores <= 1)).all()
    assert_same_rows(rows_of(scored_df.select("doc_id", "score")), expected)
    c.assert_other_columns_preserved(scored_df, "score")
    assert model.score(c.documents(spark, [])).isEmpty()


def test_training_handles_edge_case_or_missing_examples(spark):
    edge_case_df = c.edge_case_documents(spark)
    single_row_df = c.documents(spark, [(1, None)])
    empty_df = c.documents(spark, [])
    assert rows_of(
        fit_quality_model(empty_df, edge_case_df)
        .score(edge_case_df)
        .select("score")
        .distinct()
    ) == [(0.5,)]
    scored_df = fit_quality_model(single_row_df, edge_case_df).score(edge_case_df)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(c.EDGE_CASE_ROWS)
