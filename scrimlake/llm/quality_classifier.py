"""A quality classifier trained without negative labels, using positive-unlabelled (PU) learning.

The web sample mixes positive (high-quality) text, represented by the trusted documents, with
negative text. Given the class prior, the negative risk is the risk on the mixture minus the
contribution of the positives. Training minimises that estimate while keeping it non-negative, as in
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The prior is
estimated as in Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
"""

import logging
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from scrimlake.llm.adam import Adam
from scrimlake.llm.corpus import bounded_sample
from scrimlake.llm.tasks import annotate
from scrimlake.llm.texts import Terms, Texts, split_words, sum_segments

log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 20_000

# The relative frequency of each byte class in a text is a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    "\t\v\f\r",
    ".",
    ",;:",
    "!?",
    "#*$%&@^~",
    "|\\/_=+",
    "<>{}[]",
)
_NGRAM_SIZES = (1, 2, 3, 5)
_NUM_FEATURES = len(_BYTE_CLASSES) + len(_NGRAM_SIZES) + 6

_TRAINING_STEPS = 500
_LEARNING_RATE = 0.1
# L2 penalty on the weights, before dividing by the number of trusted documents.
_REGULARIZATION_STRENGTH = 1.0
# Lower bound on the feature scale, to avoid amplifying near-constant features.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A logistic model that penalises each feature's deviation from its baseline (`usual`).

    `prior` is the estimated fraction of high-quality documents in the unlabelled data.
    """

    usual: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        # Sum row by row so that a text's score does not depend on its position in the batch.
        return _sigmoid(
            (_build_design_matrix(features, self.usual, self.scale) * self.weights).sum(
                axis=1
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`: the probability that a document is high quality, from its full text only.

        Null text is scored as empty, and identical texts get identical scores. All rows are kept,
        including duplicates, and empty input gives empty output. Other columns pass through
        unchanged; an existing `score` column is replaced.
        """
        return annotate(
            docs,
            "score double",
            lambda texts: (self.probabilities(extract_text_features(texts)),),
        )


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model on up to `max_rows` trusted and `max_rows` unlabelled documents.

    Only the sampled features are collected to the driver. If either input is empty, the returned
    model scores every text as 0.5.
    """
    x_positive, x_unlabelled = (
        _sample_features(docs, max_rows) for docs in (trusted, unlabelled)
    )
    if not len(x_positive) or not len(x_unlabelled):
        log.warning("No documents to learn quality from; every text will score 0.5.")
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), np.zeros(1), 0.5
        )
    return fit_on_features(x_positive, x_unlabelled)


def fit_on_features(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    baseline = np.median(positive, axis=0)
    scale = np.maximum(unlabelled.std(axis=0), _MIN_SCALE)
    positive = _build_design_matrix(positive, baseline, scale)
    unlabelled = _build_design_matrix(unlabelled, baseline, scale)
    prior = estimate_prior(positive, unlabelled)
    log.info("An estimated %.1f%% of the unlabelled documents are good.", 100 * prior)
    # Overestimating the prior lets a whole category of low-quality text pass, while
    # underestimating it only lowers the scores.
    conservative_prior = prior - np.sqrt(
        prior * (1 - prior) * (1 / len(positive) + 1 / len(unlabelled))
    )
    weights = minimize_risk(positive, unlabelled, max(conservative_prior, 0.75 * prior))
    return QualityModel(baseline, scale, weights, prior)


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one feature row per text: byte class frequencies, word statistics and repetition.

    All features are language-independent. Ratios are square-root transformed to stabilise their
    variance across short and long texts.
    """
    byte_to_class = {
        ord(char): class_id
        for class_id, chars in enumerate(_BYTE_CLASSES, 1)
        for char in chars
    }
    table = bytes(byte_to_class.get(code, 0) for code in range(256))
    unclassified = bytes(code for code in range(256) if code not in byte_to_class)
    class_ids = (
        np.frombuffer(text.translate(table, unclassified), np.uint8) for text in texts
    )
    class_counts = np.array(
        [np.bincount(ids, minlength=len(_BYTE_CLASSES) + 1) for ids in class_ids]
    )

    words = split_words(texts.lowered())
    word_lengths = np.array([len(word) for word in words.distinct()], np.int64)[
        words.ids
    ]
    repeats_previous = np.diff(words.ids, prepend=-1) == 0
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    flags = repeats_previous, word_lengths == 1, word_lengths <= 3, word_lengths > 20
    word_counts = [
        sum_segments(flag, words.offsets) for flag in flags
    ] + _count_repeated_ngrams(words)

    # Smooth with plain-text pseudocounts to avoid extreme ratios for very short texts.
    byte_ratios = class_counts[:, 1:].T / (np.diff(texts.offsets) + 60)
    word_ratios = np.array(word_counts) / (words.counts + 10)
    mean_word_length = (sum_segments(word_lengths, words.offsets) + 50) / (
        words.counts + 10
    )
    log_lengths = np.log(mean_word_length), np.log1p(words.counts)
    return np.column_stack((*np.sqrt(byte_ratios), *np.sqrt(word_ratios), *log_lengths))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from the top-scoring rows.

    Nearly all of those rows are positive, so the ratio of their frequency in the unlabelled sample
    to that in the positive sample approximates the prior. Scores come from two-fold cross-fitting.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    positive_scores = np.empty(len(positive))
    unlabelled_scores = np.empty(len(unlabelled))
    for fold in (0, 1):
        weights = minimize_risk(
            positive[1 - fold :: 2], unlabelled[1 - fold :: 2], prior=0.5
        )
        positive_scores[fold::2] = positive[fold::2] @ weights
        unlabelled_scores[fold::2] = unlabelled[fold::2] @ weights
    thresholds = np.sort(positive_scores)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(positive)
    unlabelled_tail = 1 - np.searchsorted(np.sort(unlabelled_scores), thresholds) / len(
        unlabelled
    )
    # Sampling error of both tail fractions at 90% confidence (Dvoretzky-Kiefer-Wolfowitz bound).
    error = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * len(sample)))
        for sample in (positive, unlabelled)
    )
    best = np.argmin((unlabelled_tail + error) / positive_tail)
    return float(np.clip(unlabelled_tail[best] / positive_tail[best], 0.01, 0.99))


def minimize_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under logistic loss.

    All weights except the intercept are capped at 0, so one anomalous feature cannot offset another.
    """
    weights = np.zeros(positive.shape[1])
    positive_mean = positive.mean(axis=0)
    penalty = np.append(
        0, np.full(len(weights) - 1, _REGULARIZATION_STRENGTH / len(positive))
    )
    optimizer = Adam([weights], _LEARNING_RATE, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        positive_logits = positive @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            _softplus(unlabelled_logits).mean()
            - prior * _softplus(positive_logits).mean()
        )
        correction_grad = prior * _sigmoid(positive_logits) @ positive / len(positive)
        positive_grad = correction_grad - prior * positive_mean
        negative_grad = (
            _sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled) - correction_grad
        )
        # A negative-class risk below zero indicates overfitting, so reverse its gradient.
        gradient = (
            positive_grad + negative_grad if negative_risk >= 0 else -negative_grad
        )
        optimizer.step([gradient + penalty * weights])
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def _sample_features(docs: DataFrame, max_rows: int) -> np.ndarray:
    def with_features(df: DataFrame) -> DataFrame:
        return annotate(
            df,
            "features array<double>",
            lambda texts: (list(extract_text_features(texts)),),
        )

    sample = bounded_sample(docs.select("doc_id", "text"), max_rows, with_features)
    features = sample.select("features").toArrow()["features"].combine_chunks()
    return features.flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _count_repeated_ngrams(words: Terms) -> list[np.ndarray]:
    """For each n-gram size, count the n-grams that repeat an earlier one in the same text."""
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    words_left = words.offsets[1:][text_ids] - np.arange(len(text_ids))
    starts = np.arange(len(text_ids))
    ngram_ids = text_ids
    repeat_counts = []
    for length in range(1, max(_NGRAM_SIZES) + 1):
        # Only a repeated n-gram can be the prefix of a longer repeated n-gram.
        in_bounds = words_left[starts] >= length
        starts = starts[in_bounds]
        keys = ngram_ids[in_bounds] << 32 | words.ids[starts + length - 1]
        order = np.argsort(keys)
        starts = starts[order]
        equals_previous = np.diff(keys[order], prepend=-1, append=-1) == 0
        repeat_counts.append(
            np.bincount(
                text_ids[starts[equals_previous[:-1]]], minlength=len(words.counts)
            )
        )
        is_repeated = equals_previous[:-1] | equals_previous[1:]
        starts = starts[is_repeated]
        ngram_ids = np.cumsum(~equals_previous[:-1])[is_repeated]
    return [repeat_counts[length - 1] for length in _NGRAM_SIZES]


def _build_design_matrix(
    features: np.ndarray, baseline: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    deviation = (features - baseline) / scale
    return np.column_stack(
        (np.ones(len(deviation)), np.maximum(deviation, 0), np.maximum(-deviation, 0))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))
