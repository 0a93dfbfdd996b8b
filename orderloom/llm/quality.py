"""A text quality classifier trained with positive-unlabeled (PU) learning, so it needs no negative examples.

It is trained on trusted documents and unlabeled web text. The fraction of high-quality web text comes from best
bin estimation on a trusted-vs-web classifier (Garg et al., "Mixture Proportion Estimation and PU Learning",
2021). The final classifier then minimizes the non-negative unbiased risk of Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator" (2017).
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_list_array
from orderloom.llm.corpus import bounded_sample
from orderloom.llm.repetition import measure_repetition
from orderloom.llm.words import VERBATIM, TokenizedTexts, make_text_udf

_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation, ".,")
_REPETITION_RATIOS = (
    "dup_line_share",
    "top_2gram_share",
    "dup_3gram_share",
    "dup_10gram_share",
)
_N_FEATURES = 5 + len(_CHARACTER_CLASSES) + len(_REPETITION_RATIOS)
# Knots of each feature's piecewise linear basis, in standard deviations from the trusted median.
_KNOTS = (0.5, 1.5)
_SCORE_BINS = 200
_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over feature deviations from ``centre``. ``prior`` is the fraction of high-quality web text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept plus clipped hinge terms in both directions for each feature."""
        standardized = (features - self.centre) / self.spread
        hinges = [
            np.clip(sign * standardized - knot, 0, 2)
            for sign in (1, -1)
            for knot in _KNOTS
        ]
        return np.hstack([np.ones((len(features), 1)), *hinges])

    def score(self, features: Column | str) -> Column:
        """Score a :func:`quality_features` column from 0 to 1, where higher means better quality."""

        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (self.terms(_to_feature_matrix(batch)) * self.weights).sum(axis=1)
                )
            )

        return F.arrow_udf(predict_batch, "double")(features)


def quality_features(text: Column | str) -> Column:
    """Compute language-independent document features: length, word shapes, character classes and repetition.

    Null text is treated as empty.
    """
    return make_text_udf(_extract_features, "features array<double>")(text).features


def train_quality_model(
    trusted: DataFrame, web: DataFrame, max_examples: int = 30_000
) -> QualityModel:
    """Fit a model to the ``features`` of trusted and unlabeled documents.

    The weights are fitted on at most ``max_examples`` rows of each input, and the prior is estimated from all
    rows. Rows are not deduplicated. If either input is empty, the model scores every text 0.5.
    """
    positive, unlabeled = (_sample_features(df, max_examples) for df in (trusted, web))
    weights = np.zeros(1 + 2 * len(_KNOTS) * _N_FEATURES)
    if not len(positive) or not len(unlabeled):
        return QualityModel(
            np.zeros(_N_FEATURES), np.ones(_N_FEATURES), weights, prior=0.5
        )
    model = QualityModel(
        np.median(positive, axis=0),
        np.maximum(unlabeled.std(axis=0), 0.02),
        weights,
        prior=0.5,
    )
    positive, unlabeled = model.terms(positive), model.terms(unlabeled)

    def log_loss_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _sigmoid(unlabeled @ weights) @ unlabeled / len(unlabeled)
            - _sigmoid(-(positive @ weights)) @ positive / len(positive)
        ) / 2

    model = replace(model, weights=_minimize_with_adam(log_loss_gradient, weights))
    prior = _estimate_prior(*(_score_histogram(df, model) for df in (trusted, web)))
    weights = _minimize_with_adam(
        lambda weights: _risk_gradient(weights, positive, unlabeled, prior),
        model.weights,
    )
    return replace(model, weights=weights, prior=prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` for each input row, including rows with null or empty text.

    The score depends only on the text, not on IDs, duplicate rows or other columns.
    """
    return docs.select("doc_id", model.score(quality_features("text")).alias("score"))


def _extract_features(texts: pa.Array) -> dict[str, pa.Array]:
    words = TokenizedTexts(texts, VERBATIM)
    metrics = measure_repetition(words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(metrics["word_chars"], 1)
    word_lengths = words.ends - words.starts
    columns = [
        np.log(n_words),
        np.log(n_chars / n_words),
        words.total(words.rows, word_lengths == 1) / n_words,
        words.total(words.rows, word_lengths <= 3) / n_words,
        metrics["n_symbols"] / n_chars,
        *(
            words.count_bytes(char_class.encode()) / n_chars
            for char_class in _CHARACTER_CLASSES
        ),
        *(metrics[name] for name in _REPETITION_RATIOS),
    ]
    return {
        "features": to_list_array(
            np.arange(len(texts) + 1) * _N_FEATURES, np.column_stack(columns).ravel()
        )
    }


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, _N_FEATURES)


def _sample_features(df: DataFrame, max_rows: int) -> np.ndarray:
    return _to_feature_matrix(
        bounded_sample(df, max_rows).toArrow()["features"].combine_chunks()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _score_histogram(df: DataFrame, model: QualityModel) -> np.ndarray:
    counts = dict(
        df.groupBy(F.floor(model.score("features") * _SCORE_BINS)).count().collect()
    )
    return np.array([counts.get(bin_idx, 0) for bin_idx in range(_SCORE_BINS + 1)])


def _estimate_prior(trusted_hist: np.ndarray, web_hist: np.ndarray) -> float:
    """Estimate the positive class prior from score histograms using best bin estimation.

    Above a threshold that only positives reach, the web tail fraction equals the prior times the trusted tail
    fraction. The threshold with the lowest upper confidence bound on their ratio is used.
    """
    trusted_tail, web_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted_hist, web_hist)
    )
    trusted_tail, web_tail = trusted_tail[trusted_tail > 0], web_tail[trusted_tail > 0]
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (trusted_hist, web_hist)
    )
    best_bin = np.argmin((web_tail + error_bound) / trusted_tail)
    return min(float(web_tail[best_bin] / trusted_tail[best_bin]), 1.0)


def _risk_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabeled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the mean unlabeled score minus the prior-weighted mean positive score. An estimate
    below zero indicates overfitting, so the step switches to gradient ascent on that term.
    """

    def mean_score_and_gradient(design_matrix: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(design_matrix @ weights)
        return scores.mean(), scores * (1 - scores) @ design_matrix / len(design_matrix)

    (positive_mean, positive_grad), (unlabeled_mean, unlabeled_grad) = (
        mean_score_and_gradient(positive),
        mean_score_and_gradient(unlabeled),
    )
    negative_risk = unlabeled_mean - prior * positive_mean
    negative_grad = unlabeled_grad - prior * positive_grad
    return (
        -negative_grad if negative_risk < 0 else negative_grad - prior * positive_grad
    )


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay, applying weight decay to everything except the intercept."""
    first_moment = 0.0
    second_moment = 0.0
    decay_mask = np.arange(len(weights)) > 0
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * decay_mask * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights
