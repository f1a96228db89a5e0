"""Weak supervision from noisy labeling functions (Ratner et al., "Data Programming", 2016).

A labeling function votes 1 or -1, or abstains with 0. Assuming the functions are conditionally
independent given the true label, their accuracies can be estimated from how often they agree. The
model is fitted on counts of distinct vote patterns, so its size does not depend on the corpus. The
resulting soft labels are then used to train a standard classifier.
"""

import warnings
from typing import NamedTuple

import numpy as np

from cellarsweep.llm.newton import (
    ConvergenceWarning,
    Objective,
    SparseHessian,
    SparseMatrix,
    logistic,
    minimize,
)

# Pseudo-count, in spans, used to smooth the accuracy and class prior estimates.
PRIOR_VOTES = 20
RIDGE = 1.0
MAX_ITERATIONS = 20_000

_TOLERANCE = 1e-5


class LabelModel(NamedTuple):
    """Labeling function accuracies, the fraction of positive spans, and per-pattern soft labels."""

    reliabilities: np.ndarray
    class_prior: float
    labels: np.ndarray


def log_odds(probs: np.ndarray | float) -> np.ndarray:
    return np.log(probs / (1 - probs))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior_accuracies: np.ndarray
) -> LabelModel:
    """Estimate accuracies and class priors by expectation-maximisation, without clipping them.

    Which labeling functions vote on a span is itself informative, so each set of voters has its own
    class prior. A single vote cannot be compared with any other, so it does not affect the fit, and
    its confidence is the accuracy of its labeling function.
    """

    def smoothed_rate(
        hits: np.ndarray, trials: np.ndarray, prior_mean: np.ndarray | float
    ) -> np.ndarray:
        return (hits + PRIOR_VOTES * prior_mean) / (trials + PRIOR_VOTES)

    has_voted = votes != 0
    overlap_counts = counts * (has_voted.sum(axis=1) > 1)
    voter_bitmask = has_voted @ (1 << np.arange(votes.shape[1]))
    accuracies = prior_accuracies
    priors = np.full(len(votes), 0.5)
    for _ in range(MAX_ITERATIONS):
        labels = logistic(log_odds(priors) + votes @ log_odds(accuracies))
        correct = (overlap_counts * labels) @ (votes > 0) + (
            overlap_counts * (1 - labels)
        ) @ (votes < 0)
        prev_params = np.append(accuracies, priors)
        accuracies = smoothed_rate(
            correct, overlap_counts @ has_voted, prior_accuracies
        )
        positives, totals = (
            np.bincount(voter_bitmask, overlap_counts * weight)
            for weight in (labels, 1)
        )
        priors = smoothed_rate(positives, totals, 0.5)[voter_bitmask]
        if np.abs(np.append(accuracies, priors) - prev_params).max() < _TOLERANCE:
            break
    else:
        warnings.warn(
            "the reliabilities have not settled", ConvergenceWarning, stacklevel=2
        )
    covered_counts = counts * has_voted.any(axis=1)
    class_prior = float(
        smoothed_rate(covered_counts @ labels, covered_counts.sum(), 0.5)
    )
    return LabelModel(accuracies, class_prior, labels)


def train_classifier(
    features: SparseMatrix,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    offset: float = 0,
) -> np.ndarray:
    """Fit logistic regression on soft ``labels``. Weights of unseen features stay at ``prior``."""
    transposed = features.transposed()
    squared = transposed._replace(value=np.square(features.value))

    def loss(weights: np.ndarray) -> float:
        logits = offset + features @ weights
        penalty = RIDGE * np.square(weights - prior).sum() / 2
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalty

    def gradient_and_hessian(weights: np.ndarray) -> tuple[np.ndarray, SparseHessian]:
        probs = logistic(offset + features @ weights)
        curvature = counts * probs * (1 - probs)
        gradient = transposed @ (counts * (probs - labels)) + RIDGE * (weights - prior)
        return gradient, SparseHessian(
            lambda step: transposed @ (curvature * (features @ step)) + RIDGE * step,
            squared @ curvature + RIDGE,
        )

    return minimize(Objective(loss, gradient_and_hessian), prior)
