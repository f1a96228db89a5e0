"""Cumulative-link regression (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector scores each text, and ordered thresholds convert the score to tail
probabilities: P(grade > g) = logistic(score - threshold[g]).

The few text shape features are included from the start. Hashed word features far outnumber the
ratings, so they are added by forward selection (Perkins et al., "Grafting", 2003) when their score
test is significant, until no remaining word passes. The fit is sparse, so memory scales with the
occurrences of the selected words in the sample, however many words are selected.
"""

from dataclasses import dataclass

import numpy as np

from cellarsweep.llm.newton import (
    Objective,
    SparseHessian,
    SparseMatrix,
    logistic,
    minimize,
)
from cellarsweep.llm.tasks import sorted_distinct
from cellarsweep.llm.text_features import NUM_FEATURES, FIRST_SHAPE_FEATURE, Features

RIDGE = 0.3
# Chi-squared threshold for selecting a feature; the false positive rate is about one in a million.
ADMISSION_SCORE = 24.0
ADMITTED_PER_STEP = 16

_NUM_SLICES = 16


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """A fitted model with ascending ``grades`` and a threshold between each adjacent pair.

    Features not listed in ``features`` have zero weight.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: Features, num_texts: int) -> np.ndarray:
        """Return each text's grade probabilities. Texts without features get the lowest grade."""
        weight_index = np.zeros(NUM_FEATURES, np.min_scalar_type(len(self.features)))
        weight_index[self.features] = np.arange(1, len(self.features) + 1)
        weights = np.append(0.0, self.weights)[weight_index[features.feature]]
        scores = np.bincount(features.text, weights * features.value, num_texts)
        has_features = np.bincount(features.text, minlength=num_texts) > 0
        tail_probs = logistic(scores[:, None] - self.thresholds) * has_features[:, None]
        return -np.diff(tail_probs, prepend=1, append=0)


def _build_residual_matrix(
    design: SparseMatrix, ranks: np.ndarray, num_grades: int
) -> SparseMatrix:
    """Build the matrix mapping parameters to how far each score is past its grade's thresholds."""
    has_upper = ranks < num_grades - 1
    has_lower = ranks > 0
    num_weights = design.shape[1]
    sides = ((has_upper, 0, ranks, 1.0), (has_lower, has_upper.sum(), ranks - 1, -1.0))
    entries = []
    for text_mask, row_offset, threshold_index, sign in sides:
        row = row_offset + np.cumsum(text_mask) - 1
        entry_mask = text_mask[design.row]
        entries.append(
            (
                row[design.row[entry_mask]],
                design.column[entry_mask],
                sign * design.value[entry_mask],
            )
        )
        entries.append(
            (
                row[text_mask],
                num_weights + threshold_index[text_mask],
                np.full(text_mask.sum(), -sign),
            )
        )
    shape = has_upper.sum() + has_lower.sum(), num_weights + num_grades - 1
    return SparseMatrix(*map(np.concatenate, zip(*entries)), shape)


def _build_likelihood_objective(
    design: SparseMatrix, ranks: np.ndarray, num_grades: int
) -> Objective:
    """Build the penalized negative log likelihood over the weights followed by the thresholds.

    A grade's probability factors into the probability of being below its upper threshold, that of
    being above its lower threshold, and ``1 - exp(-gap)`` for the gap between the two. The last
    factor keeps the thresholds ordered.
    """
    num_weights = design.shape[1]
    identity = np.eye(num_grades - 1)
    residuals = _build_residual_matrix(design, ranks, num_grades)
    residuals_t = residuals.transposed()
    squared_t = residuals._replace(value=residuals.value**2).transposed()
    gaps = np.hstack(
        [np.zeros((num_grades - 2, num_weights)), np.diff(identity, axis=0)]
    )
    gap_counts = np.bincount(ranks)[1:-1]
    ridge = np.append(np.full(num_weights, RIDGE), np.zeros(num_grades - 1))

    def loss(params: np.ndarray) -> float:
        if (gaps @ params <= 0).any():
            return np.inf
        gap_loss = -gap_counts @ np.log(-np.expm1(-gaps @ params))
        return (
            np.logaddexp(0, residuals @ params).sum() + gap_loss + ridge @ params**2 / 2
        )

    def derivatives(params: np.ndarray) -> tuple[np.ndarray, SparseHessian]:
        probs = logistic(residuals @ params)
        gap_slope = 1 / np.expm1(gaps @ params)
        gradient = (
            residuals_t @ probs - gaps.T @ (gap_counts * gap_slope) + ridge * params
        )
        residual_curvature = probs * (1 - probs)
        gap_curvature = gap_counts * gap_slope * (1 + gap_slope)

        def hessian_product(vector: np.ndarray) -> np.ndarray:
            product = residuals_t @ (
                residual_curvature * (residuals @ vector)
            ) + gaps.T @ (gap_curvature * (gaps @ vector))
            return product + ridge * vector

        return gradient, SparseHessian(
            hessian_product,
            squared_t @ residual_curvature + gaps.T**2 @ gap_curvature + ridge,
        )

    return Objective(loss, derivatives)


def _sums_by_feature(features: Features, terms: np.ndarray, power: int) -> np.ndarray:
    """For each feature, sum ``terms[text] * value**power`` over the texts that contain it.

    The input is processed in slices to keep temporary arrays small.
    """
    sums = np.zeros(features.feature.max(initial=-1) + 1)
    for text, feature, value in zip(
        *(np.array_split(column, _NUM_SLICES) for column in features)
    ):
        sums += np.bincount(feature, terms[text] * value**power, len(sums))
    return sums


def _compute_score_tests(
    features: Features, scores: np.ndarray, ranks: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each feature's score statistic, about twice the log likelihood gained by adding it."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_above = logistic(scores - edges[ranks + 1])
    prob_below = logistic(edges[ranks] - scores)
    gradient = prob_above - prob_below
    curvature = prob_above * (1 - prob_above) + prob_below * (1 - prob_below)
    return _sums_by_feature(features, gradient, 1) ** 2 / (
        _sums_by_feature(features, curvature, 2) + 1
    )


def _append_feature_columns(
    design: SparseMatrix, features: Features, new_ids: np.ndarray
) -> SparseMatrix:
    """Append a design matrix column for each feature in ``new_ids``, which must be sorted."""
    is_new = np.isin(np.arange(features.feature.max(initial=-1) + 1), new_ids)[
        features.feature
    ]
    text, feature, value = (column[is_new] for column in features)
    num_texts, num_columns = design.shape
    new_entries = text, num_columns + np.searchsorted(new_ids, feature), value
    # Use a fixed order so that floating-point sums do not depend on the sample's layout.
    order = np.lexsort((text, feature))
    entries = (np.append(old, new[order]) for old, new in zip(design, new_entries))
    return SparseMatrix(*entries, (num_texts, num_columns + len(new_ids)))


def fit_ordinal_model(features: Features, ratings: np.ndarray) -> OrdinalModel:
    """Fit a model to the texts' ``ratings``, treating each distinct rating as a grade."""
    grades, ranks = np.unique(ratings, return_inverse=True)
    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    if len(grades) == 1:
        return OrdinalModel(grades, thresholds, np.empty(0, int), np.empty(0))
    observed_ids = sorted_distinct(features.feature)
    dense_index = np.zeros(NUM_FEATURES, np.int32)
    dense_index[observed_ids] = np.arange(len(observed_ids))
    features = features._replace(feature=dense_index[features.feature])
    selected_ids = np.empty(0, int)
    weights = np.empty(0)
    design = SparseMatrix(
        np.empty(0, int), np.empty(0, int), np.empty(0), (len(ranks), 0)
    )
    doc_freq = _sums_by_feature(features, np.ones(len(ranks)), 0)
    new_ids = np.flatnonzero(
        (observed_ids >= FIRST_SHAPE_FEATURE) & (doc_freq < len(ranks))
    )

    while True:
        selected_ids = np.append(selected_ids, new_ids)
        design = _append_feature_columns(design, features, new_ids)
        initial_params = np.concatenate([weights, np.zeros(len(new_ids)), thresholds])
        fitted_params = minimize(
            _build_likelihood_objective(design, ranks, len(grades)), initial_params
        )
        weights, thresholds = np.split(fitted_params, [len(selected_ids)])

        score_stats = _compute_score_tests(
            features, design @ weights, ranks, thresholds
        )
        score_stats[selected_ids] = 0
        candidates = np.flatnonzero(score_stats > ADMISSION_SCORE)
        new_ids = np.sort(
            candidates[
                np.argsort(-score_stats[candidates], kind="stable")[:ADMITTED_PER_STEP]
            ]
        )
        if not len(new_ids):
            return OrdinalModel(grades, thresholds, observed_ids[selected_ids], weights)
