"""Cumulative-link regression (McCullagh, 1980) on sparse features.

All grades share one linear score: the probability of at least the k-th grade is
``sigmoid(score - thresholds[k - 1])``, with increasing thresholds.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import offsets_to_row_indices

_BATCH_SIZE = 64
_WEIGHT_LEARNING_RATE = 8.0
_THRESHOLD_LEARNING_RATE = 0.3


class SparseRows(NamedTuple):
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def between(self, start: int, end: int) -> "SparseRows":
        offsets = self.offsets[start : end + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.features[entries], self.values[entries]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_row_indices(self.offsets),
            weights[self.features] * self.values,
            len(self.offsets) - 1,
        )


class OrdinalModel(NamedTuple):
    """A fitted model, with ``grades`` in ascending order and one threshold between each adjacent pair."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """Return P(grade >= g) for each row and grade g, followed by a column of zeros."""
        return _tail_probabilities(rows.dot(self.weights), self.thresholds)


def fit_ordinal(
    rows: SparseRows, ratings: np.ndarray, num_features: int, l1: float, epochs: int
) -> OrdinalModel:
    """Fit by maximum likelihood with FTRL-Proximal (McMahan et al., 2013). Rows must be in random order.

    A weight stays at zero unless its accumulated gradient exceeds ``l1`` per epoch, which prevents overfitting to
    rare words. Thresholds are parameterised as the first threshold and the log of each gap, so they cannot cross.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    weights = np.zeros(num_features)
    if len(grades) < 2:
        return OrdinalModel(weights, np.empty(0), grades)
    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    threshold_params = np.concatenate(
        [initial_thresholds[:1], np.log(np.diff(initial_thresholds))]
    )
    ftrl_z = np.zeros(num_features)
    ftrl_n = np.ones(num_features)
    param_grad_sq_sum = np.ones(len(threshold_params))
    batches = []
    for start in range(0, len(ranks), _BATCH_SIZE):
        batch = rows.between(start, start + _BATCH_SIZE)
        active, local_indices = np.unique(batch.features, return_inverse=True)
        batches.append(
            (
                active,
                batch._replace(features=local_indices.astype(np.int32)),
                ranks[start : start + _BATCH_SIZE],
            )
        )
    for epoch in range(1, epochs + 1):
        for active, batch, batch_ranks in batches:
            score_grad, threshold_grad = compute_gradients(
                batch.dot(weights[active]),
                _compute_thresholds(threshold_params),
                batch_ranks,
            )
            entry_grad = np.repeat(score_grad, np.diff(batch.offsets)) * batch.values
            weight_grad = np.bincount(batch.features, entry_grad, len(active))
            old_n = ftrl_n[active]
            new_n = old_n + weight_grad**2
            new_z = (
                ftrl_z[active]
                + weight_grad
                - (np.sqrt(new_n) - np.sqrt(old_n))
                / _WEIGHT_LEARNING_RATE
                * weights[active]
            )
            ftrl_n[active], ftrl_z[active] = new_n, new_z
            weights[active] = (
                (np.clip(new_z, -l1 * epoch, l1 * epoch) - new_z)
                * _WEIGHT_LEARNING_RATE
                / np.sqrt(new_n)
            )
            param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
                [[1], np.exp(threshold_params[1:])]
            )
            param_grad_sq_sum += param_grad**2
            threshold_params -= (
                _THRESHOLD_LEARNING_RATE * param_grad / np.sqrt(param_grad_sq_sum)
            )
    return OrdinalModel(weights, _compute_thresholds(threshold_params), grades)


def compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds."""
    tails = _tail_probabilities(scores, thresholds)
    p_at_least = tails[np.arange(len(ranks)), ranks]
    p_above = tails[np.arange(len(ranks)), ranks + 1]
    gap_term = 1 / np.expm1(np.diff(thresholds, prepend=-np.inf, append=np.inf))[ranks]
    num_bounds = len(thresholds) + 2
    lower_bound_grad = np.bincount(ranks, 1 - p_at_least + gap_term, num_bounds)
    bound_grad = lower_bound_grad - np.bincount(
        ranks + 1, p_above + gap_term, num_bounds
    )
    return p_at_least + p_above - 1, bound_grad[1:-1]


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh(margins / 2)) / 2
