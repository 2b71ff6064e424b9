"""The cumulative-link model with a logistic link (McCullagh, 1980).

All grades share one weight vector. With `score = weights . features` and ascending thresholds,

    P(grade >= k) = sigmoid(score - thresholds[k - 1])
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from clickloom.llm.quality.features import SparseRows

# Each grade gets a featureless pseudo-observation with this weight, which keeps all thresholds finite.
PRIOR_WEIGHT = 0.01
_LBFGS_HISTORY_SIZE = 8

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one row per score with P(grade >= k) for k >= 1."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseRows,
    grades: np.ndarray,
    levels: int,
    num_features: int,
    l2: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `num_features` weights and `levels - 1` thresholds by penalised maximum likelihood."""
    initial_params = np.zeros(num_features + levels - 1)
    params = _minimize(
        penalised_loss(features, grades, levels, num_features, l2),
        initial_params,
        iterations,
    )
    return params[:num_features], np.cumsum(
        _threshold_increments(params[num_features:])
    )


def penalised_loss(
    features: SparseRows, grades: np.ndarray, levels: int, num_features: int, l2: float
) -> Objective:
    """Build an objective that returns the L2-penalised negative log likelihood and its gradient.

    The parameters are the weights, the first threshold, and the logarithms of the gaps between
    consecutive thresholds. This parameterization keeps the thresholds in ascending order.
    """
    sample_weights = np.append(np.ones(len(grades)), np.full(levels, PRIOR_WEIGHT))
    grades = np.append(grades, np.arange(levels))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        increments = _threshold_increments(params[num_features:])
        thresholds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        gaps = np.concatenate([[np.inf], increments[1:], [np.inf]])[grades]
        scores = np.append(features.times(weights), np.zeros(levels))
        logit_below = thresholds[grades] - scores
        logit_above = scores - thresholds[grades + 1]
        # Avoid cancellation with sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)).
        gap_factor = -np.expm1(-gaps)
        losses = (
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(gap_factor)
        )
        grad_lower = sample_weights * (
            _sigmoid(logit_below) + np.exp(-gaps) / gap_factor
        )
        grad_upper = -sample_weights * (
            _sigmoid(logit_above) + np.exp(-gaps) / gap_factor
        )

        grad_thresholds = (
            np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        grad_weights = l2 * weights - features.transposed_times(
            (grad_lower + grad_upper)[:-levels], num_features
        )
        return _dot(sample_weights, losses) + l2 / 2 * _dot(
            weights, weights
        ), np.append(grad_weights, grad_increments)

    return loss_and_gradient


def _threshold_increments(params: np.ndarray) -> np.ndarray:
    return np.append(params[0], np.exp(np.clip(params[1:], -30, 30)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike BLAS, the summation order does not depend on the number of cores."""
    return float(np.einsum("i,i", left, right))


def _minimize(objective: Objective, params: np.ndarray, iterations: int) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -_dot(gradient, step) < 1e-9 * (1 + loss):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step = step / 2
        grad_delta = trial[1] - gradient
        if _dot(step, grad_delta) > 1e-12:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction
