"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

``P(grade > k) = sigmoid(score - thresholds[k])``, where the score is the sum of the weights of the
features present. All thresholds share the same weights.
"""

from collections.abc import Sequence

import numpy as np

_MAX_SWEEPS = 300
_TOLERANCE = 1e-3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def fit_ordinal(
    rows_by_feature: Sequence[np.ndarray],
    grades: np.ndarray,
    counts: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit maximum-likelihood weights and ascending thresholds with coordinate-wise Newton steps.

    ``rows_by_feature[j]`` lists the rows that have feature ``j``. ``grades`` are consecutive
    integers from 0, and row ``i`` represents ``counts[i]`` examples. ``l1_penalty`` keeps most
    weights at 0, and weights are non-negative so that harmless words cannot offset harmful ones.
    """
    cdf = np.cumsum(np.bincount(grades, counts))[:-1] / counts.sum()
    thresholds = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
    weights = np.zeros(len(rows_by_feature))
    scores = np.zeros(len(grades))

    def update_weight(feature: int) -> float:
        rows = rows_by_feature[feature]
        upper = sigmoid(thresholds[grades[rows] + 1] - scores[rows])
        lower = sigmoid(thresholds[grades[rows]] - scores[rows])
        gradient = counts[rows] @ (upper + lower - 1) - l1_penalty
        curvature = counts[rows] @ (upper * (1 - upper) + lower * (1 - lower)) + 1e-9
        step = max(min(gradient / curvature, 1), -1, -weights[feature])
        weights[feature] += step
        scores[rows] += step
        return abs(step)

    def update_threshold(k: int) -> float:
        below = counts * (grades == k - 1)
        above = counts * (grades == k)
        prob = sigmoid(thresholds[k] - scores)
        gaps = np.diff(thresholds[k - 1 : k + 2])
        gap_grads = np.array([below.sum(), above.sum()]) / np.expm1(gaps)
        gradient = below @ (1 - prob) - above @ prob + gap_grads[0] - gap_grads[1]
        curvature = (below + above) @ (prob * (1 - prob)) - (
            gap_grads / np.expm1(-gaps)
        ).sum()
        step = np.clip(
            gradient / (curvature + 1e-9), -min(1, gaps[0] / 2), min(1, gaps[1] / 2)
        )
        thresholds[k] += step
        return abs(step)

    for sweep in range(_MAX_SWEEPS):
        # Zero weights rarely change, so only revisit them on periodic full sweeps.
        is_full_sweep = sweep % 10 == 0
        features = range(len(weights)) if is_full_sweep else np.flatnonzero(weights)
        steps = [
            *map(update_weight, features),
            *map(update_threshold, range(1, len(thresholds) - 1)),
        ]
        if is_full_sweep and max(steps, default=0) < _TOLERANCE:
            break
    return weights, thresholds[1:-1]
