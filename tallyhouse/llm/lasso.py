"""Lasso logistic regression on a bounded sample, using cyclic coordinate descent."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_SWEEPS = 200
# Most weights stay 0, so zero weights are only revisited in periodic full sweeps.
_FULL_SWEEP_EVERY = 20
_TOLERANCE = 1e-3


class SparseFeature(NamedTuple):
    """The row indices and values of a feature's nonzero entries in the sample."""

    rows: np.ndarray
    values: np.ndarray


def logistic(margin: Column) -> Column:
    """Convert a column of log-odds to probabilities."""
    return (1 + F.tanh(margin / 2)) / 2


def probability(margin: np.ndarray) -> np.ndarray:
    """Convert an array of log-odds to probabilities; the NumPy equivalent of `logistic`."""
    return (1 + np.tanh(margin / 2)) / 2


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_lasso(
    features: Sequence[SparseFeature],
    labels: np.ndarray,
    l1: float,
    l2: float = 0.0,
    lowest: float = -np.inf,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise summed log loss + l1 |w| + l2 w^2 / 2.

    Weights are bounded below by `lowest`. Unless both classes are present, the result is the prior
    log-odds with all-zero weights.
    """
    if len(set(labels.tolist())) < 2:
        return prior_log_odds(labels), np.zeros(len(features))

    margin = np.full(len(labels), prior_log_odds(labels))

    def update_weight(
        feature: SparseFeature, weight: float, l1: float, l2: float, lowest: float
    ) -> float:
        """Take a Newton step, update `margin` in place and return the new weight.

        The step is clipped so no margin changes by more than 1, which ensures the loss decreases.
        """
        rows, values = feature
        p = probability(margin[rows])
        curvature = (values * values * p * (1 - p)).sum() + l2 + 1e-9
        linear_term = weight * (curvature - l2) - (values * (p - labels[rows])).sum()
        target = max(
            np.sign(linear_term) * max(abs(linear_term) - l1, 0) / curvature, lowest
        )
        max_step = 1 / np.abs(values).max(initial=1e-9)
        new_weight = min(max(target, weight - max_step), weight + max_step)
        margin[rows] += (new_weight - weight) * values
        return new_weight

    intercept_feature = SparseFeature(np.arange(len(labels)), np.ones(len(labels)))
    intercept = prior_log_odds(labels)
    weights = np.zeros(len(features))
    for sweep in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0
        for j in range(len(features)) if is_full_sweep else np.flatnonzero(weights):
            weights[j] = update_weight(features[j], weights[j], l1, l2, lowest)
        intercept = update_weight(intercept_feature, intercept, 0, 0, -np.inf)
        if (
            is_full_sweep
            and np.abs(weights - previous_weights).max(initial=0) < _TOLERANCE
        ):
            break
    return float(intercept), weights
