"""Linear support vector machine for sparse rows, with Platt scaling to calibrate its margins."""

from collections.abc import Sequence

import numpy as np

# A row's feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


def fit_linear_svm(
    rows: Sequence[SparseRow],
    signs: Sequence[int],
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_passes: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise half their squared norm plus `cost` times hinge loss.

    Uses dual coordinate descent (Hsieh et al., ICML 2008): each row's dual variable is set in turn
    to its optimum within `[0, cost]`, until no projected gradient exceeds `tolerance`.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (indices, values), sign, old_alpha = rows[i], signs[i], alphas[i]
            gradient = sign * (float(weights[indices] @ values) + bias) - 1
            alphas[i] = min(max(old_alpha - gradient / hessian_diag[i], 0.0), cost)
            if step := (alphas[i] - old_alpha) * sign:
                max_violation = max(max_violation, abs(gradient))
                weights[indices] += step * values
                bias += step
        if max_violation < tolerance:
            break
    return weights, bias


def fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to the log-odds of label 1 (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the slope stays finite for separable classes.
    """
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    inputs, params = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        log_odds = inputs @ candidate
        return sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    for _ in range(50):
        probs = sigmoid(inputs @ params)
        hessian = inputs.T * (
            sample_weights * probs * (1 - probs)
        ) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, inputs.T @ (sample_weights * (targets - probs))
        )
        params = min(
            (params + newton_step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return float(params[0]), float(params[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
