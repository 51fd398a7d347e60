"""Probability calibration for raw classifier scores."""

import numpy as np

_MAX_ITERATIONS = 1000
_L2_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (divisor of ``logits``) that minimizes log loss, or 1.0 if either class is missing.

    See Guo et al., "On Calibration of Modern Neural Networks".
    """
    if len(np.unique(labels)) < 2:
        return 1.0
    targets = _smooth_labels(labels)
    temperatures = np.geomspace(0.01, 100, 401)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | None = None
) -> np.ndarray:
    """Fit a logistic regression and return one coefficient per feature, followed by the intercept.

    Feature coefficients are non-negative, so increasing a feature never lowers the score.
    Samples are weighted in proportion to ``sample_weights``, or equally by default.
    """
    means = features.mean(axis=0)
    targets = _smooth_labels(labels)
    weights = _normalize_sample_weights(labels, sample_weights)
    design_matrix = np.column_stack((features - means, np.ones(len(labels))))
    coefs = np.zeros(design_matrix.shape[1])
    lower_bounds = [*[0] * len(means), -np.inf]
    # Coordinate descent. A quarter of a column's weighted sum of squares bounds the curvature, so no step overshoots.
    curvatures = weights @ np.square(design_matrix) / 4 + _L2_PENALTY
    for _ in range(_MAX_ITERATIONS):
        for i, column in enumerate(design_matrix.T):
            gradient = (weights * column) @ (
                sigmoid(design_matrix @ coefs) - targets
            ) + _L2_PENALTY * coefs[i]
            coefs[i] = max(coefs[i] - gradient / curvatures[i], lower_bounds[i])
    return np.append(coefs[:-1], coefs[-1] - means @ coefs[:-1])


def prior_logit(labels: np.ndarray, sample_weights: np.ndarray | None = None) -> float:
    """Return the log odds of label 1, with add-one (Laplace) smoothing."""
    positives = _normalize_sample_weights(labels, sample_weights) @ labels
    return float(np.log((positives + 1) / (len(labels) - positives + 1)))


def _normalize_sample_weights(
    labels: np.ndarray, sample_weights: np.ndarray | None
) -> np.ndarray:
    """Scale sample weights to a mean of one, so that weighting does not inflate the sample size."""
    return (
        np.ones(len(labels))
        if sample_weights is None
        else sample_weights * len(labels) / sample_weights.sum()
    )


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth labels towards 0.5 by class count, as in Platt scaling, to avoid overconfidence on small samples."""
    positives = labels.sum()
    return np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
