"""Linear classifiers fitted to in-memory samples by Newton's method. The last weight is the intercept."""

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_svm(
    features: np.ndarray,
    is_positive: np.ndarray,
    cost: float,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss, solved in the primal (Chapelle, 2007)."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features[~is_positive] *= -1
    ridge = np.eye(signed_features.shape[1]) / (2 * cost)
    weights = np.zeros(signed_features.shape[1]) if start is None else start.copy()

    def loss(w: np.ndarray) -> float:
        return w @ ridge @ w + np.square(np.maximum(0, 1 - signed_features @ w)).sum()

    for _ in range(_MAX_ITERATIONS):
        support_vectors = signed_features[signed_features @ weights < 1]
        step = (
            np.linalg.solve(
                support_vectors.T @ support_vectors + ridge, support_vectors.sum(axis=0)
            )
            - weights
        )
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights += step
    return weights


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression with L2 regularization towards `prior` (zero by default)."""
    design = np.column_stack([features, np.ones(len(features))])
    prior = np.zeros(design.shape[1]) if prior is None else prior
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + ridge * (weights - prior)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
