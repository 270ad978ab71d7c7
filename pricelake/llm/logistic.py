"""Regularised logistic regression on a bounded sample of labelled rows."""

from collections.abc import Callable

import numpy as np

MatVec = Callable[[np.ndarray], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    matvec: MatVec,
    rmatvec: MatVec,
    labels: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    steps: int = 1000,
) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by accelerated proximal gradient descent (Beck and Teboulle, 2009).

    The feature matrix is accessed only through ``matvec`` (``X @ v``) and ``rmatvec``
    (``X.T @ v``), so it may be dense or sparse. It is centred implicitly to speed up convergence.
    The intercept is not regularised.
    """
    n_samples = len(labels)
    means = rmatvec(np.ones(n_samples)) / n_samples

    def compute_logits(coefs: np.ndarray) -> np.ndarray:
        return matvec(coefs[1:]) + (coefs[0] - means @ coefs[1:])

    def compute_gradient(residuals: np.ndarray) -> np.ndarray:
        return (
            np.append(residuals.sum(), rmatvec(residuals) - means * residuals.sum())
            / n_samples
        )

    eigenvector = np.random.RandomState(0).normal(size=len(means) + 1)
    for _ in range(30):
        eigenvector = compute_gradient(
            compute_logits(eigenvector / np.linalg.norm(eigenvector))
        )
    step_size = 1 / (0.3 * np.linalg.norm(eigenvector) + ridge)

    penalty_mask = np.arange(len(eigenvector)) > 0
    coefs = lookahead = np.zeros(len(eigenvector))
    for step in range(steps):
        gradient = (
            compute_gradient(sigmoid(compute_logits(lookahead)) - labels)
            + ridge * penalty_mask * lookahead
        )
        updated = lookahead - step_size * gradient
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * lasso * penalty_mask, 0
        )
        coefs, lookahead = updated, updated + step / (step + 3) * (updated - coefs)
    return coefs[1:], float(coefs[0] - means @ coefs[1:])
