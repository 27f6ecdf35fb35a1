"""Logistic regression by Newton's method, using sums that can be aggregated across partitions."""

from collections.abc import Callable

import numpy as np

# Newton's method stops once the expected log-likelihood gain of a step falls below this value.
_CONVERGENCE_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def loss_sums(
    inputs: np.ndarray, labels: np.ndarray, weights, model: np.ndarray
) -> np.ndarray:
    """Return the weighted log-loss and derivatives as ``[[Hessian, gradient], [gradient, loss]]``.

    A badly misclassified row has near-zero curvature, which would make the Newton step overshoot.
    Its curvature is floored so that one step moves it roughly to the decision boundary.
    """
    margins = inputs @ model
    probs = sigmoid(margins)
    min_curvature = np.abs(probs - labels) / (2 + np.abs(margins))
    scaled = (
        inputs
        * np.sqrt(weights * np.maximum(probs * (1 - probs), min_curvature))[:, None]
    )
    sums = np.empty((len(model) + 1, len(model) + 1))
    sums[:-1, :-1] = scaled.T @ scaled
    sums[-1, :-1] = sums[:-1, -1] = inputs.T @ (weights * (probs - labels))
    sums[-1, -1] = np.sum(weights * (np.logaddexp(0, margins) - labels * margins))
    return sums


def minimise(
    loss_sums_fn: Callable[[np.ndarray], np.ndarray],
    initial_model: np.ndarray,
    ridge: float,
    prior: np.ndarray | float = 0.0,
    max_passes: int = 60,
) -> np.ndarray:
    """Minimise the loss with an L2 penalty centred on `prior`, and return the best model found.

    `loss_sums_fn` is called at most `max_passes` times. A step that increases the loss is halved,
    so the result is never worse than `initial_model`.
    """
    best_model = initial_model
    best_loss = np.inf
    step = np.zeros_like(initial_model)
    for _ in range(max_passes):
        model = best_model + step
        sums = loss_sums_fn(model)
        loss = sums[-1, -1] + ridge / 2 * np.sum((model - prior) ** 2)
        if loss > best_loss:
            step = step / 2
            continue
        best_model, best_loss = model, loss
        gradient = sums[-1, :-1] + ridge * (model - prior)
        step = -np.linalg.solve(sums[:-1, :-1] + ridge * np.eye(len(model)), gradient)
        if -gradient @ step / 2 < _CONVERGENCE_TOLERANCE:
            break
    return best_model


def fit(inputs: np.ndarray, labels: np.ndarray, ridge: float, prior=None) -> np.ndarray:
    """Fit a model to in-memory rows. Empty input returns the prior, which defaults to zeros."""
    prior = np.zeros(inputs.shape[1]) if prior is None else np.array(prior, float)
    return minimise(
        lambda model: loss_sums(inputs, labels, 1.0, model), prior, ridge, prior
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map holdout margins to calibrated log-odds.

    With few rows, regularisation keeps the mapping close to the identity.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    slope, intercept = fit(inputs, labels, ridge=1.0, prior=(1, 0))
    return float(slope), float(intercept)
