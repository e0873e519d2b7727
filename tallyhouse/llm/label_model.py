"""Weak supervision: learn from labeler votes without ground-truth labels.

Both steps operate on distinct vote and feature patterns, weighted by their counts. The number of
patterns is bounded by the number of labelers and features, regardless of the Spark row count.
See Dawid and Skene (1979), and Ratner et al., "Data Programming" (NeurIPS 2016).
"""

from __future__ import annotations

import numpy as np

# Weight of each labeler's prior accuracy, in pseudo-observations.
_PRIOR_WEIGHT = 20
_ACCURACY_RANGE = (0.55, 0.99)
_TOLERANCE = 1e-8
_MAX_STEPS = 2000


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds (the inverse of `logistic`)."""
    return np.log(probability / (1 - probability))


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior_accuracy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's soft label by expectation-maximisation.

    `votes` has one row per pattern and one column per labeler, with values +1, -1, or 0 (abstain).
    Assumes independent labeler errors and a uniform class prior.
    """
    accuracy = prior_accuracy
    vote_counts = counts @ (votes != 0)
    for _ in range(_MAX_STEPS):
        p_positive = logistic(votes @ log_odds(accuracy))
        n_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        estimate = (n_correct + _PRIOR_WEIGHT * prior_accuracy) / (
            vote_counts + _PRIOR_WEIGHT
        )
        previous = accuracy
        accuracy = np.clip(estimate, *_ACCURACY_RANGE)
        if np.abs(accuracy - previous).max() < _TOLERANCE:
            break
    return accuracy, logistic(votes @ log_odds(accuracy))


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, with a unit normal prior centred on `prior`.

    Uses Newton's method with backtracking: each step is halved until the loss does not increase.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - soft_labels * logits)
        return cross_entropy + np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = logistic(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + weights - prior
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
