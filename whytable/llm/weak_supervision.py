"""Weak supervision: train a classifier from labeling function votes, without ground truth.

The label model and the classifier need only the count of each combination of votes and features.
Spark aggregates those counts, so the computation here does not grow with corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior for each labeling function: a pseudo-count of votes and their accuracy.
_PRIOR_VOTES = 20
_PRIOR_ACCURACY = 0.85
_ACCURACY_RANGE = (0.51, 0.99)

# Soft label used when every labeling function abstains.
_UNSUPPORTED = 0.05

_L2_PENALTY = 0.01
_TOLERANCE = 1e-6


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, using expectation-maximisation.

    ``votes`` has one row per combination, with values 1, -1 or 0 (abstain). Labeling functions are
    assumed to be conditionally independent given the true label and better than chance, so their
    accuracies can be inferred from their agreement.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    # Skip single-vote rows: their posterior equals the accuracy, so fixed points are unaffected.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    while True:
        posterior = compute_soft_labels(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        updated = np.clip(
            (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / total_votes,
            *_ACCURACY_RANGE,
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each combination of votes."""
    return np.where(
        votes.any(axis=1), _sigmoid(votes @ logit(accuracies)), _UNSUPPORTED
    )


def train_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the soft labels; return the intercept, vote and feature weights.

    A small L2 penalty shrinks the weights towards an accuracy-weighted vote, which is also the
    result for empty input.
    """
    inputs = np.column_stack([np.ones(len(counts)), votes, features])
    labels = compute_soft_labels(votes, accuracies)
    bias = logit(_UNSUPPORTED)
    prior = np.concatenate(
        [[bias], logit(accuracies) - bias, np.zeros(features.shape[1])]
    )

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + _L2_PENALTY / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    while True:
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - labels)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (inputs.T * (counts * predicted * (1 - predicted))) @ inputs
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(prior)), gradient)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
