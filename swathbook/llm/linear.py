"""Logistic regression on sparse binary features and a few numeric features, fitted in memory on a bounded sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from swathbook.llm.arrays import SortedKeys, sizes_to_offsets

# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83
PENALTY = 1.0
# Weights are regularised toward this fraction of their naive Bayes value, so that a word keeps some weight even if
# other words explain all of its examples.
NAIVE_BAYES_WEIGHT = 0.5


class Examples(NamedTuple):
    """Feature rows. Row ``r`` has the next ``sizes[r]`` distinct hashes in ``present`` and numeric ``numbers[r]``."""

    present: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray

    def where(self, mask: np.ndarray) -> "Examples":
        """Filter rows by a boolean mask."""
        return Examples(
            self.present[np.repeat(mask, self.sizes)],
            self.sizes[mask],
            self.numbers[mask],
        )

    def with_number(self, values: np.ndarray) -> "Examples":
        """Return the rows with ``values`` appended as a numeric feature."""
        return self._replace(numbers=np.column_stack([self.numbers, values]))

    def occurrences(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse COO matrix (rows, columns, values) over the sorted ``features``, with L2-normalised rows."""
        match_indices, cols = SortedKeys(features).find(self.present)
        rows = (
            np.searchsorted(sizes_to_offsets(self.sizes), match_indices, side="right")
            - 1
        )
        return rows, cols, np.bincount(rows)[rows] ** -0.5


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights for the sorted binary ``features`` and for the numeric features."""

    features: np.ndarray
    weights: np.ndarray
    number_weights: np.ndarray
    bias: float

    def predict(self, examples: Examples) -> np.ndarray:
        """Return the positive-class probability of each row."""
        rows, cols, values = examples.occurrences(self.features)
        sparse_margins = np.bincount(
            rows, self.weights[cols] * values, len(examples.sizes)
        )
        return sigmoid(
            sparse_margins + examples.numbers @ self.number_weights + self.bias
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_linear(examples: Examples, labels: np.ndarray) -> LinearModel:
    """Fit a binary classifier on features scaled by their log-count ratios (Wang and Manning, ACL 2012).

    Only features significantly associated with the positive class get a weight. Otherwise the small weights of common
    words would accumulate and dominate the prediction for a long text, so benign padding could mask any content.
    """
    features, ratios = _select_features(examples, labels)
    rows, cols, values = examples.occurrences(features)
    means = examples.numbers.sum(axis=0) / max(1, len(labels))
    dense_features = np.column_stack([examples.numbers - means, np.ones(len(labels))])
    prior = np.log((labels.sum() + 0.01) / ((~labels).sum() + 1))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sparse_weights, dense_weights = np.split(weights, [len(features)])
        sparse_margins = np.bincount(
            rows,
            ((sparse_weights + NAIVE_BAYES_WEIGHT) * ratios)[cols] * values,
            len(labels),
        )
        margins = sparse_margins + dense_features @ dense_weights + prior
        errors = sigmoid(margins) - labels
        feature_errors = np.bincount(cols, errors[rows] * values, len(features))
        gradient = np.concatenate([feature_errors * ratios, errors @ dense_features])
        loss = (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + PENALTY / 2 * weights @ weights
        )
        return loss, gradient + PENALTY * weights

    sparse_weights, dense_weights = np.split(
        _minimise(loss_and_gradient, len(features) + dense_features.shape[1]),
        [len(features)],
    )
    return LinearModel(
        features,
        (sparse_weights + NAIVE_BAYES_WEIGHT) * ratios,
        dense_weights[:-1],
        prior + dense_weights[-1] - means @ dense_weights[:-1],
    )


def _select_features(
    examples: Examples, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in positive rows (by G-test), and their log-count ratios."""
    features, positive_counts = np.unique(
        examples.where(labels).present, return_counts=True
    )
    negative_hashes = examples.where(~labels).present
    negative_hashes.sort()
    negative_counts = np.searchsorted(
        negative_hashes, features, side="right"
    ) - np.searchsorted(negative_hashes, features)

    class_sizes = np.array([[labels.sum()], [(~labels).sum()]])
    feature_counts = np.array([positive_counts, negative_counts])
    observed = np.array([feature_counts, class_sizes - feature_counts])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / max(1, len(labels))
    g_statistic = 2 * np.sum(
        observed * np.log(observed.clip(min=1) / expected.clip(min=1e-9)), axis=(0, 1)
    )
    rates = (feature_counts + class_sizes / max(1, len(labels))) / (class_sizes + 1)
    is_selected = (g_statistic >= MIN_G_STATISTIC) & (rates[0] > rates[1])
    return features[is_selected], np.log(rates[0, is_selected] / rates[1, is_selected])


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_iterations: int = 100,
) -> np.ndarray:
    """Return the minimiser of a strictly convex objective, using L-BFGS initialised at zero."""
    point, history = np.zeros(size), deque(maxlen=10)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction = direction + step * (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            )
        if -gradient @ direction < 1e-5 * (1 + value):
            break
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point
