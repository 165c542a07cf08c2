"""Gradient-boosted trees (Friedman, 2001), fitted in memory to a bounded sample and evaluated as a Spark expression."""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, from_json, get, lit

from swathbook.llm.linear import sigmoid

# Histogram bins per feature. Features are small counts, so each bin is one value and larger values are clipped.
NUM_BINS = 32


class Tree(NamedTuple):
    """A complete binary tree in heap order. A row goes right at a node if its ``feature`` exceeds the ``limit``."""

    feature: list[int]
    limit: list[int]
    leaves: list[float]


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees whose leaf values sum to the predicted log odds; each takes a Newton step on the logistic loss."""
    binned_features = features.clip(0, NUM_BINS - 1)
    logits, forest = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probabilities = sigmoid(logits)
        forest.append(
            _fit_tree(
                binned_features,
                labels - probabilities,
                probabilities * (1 - probabilities),
                depth,
                learning_rate,
            )
        )
        logits += _leaf_values(forest[-1], binned_features)
    return forest


def _fit_tree(
    binned_features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    num_rows, num_features = binned_features.shape
    rows, columns = np.nonzero(binned_features)
    bins = columns * NUM_BINS + binned_features[rows, columns] - 1
    node, tree = np.zeros(num_rows, int), Tree([], [], [])
    for level in range(depth):
        num_nodes = 2**level

        def compute_split_sums(values: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                node[rows] * num_features * NUM_BINS + bins,
                values[rows],
                num_nodes * num_features * NUM_BINS,
            )
            right_sums = np.cumsum(
                histogram.reshape(num_nodes, num_features, NUM_BINS)[..., ::-1], axis=2
            )[..., ::-1]
            return np.array(
                [
                    np.bincount(node, values, num_nodes)[:, None, None] - right_sums,
                    right_sums,
                ]
            )

        gains = (
            compute_split_sums(residuals) ** 2 / (compute_split_sums(hessians) + 1)
        ).sum(axis=0)
        feature, threshold = np.divmod(
            gains[..., :-1].reshape(num_nodes, -1).argmax(axis=1), NUM_BINS - 1
        )
        node = 2 * node + (
            binned_features[np.arange(num_rows), feature[node]] > threshold[node]
        )
        tree.feature.extend(feature.tolist())
        tree.limit.extend(threshold.tolist())
    newton_steps = np.bincount(node, residuals, 2**depth) / (
        np.bincount(node, hessians, 2**depth) + 1
    )
    return tree._replace(leaves=(learning_rate * newton_steps).tolist())


def _leaf_values(tree: Tree, features: np.ndarray) -> np.ndarray:
    feature, threshold, leaves = map(np.array, tree)
    node = np.zeros(len(features), int)
    for _ in range(len(feature).bit_length()):
        node = (
            2 * node
            + 1
            + (features[np.arange(len(features)), feature[node]] > threshold[node])
        )
    return leaves[node - len(feature)]


def predict(forest: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of a feature matrix."""
    return sigmoid(sum(_leaf_values(tree, features) for tree in forest))


def predict_probability(forest: list[Tree], features: Column) -> Column:
    """Evaluate :func:`predict` on an array column. The trees are one literal, so more trees do not grow the plan."""
    num_internal_nodes = len(forest[0].feature)
    forest_json = json.dumps([tree._asdict() for tree in forest])
    trees = from_json(
        lit(forest_json),
        "array<struct<feature: array<int>, limit: array<int>, leaves: array<double>>>",
    )

    def evaluate_tree(tree: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            goes_right = get(features, get(tree["feature"], node)) > get(
                tree["limit"], node
            )
            return 2 * node + 1 + goes_right.cast("int")

        leaf = aggregate(
            array_repeat(lit(0), num_internal_nodes.bit_length()), lit(0), descend
        )
        return get(tree["leaves"], leaf - num_internal_nodes)

    return 1 / (
        1
        + exp(-aggregate(trees, lit(0.0), lambda acc, tree: acc + evaluate_tree(tree)))
    )
