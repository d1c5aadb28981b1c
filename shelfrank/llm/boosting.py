"""Gradient-boosted trees for binary classification, fitted on a bounded sample and scored as one SQL expression."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

# Feature values are integers in [0, MAX_FEATURE].
MAX_FEATURE = 63
_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Split:
    """Tree node that routes rows with ``feature`` at most ``limit`` to ``low``. A float child is a leaf value."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose positive-class probability is ``sigmoid(scale * sum(tree outputs) + shift)``."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * self.margins(features) + self.shift)

    def probability_sql(self, feature_sql: Callable[[int], str]) -> str:
        """Build the SQL equivalent of :meth:`probabilities`. ``feature_sql`` maps a feature index to its SQL."""

        def to_sql(tree: Split | float) -> str:
            if isinstance(tree, Split):
                return f"IF({feature_sql(tree.feature)} <= {tree.limit}, {to_sql(tree.low)}, {to_sql(tree.high)})"
            return f"{tree!r}D"

        margin_sql = f"aggregate(array({', '.join(map(to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"
        return f"1 / (1 + exp(-({self.scale!r}D * {margin_sql} + {self.shift!r}D)))"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Refit ``scale`` and ``shift`` on held-out rows using Platt scaling with smoothed labels."""
        num_positive = labels.sum()
        num_negative = (~labels).sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.column_stack([self.margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(inputs @ coefficients)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return replace(self, scale=float(coefficients[0]), shift=float(coefficients[1]))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially, each taking a damped Newton step on the log loss of the current ensemble."""
    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = _sigmoid(margins)
        ensemble.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += _predict_tree(ensemble[-1], features)
    return BoostedTrees(tuple(ensemble))


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, fn_cost: float
) -> float:
    """Return the threshold with the lowest total cost, at 1 per false positive and ``fn_cost`` per false negative.

    Ties are broken by distance to the theoretical optimum, ``1 / (1 + fn_cost)``.
    """
    candidates = sorted(
        np.arange(1, 100) / 100,
        key=lambda threshold: abs(threshold - 1 / (1 + fn_cost)),
    )

    def compute_cost(threshold: float) -> float:
        return (
            fn_cost * (probabilities[labels] < threshold).sum()
            + (probabilities[~labels] >= threshold).sum()
        )

    return float(min(candidates, key=compute_cost))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    num_features = features.shape[1]
    leaf_value = float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))
    if not depth:
        return leaf_value
    bins = (features + np.arange(num_features) * (MAX_FEATURE + 1)).ravel()
    left_residual, left_hessian = (
        np.bincount(
            bins, np.repeat(values, num_features), num_features * (MAX_FEATURE + 1)
        )
        .reshape(num_features, -1)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    gains = left_residual**2 / (left_hessian + _L2_PENALTY) + (
        residual_sum - left_residual
    ) ** 2 / (hessian_sum - left_hessian + _L2_PENALTY)
    if gains.max() <= residual_sum**2 / (hessian_sum + _L2_PENALTY) + 1e-6:
        return leaf_value
    feature, threshold = np.unravel_index(gains.argmax(), gains.shape)
    is_left = features[:, feature] <= threshold
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    )
    return Split(int(feature), int(threshold), *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
