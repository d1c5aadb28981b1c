"""Multinomial logistic regression on sparse binary features."""

from dataclasses import dataclass
from itertools import product

import numpy as np

_RATE, _DECAY = 0.2, 0.9
_TEMPERATURES = np.geomspace(0.5, 4, 13)
_SHIFTS = np.linspace(-3, 3, 13)


@dataclass(frozen=True)
class SparseRows:
    """A binary matrix of ``count`` rows in COO format: row ``rows[i]`` has feature ``features[i]``."""

    rows: np.ndarray
    features: np.ndarray
    count: int

    def subset(self, row_mask: np.ndarray) -> "SparseRows":
        selected = row_mask[self.rows]
        return SparseRows(
            (np.cumsum(row_mask) - 1)[self.rows[selected]],
            self.features[selected],
            int(row_mask.sum()),
        )


@dataclass(frozen=True)
class SoftmaxRegression:
    """A linear classifier. ``weights`` has shape ``(n_classes, n_features + 1)``; the last column is the bias."""

    weights: np.ndarray

    def logits(self, data: SparseRows) -> np.ndarray:
        return np.array(
            [
                np.bincount(data.rows, coef[data.features], data.count) + coef[-1]
                for coef in self.weights
            ]
        )

    def probabilities(self, data: SparseRows) -> np.ndarray:
        """Return class probabilities with shape ``(n_classes, n_rows)``."""
        return _softmax(self.logits(data))

    def calibrated(
        self, data: SparseRows, labels: np.ndarray, shifted_class: int
    ) -> "SoftmaxRegression":
        """Return a model calibrated with the temperature and one-class bias shift that minimize held-out log loss."""
        logits = self.logits(data)
        is_shifted = np.arange(len(self.weights)) == shifted_class

        def loss(params: tuple[float, float]) -> float:
            temperature, shift = params
            label_probs = _softmax(logits / temperature + shift * is_shifted[:, None])[
                labels, np.arange(data.count)
            ]
            return (
                -np.log(label_probs + 1e-12).sum()
                + (np.log(temperature) ** 2 + shift**2) / 2
            )

        temperature, shift = min(product(_TEMPERATURES, _SHIFTS), key=loss)
        weights = self.weights / temperature
        weights[shifted_class, -1] += shift
        return SoftmaxRegression(weights)


def fit_softmax_regression(
    data: SparseRows,
    labels: np.ndarray,
    n_classes: int,
    n_features: int,
    *,
    ridge: float = 0.05,
    steps: int = 100
) -> SoftmaxRegression:
    """Fit a model with full-batch Adam, minimizing the summed log loss plus a ridge (L2) penalty."""
    weights, moment1, moment2 = np.zeros((3, n_classes, n_features + 1))
    for step in range(1, steps + 1):
        errors = SoftmaxRegression(weights).probabilities(data)
        errors[labels, np.arange(data.count)] -= 1
        loss_grads = [
            np.append(np.bincount(data.features, err[data.rows], n_features), err.sum())
            for err in errors
        ]
        grads = np.array(loss_grads) + ridge * weights
        moment1 = _DECAY * moment1 + (1 - _DECAY) * grads
        moment2 = _DECAY * moment2 + (1 - _DECAY) * grads**2
        weights = weights - _RATE * (1 - step / (steps + 1)) * moment1 / (
            np.sqrt(moment2) + 1e-3
        )
    return SoftmaxRegression(weights)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
