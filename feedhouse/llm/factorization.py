"""A second-order factorization machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from feedhouse.llm.arrays import sigmoid


class SparseRows(NamedTuple):
    """A sparse matrix with `size` rows, stored in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns] * self.values, self.size)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows] * self.values, n_columns)

    def squared(self) -> SparseRows:
        return self._replace(values=self.values**2)


class FactorizationMachine(NamedTuple):
    """A model where features i and j interact with weight `factors[:, i] @ factors[:, j]`.

    The bias is represented by a constant feature.
    """

    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        """Compute logits in linear time, evaluating the pairwise term as (square of the sum - sum of squares) / 2."""
        return self._logits(features, self._factor_sums(features))

    def gradient(self, features: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss. The first row is for the weights, the rest for the factors."""
        n_features = len(self.weights)
        factor_sums = self._factor_sums(features)
        errors = (sigmoid(self._logits(features, factor_sums)) - labels) / features.size
        gradient = np.stack(
            [
                features.transposed_times(errors * scale, n_features)
                for scale in (1, *factor_sums)
            ]
        )
        gradient[1:] -= self.factors * features.squared().transposed_times(
            errors, n_features
        )
        return gradient

    def _factor_sums(self, features: SparseRows) -> np.ndarray:
        return np.stack([features.times(factor) for factor in self.factors])

    def _logits(self, features: SparseRows, factor_sums: np.ndarray) -> np.ndarray:
        sum_of_squares = features.squared().times((self.factors**2).sum(axis=0))
        return features.times(self.weights) + 0.5 * (
            (factor_sums**2).sum(axis=0) - sum_of_squares
        )


def fit_machine(
    batches: Iterable[tuple[SparseRows, np.ndarray]],
    penalties: np.ndarray,
    rank: int,
    learning_rate: float = 0.05,
) -> FactorizationMachine:
    """Fit a model with one Adam step per batch of features and labels. `penalties` holds each feature's L2 penalty."""
    parameters = np.random.default_rng(0).normal(0, 0.01, (1 + rank, len(penalties)))
    model = FactorizationMachine(parameters[0], parameters[1:])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step, (features, labels) in enumerate(batches, 1):
        gradient = model.gradient(features, labels) + penalties * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        parameters -= learning_rate / (1 + step / 200) * direction
    return model
