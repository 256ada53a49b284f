"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from typing import NamedTuple, Self

import numpy as np

from lossbook.llm.arrays import lengths_to_offsets, concat_ranges


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``; none may be empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row, along the last axis."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


class FactorisationMachine(NamedTuple):
    """Each feature has a weight and a column of ``factors``; an interaction weight is the dot product of two columns."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        feature_count: int,
        rank: int = 8,
        steps: int = 600,
        batch_size: int = 48,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-4,
    ) -> Self:
        """Minimise log loss with AdaGrad on seeded mini-batches. With no training rows, every probability is 0.5."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((rank + 1, feature_count))
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = cls(bias, parameters[0], parameters[1:])
        if not len(labels):
            return model

        seen_features = np.flatnonzero(np.bincount(rows.features))
        model.factors[:, seen_features] = rng.normal(
            0, 0.01, (rank, len(seen_features))
        )
        squared_grad_sum = np.full_like(parameters, 1e-4)
        for _ in range(steps):
            batch_indices = rng.choice(
                len(labels), min(batch_size, len(labels)), replace=False
            )
            active_features, gradient = model._gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            gradient += l2_penalty * parameters[:, active_features]
            squared_grad_sum[:, active_features] += gradient**2
            parameters[:, active_features] -= (
                learning_rate * gradient / np.sqrt(squared_grad_sum[:, active_features])
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row, in time linear in the number of entries."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing pairwise interactions as 0.5 * (square of the sum - sum of the squares)."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        interactions = 0.5 * (sums**2 - rows.sums(terms**2)).sum(axis=0)
        log_odds = (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )
        return np.exp(-np.logaddexp(0, -log_odds)), terms, sums

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the gradient of the mean loss with respect to their weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        lengths = np.diff(rows.offsets)
        weight_grads = (
            np.repeat((probabilities - labels) / len(labels), lengths) * rows.values
        )
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        entry_grads = [
            weight_grads,
            *weight_grads * (np.repeat(sums, lengths, axis=1) - terms),
        ]
        return active_features, np.array(
            [np.bincount(inverse, grad) for grad in entry_grads]
        )
