"""A factorisation machine (Rendle, 2010) for sparse features, trained with logistic loss."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from roadpulse.llm.examples import sigmoid
from roadpulse.llm.words import lengths_to_offsets, concat_ranges

_BATCH_SIZE = 64
_MIN_STEPS = 200
_LEARNING_RATE = 0.05
_REG_PARAM = 1e-3


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format: row ``i`` is slice ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``.

    Each row must have at least one entry and no duplicate feature indices.
    """

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. The last axis of ``terms`` indexes the stored entries."""
        return np.add.reduceat(terms, self.bounds[:-1], axis=-1)


@dataclass
class FactorizationMachine:
    """Model with a weight and a latent vector (a column of ``factors``) per feature; interactions are dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute the log-odds of each row, in time linear in its number of entries."""
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        epochs: int,
        seed: int,
    ) -> FactorizationMachine:
        """Train with mini-batch AdaGrad. Small datasets run extra epochs to reach at least ``_MIN_STEPS`` steps."""
        rng = np.random.default_rng(seed)
        parameters = np.vstack(
            [np.zeros(num_features), rng.normal(0, 0.01, (rank, num_features))]
        )
        model = cls(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            parameters[0],
            parameters[1:],
        )
        grad_sq_sum = np.full(parameters.shape, 1e-6)
        total_epochs = max(
            epochs, -(-_MIN_STEPS * _BATCH_SIZE // max(len(labels), _BATCH_SIZE))
        )
        for _ in range(total_epochs):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), -(-len(labels) // _BATCH_SIZE)
            ):
                active_features, gradients = model._gradients(
                    rows.take(batch_indices), labels[batch_indices]
                )
                gradients += _REG_PARAM * parameters[:, active_features]
                grad_sq_sum[:, active_features] += gradients**2
                parameters[:, active_features] -= (
                    _LEARNING_RATE
                    * gradients
                    / np.sqrt(grad_sq_sum[:, active_features])
                )
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        # The sum of pairwise products equals 0.5 * (square of the sum - sum of the squares).
        interactions = 0.5 * sum(sums**2 - rows.sums(terms**2))
        return (
            self.bias
            + rows.sums(self.weights.take(rows.features) * rows.values)
            + interactions,
            terms,
            sums,
        )

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the mean loss gradient w.r.t. their weights (first row) and factors."""
        margins, terms, sums = self._forward(rows)
        lengths = np.diff(rows.bounds)
        errors = np.repeat((sigmoid(margins) - labels) / len(labels), lengths)
        margin_grads = np.vstack(
            [rows.values, (np.repeat(sums, lengths, axis=1) - terms) * rows.values]
        )
        active = np.flatnonzero(np.bincount(rows.features))
        return active, np.array(
            [np.bincount(rows.features, errors * grad)[active] for grad in margin_grads]
        )
