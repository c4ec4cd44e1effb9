"""Logistic models over hashed features: linear, or with pairwise interactions of low rank.

A model is fitted to a bounded sample and then scores any number of rows inside tasks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from courseloom.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

ROWS_PER_BATCH = 256
_ENTRY_DTYPE = np.dtype([("feature", "<u4"), ("value", "<f2")])


class SparseRows(NamedTuple):
    """The non-zero features of one row after the other, and where each row starts."""

    feature: np.ndarray
    value: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def unpack(packed: pa.Array) -> "SparseRows":
        """The inverse of ``pack``."""
        data, offsets = get_bytes_and_offsets(packed)
        entries = data.view(_ENTRY_DTYPE)
        return SparseRows(
            entries["feature"], entries["value"], offsets // _ENTRY_DTYPE.itemsize
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def pack(self) -> pa.BinaryArray:
        """A binary value per row, with six bytes for each feature."""
        entries = np.empty(len(self.feature), _ENTRY_DTYPE)
        entries["feature"], entries["value"] = self.feature, self.value
        return to_binary_array(entries, self.offsets)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """The given rows."""
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        feature = self.feature[entries].astype(np.intp)
        value = self.value[entries].astype(float)
        return SparseRows(feature, value, lengths_to_offsets(lengths))

    def row_numbers(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.offsets))


class FactorizationMachine(NamedTuple):
    """Log-odds of ``bias``, a weight per feature, and for each two the product of their factors.

    ``factors`` has a row per rank and a column per feature. With rank 0 the model is linear.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """The chance of label 1 for each row."""
        return self._forward(rows, rows.row_numbers())[0]

    def gradients(self, rows: SparseRows, targets: np.ndarray) -> list[np.ndarray]:
        """Those of the mean log loss, for each field of the model."""
        row = rows.row_numbers()
        n_features = len(self.weights)
        probabilities, partners = self._forward(rows, row)
        errors = (probabilities - targets) / rows.n_rows
        pull = errors[row] * rows.value
        by_factor = [
            np.bincount(rows.feature, pull * others, n_features) for others in partners
        ]
        return [
            errors.sum(keepdims=True),
            np.bincount(rows.feature, pull, n_features),
            np.reshape(by_factor, self.factors.shape),
        ]

    def _forward(
        self, rows: SparseRows, row: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Probabilities, and per rank each entry's sum over the other entries of its row.

        Those sums give all pairwise terms in time linear in the entries.
        """
        terms = self.weights[rows.feature] * rows.value
        partners = []
        for factor in self.factors:
            own = factor[rows.feature] * rows.value
            partners.append(np.bincount(row, own, rows.n_rows)[row] - own)
            terms += own * partners[-1] / 2
        log_odds = self.bias + np.bincount(row, terms, rows.n_rows)
        return (1 + np.tanh(log_odds / 2)) / 2, partners


def fit(
    rows: SparseRows,
    targets: np.ndarray,
    n_features: int,
    rank: int,
    n_steps: int = 1500,
    rate: float = 0.1,
    penalty: float = 0.05,
) -> FactorizationMachine:
    """Minimise the log loss against ``targets`` from 0 to 1 by Adam, the same way in every run.

    ``penalty`` is the precision of a Gaussian prior on the weights. Interactions get a stricter
    one, so that they explain only what weights cannot. With no rows, every score is a half.
    """
    random = np.random.default_rng(0)
    odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
    factors = random.normal(0, 0.02 if len(targets) else 0, (rank, n_features))
    model = FactorizationMachine(np.log([odds]), np.zeros(n_features), factors)
    means, squares = ([np.zeros_like(field) for field in model] for _ in range(2))
    for step in range(1, n_steps + 1 if len(targets) else 0):
        chosen = random.choice(
            len(targets), min(len(targets), ROWS_PER_BATCH), replace=False
        )
        gradients = model.gradients(rows.take(chosen), targets[chosen])
        pace = rate * (1 - step / n_steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        settings = [(0, pace), (penalty, pace), (20 * penalty, pace / 5)]
        for field, gradient, mean, square, (precision, speed) in zip(
            model, gradients, means, squares, settings
        ):
            gradient = gradient + field * (precision / len(targets))
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            field -= speed * mean / (np.sqrt(square) + 1e-8)
    return model
