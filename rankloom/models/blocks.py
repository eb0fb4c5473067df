"""Task-local sample blocks, with closed-form scores and gradients for all model types.

For each label, a weight row holds a linear weight followed by its latent factors. A block with no
sides is a linear model, with one side a factorization machine, and with two a two-tower model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# Sentinel id of the first row of every block. It has no weight; its gradient entry stores the loss.
LOSS_ROW = -(2**62)


@dataclass(frozen=True)
class DesignMatrix:
    """A (samples x weight rows) matrix. `dense` holds the columns for the weight rows right after
    the loss row, and the rest are stored as sparse (sample, slot, value) entries."""

    dense: np.ndarray
    sample: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    def squared(self) -> DesignMatrix:
        return replace(self, dense=self.dense**2, value=self.value.astype(float) ** 2)

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = self.dense @ weights[1 : 1 + self.dense.shape[1]]
        for product_col, weight_col in zip(product.T, weights.T):
            product_col += np.bincount(
                self.sample, self.value * weight_col[self.slot], len(product_col)
            )
        return product

    def transposed_times(self, errors: np.ndarray, n_rows: int) -> np.ndarray:
        product = np.zeros((n_rows, errors.shape[1]))
        product[1 : 1 + self.dense.shape[1]] = self.dense.T @ errors
        for product_col, error_col in zip(product.T, errors.T):
            product_col += np.bincount(
                self.slot, self.value * error_col[self.sample], n_rows
            )
        return product


@dataclass(frozen=True)
class SampleBlock:
    """A block of samples. `rows` lists the weight rows used, ascending; weights follow that order."""

    rows: np.ndarray
    linear: DesignMatrix
    sides: Sequence[DesignMatrix]
    labels: np.ndarray

    def forward(self, weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the logits for one label as a column vector, and each side's sum of factors."""
        logits = self.linear.times(weights[:, :1])
        factors = weights[:, 1:]
        factor_sums = [side.times(factors) for side in self.sides]
        if factor_sums:
            interactions = (factor_sums[0] * factor_sums[-1]).sum(axis=1, keepdims=True)
            if len(factor_sums) == 1:
                squared_norms = (factors**2).sum(axis=1, keepdims=True)
                interactions = (
                    interactions - self.sides[0].squared().times(squared_norms)
                ) / 2
            logits += interactions
        return logits, factor_sums

    def gradient(
        self, weights: np.ndarray, is_regression: Sequence[bool]
    ) -> np.ndarray:
        """Return the gradient of the log loss (or half squared error) summed over all labels."""
        grads, loss, n_rows = [], 0.0, len(self.rows)
        for label_weights, labels, use_squared_error in zip(
            np.hsplit(weights, len(is_regression)),
            self.labels.T[:, :, None],
            is_regression,
        ):
            logits, factor_sums = self.forward(label_weights)
            errors = (logits if use_squared_error else sigmoid(logits)) - labels
            losses = (
                errors**2 / 2
                if use_squared_error
                else np.logaddexp(0, logits) - labels * logits
            )
            loss += losses.sum()
            grads.append(self.linear.transposed_times(errors, n_rows))
            if factor_sums:
                side_pairs = zip(self.sides, reversed(factor_sums))
                grads.append(
                    sum(
                        side.transposed_times(errors * other_sum, n_rows)
                        for side, other_sum in side_pairs
                    )
                )
            if len(factor_sums) == 1:
                grads[-1] -= label_weights[:, 1:] * self.sides[
                    0
                ].squared().transposed_times(errors, n_rows)
        gradient = np.hstack(grads)
        gradient[0, 0] = loss
        return gradient

    def squares(self) -> np.ndarray:
        """Return each weight row's sums of squared inputs to its linear weight and its factors."""
        ones = np.ones((len(self.labels), 1))
        square_sums = np.zeros((len(self.rows), 2))
        for i, matrix in enumerate([self.linear, *self.sides]):
            square_sums[:, [min(i, 1)]] += matrix.squared().transposed_times(
                ones, len(self.rows)
            )
        return square_sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
