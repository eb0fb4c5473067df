"""Optimizers that operate on the vectors of a weight plan.

Every update uses the gradient summed over all samples in its step and the penalty on all weights,
so results are independent of the plan, the partitioning and the number of cores.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from rankloom.models.blocks import LOSS_ROW
from rankloom.models.weight_plans import Vector, WeightPlan

# L-BFGS keeps this many past steps, and converges when the improvement over the window is too small.
HISTORY_SIZE = 8
CONVERGENCE_WINDOW = 3
SUFFICIENT_DECREASE = 1e-4
ROUNDING_TOLERANCE = 1e-14
ADAM_DECAYS = (0.9, 0.999)


class ConvergenceError(RuntimeError):
    """Raised when the iteration limit is reached before the tolerance is met."""


class WeightTerms(NamedTuple):
    """Per-weight initial value and parameters of the penalty l1 |w| + l2 (w - anchor)^2 / 2.

    `scale` is the per-weight step scale (a diagonal preconditioner). A scale of 0 freezes a weight.
    """

    start: np.ndarray
    anchor: np.ndarray
    l1: np.ndarray
    l2: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, joined: np.ndarray) -> WeightTerms:
        return cls(*np.hsplit(joined, len(cls._fields)))

    def smooth_slope(self, weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        return (gradient + self.l2 * (weights - self.anchor)) * (self.scale > 0)

    def slope(self, weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Return the minimum-norm subgradient (pseudo-gradient) of the objective."""
        smooth_grad = self.smooth_slope(weights, gradient)
        grad_at_zero = smooth_grad - smooth_grad.clip(-self.l1, self.l1)
        return np.where(
            weights == 0, grad_at_zero, smooth_grad + self.l1 * np.sign(weights)
        )


def get_initial_weights(plan: WeightPlan, terms: Vector, width: int) -> Vector:
    return plan.apply(lambda _, joined: WeightTerms.of(joined).start, width, terms)


def minimise(
    plan: WeightPlan,
    terms: Vector,
    width: int,
    gradient_fn: Callable[[Vector], Vector],
    tolerance: float,
    max_iterations: int,
    proven: bool = False,
) -> Vector:
    """Run orthant-wise L-BFGS (Andrew and Gao, 2007) in vector-free form (Chen et al., 2014).

    Stops when recent steps reduce the objective by less than `tolerance` times its initial value.
    If `proven`, stops instead when the L2 penalty bounds the optimality gap within `tolerance`.
    """
    weights = get_initial_weights(plan, terms, width)
    path = [weights, gradient_fn(weights)]
    value, _, gap, *gram = plan.total(_compute_step_statistics, terms, *path)
    values, step_size = [value], 0.25
    for _ in range(max_iterations):
        decrease = (
            values[-1 - CONVERGENCE_WINDOW] - value
            if len(values) > CONVERGENCE_WINDOW
            else np.inf
        )
        has_converged = (
            gap <= tolerance if proven else decrease <= tolerance * values[0]
        )
        if has_converged or gram[-1] <= ROUNDING_TOLERANCE * values[0]:
            return path[-2]
        step_fn = partial(
            _apply_step, coefficients=step_size * _lbfgs_direction(np.array(gram))
        )
        weights = plan.apply(step_fn, width, terms, *path)
        trial_path = [*path[-2 * HISTORY_SIZE :], weights, gradient_fn(weights)]
        stats = plan.total(_compute_step_statistics, terms, *trial_path)
        if stats[0] <= value + SUFFICIENT_DECREASE * stats[1] + ROUNDING_TOLERANCE:
            (value, _, gap, *gram), path, step_size = stats, trial_path, 1.0
            values.append(value)
        else:
            step_size /= 3
    raise ConvergenceError(
        f"no convergence in {max_iterations} iterations; raise the penalty or limit"
    )


def _build_basis(terms: WeightTerms, path: tuple[np.ndarray, ...]) -> np.ndarray:
    """Stack the steps, gradient differences and latest pseudo-gradient in scaled coordinates."""
    inv_scale = np.divide(
        1, terms.scale, out=np.zeros_like(terms.scale), where=terms.scale > 0
    )
    smooth_grads = [terms.smooth_slope(*point) for point in zip(path[::2], path[1::2])]
    parts = (
        np.diff(path[::2], axis=0) * inv_scale,
        np.diff(smooth_grads, axis=0) * terms.scale,
        [terms.slope(*path[-2:]) * terms.scale],
    )
    return np.concatenate(parts).reshape(len(path) - 1, -1)


def _compute_step_statistics(
    rows: np.ndarray, joined: np.ndarray, *path: np.ndarray
) -> np.ndarray:
    """Return the objective at the latest iterate, its change as predicted by the previous
    pseudo-gradient, an upper bound on the optimality gap, and the Gram matrix of the basis.
    """
    terms, (weights, gradient) = WeightTerms.of(joined), path[-2:]
    penalty = terms.l1 * np.abs(weights) + terms.l2 * (weights - terms.anchor) ** 2 / 2
    value = gradient[rows == LOSS_ROW, 0].sum() + penalty.sum()
    predicted_change = (
        (terms.slope(*path[-4:-2]) * (weights - path[-4])).sum() if len(path) > 2 else 0
    )
    gap = (
        terms.slope(weights, gradient) ** 2
        / np.maximum(2 * terms.l2, ROUNDING_TOLERANCE)
    ).sum()
    basis = _build_basis(terms, path)
    return np.concatenate([[value, predicted_change, gap], (basis @ basis.T).ravel()])


def _lbfgs_direction(gram: np.ndarray) -> np.ndarray:
    """Compute the search direction as basis coefficients, using the two-loop recursion."""
    size = round(len(gram) ** 0.5)
    gram, n = gram.reshape(size, size), size // 2
    valid_pairs = [i for i in range(n) if gram[i, n + i] > 1e-10 * gram[i, i]]
    direction, alphas = -np.eye(size)[-1], {}
    for i in reversed(valid_pairs):
        alphas[i] = direction @ gram[i] / gram[i, n + i]
        direction[n + i] -= alphas[i]
    for i in valid_pairs[-1:]:
        direction *= gram[i, n + i] / gram[n + i, n + i]
    for i in valid_pairs:
        direction[i] += alphas[i] - direction @ gram[n + i] / gram[i, n + i]
    return direction


def _apply_step(
    _, joined: np.ndarray, *path: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Take a step along the basis, clipping L1-penalised weights to 0 if they would change sign."""
    terms, (weights, gradient) = WeightTerms.of(joined), path[-2:]
    updated = (
        weights
        + (coefficients @ _build_basis(terms, path)).reshape(weights.shape)
        * terms.scale
    )
    orthant = np.sign(np.where(weights == 0, -terms.slope(weights, gradient), weights))
    return np.where((terms.l1 > 0) & (np.sign(updated) != orthant), 0, updated)


class GradientDescent:
    """Plain gradient descent or Adam optimizer."""

    def __init__(self, plan: WeightPlan, terms: Vector, width: int, use_adam: bool):
        self._plan = plan
        self._terms = terms
        self._width = width
        self._adam = use_adam
        self.weights = get_initial_weights(plan, terms, width)
        self._n_steps = 0
        self._moments = plan.apply(
            lambda _, w: np.hstack([0 * w] * 2), 2 * width, self.weights
        )

    def step(self, gradient: Vector, learning_rate: float) -> None:
        self._n_steps += 1
        plan = self._plan
        width = self._width
        n_steps = self._n_steps
        decays = np.repeat(ADAM_DECAYS, width)

        def apply_sgd_update(_, joined, weights, gradient):
            return weights - learning_rate * WeightTerms.of(joined).slope(
                weights, gradient
            )

        def update_moments(_, joined, weights, gradient, moments):
            subgradient = WeightTerms.of(joined).slope(weights, gradient)
            return decays * moments + (1 - decays) * np.hstack(
                [subgradient, subgradient**2]
            )

        def apply_adam_update(_, weights, moments):
            first_moment, second_moment = np.hsplit(moments / (1 - decays**n_steps), 2)
            return weights - learning_rate * first_moment / (
                np.sqrt(second_moment) + 1e-8
            )

        operands = self._terms, self.weights, gradient
        if self._adam:
            self._moments = plan.apply(
                update_moments, 2 * width, *operands, self._moments
            )
            self.weights = plan.apply(
                apply_adam_update, width, self.weights, self._moments
            )
        else:
            self.weights = plan.apply(apply_sgd_update, width, *operands)
