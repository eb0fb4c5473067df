"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006), for small dense vectors."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 10
# Stop early once the gradient norm, or the improvement over the window, is this fraction of the loss.
TOLERANCE = 1e-6
CONVERGENCE_WINDOW = 20
# Strong Wolfe constants: c1 for the sufficient decrease condition, c2 for the curvature condition.
SUFFICIENT_DECREASE, FLATTENING = 1e-4, 0.9
# Maximum number of trials in each line search phase (bracketing, then zoom).
MAX_LINE_SEARCH_TRIALS = 10

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class TrialPoint(NamedTuple):
    """The objective at step size `length`, with its directional derivative `slope`."""

    length: float
    value: float
    slope: float
    gradient: np.ndarray


def minimise_lbfgs(
    objective: Objective, weights: np.ndarray, max_steps: int
) -> np.ndarray:
    """Return the weights after up to `max_steps` steps.

    A failed line search is retried with the history cleared.
    """
    value, gradient = objective(weights)
    values = [value]
    history = deque(maxlen=HISTORY_SIZE)
    while len(values) <= max_steps and not _has_converged(values, gradient):
        direction = _lbfgs_direction(gradient, history)
        start = TrialPoint(0.0, values[-1], gradient @ direction, gradient)
        step_size = 1 / np.linalg.norm(direction) if len(values) == 1 else 1.0
        if accepted := _line_search(objective, weights, direction, start, step_size):
            step = accepted.length * direction
            history.append((step, accepted.gradient - gradient))
            weights = weights + step
            gradient = accepted.gradient
            values.append(accepted.value)
        elif history:
            history.clear()
        else:
            break
    return weights


def _has_converged(values: Sequence[float], gradient: np.ndarray) -> bool:
    decrease = (
        values[-CONVERGENCE_WINDOW] - values[-1]
        if len(values) > CONVERGENCE_WINDOW
        else np.inf
    )
    is_stationary = np.linalg.norm(gradient) <= max(TOLERANCE * values[-1], 1e-8)
    return is_stationary or decrease <= TOLERANCE * values[0]


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: TrialPoint,
    step_size: float,
) -> TrialPoint | None:
    """Increase the step size until `low` and `high` bracket a minimum, then zoom in on it."""
    low = start
    high = None
    trials_left = MAX_LINE_SEARCH_TRIALS
    while trials_left and np.isfinite(step_size):
        value, gradient = objective(weights + step_size * direction)
        trial = TrialPoint(step_size, value, gradient @ direction, gradient)
        was_unbracketed = high is None
        if (
            value > start.value + SUFFICIENT_DECREASE * step_size * start.slope
            or value >= low.value
        ):
            high = trial
        elif abs(trial.slope) <= FLATTENING * abs(start.slope):
            return trial
        elif trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0:
            low, high = trial, low
        else:
            low = trial
        trials_left = (
            MAX_LINE_SEARCH_TRIALS if was_unbracketed and high else trials_left - 1
        )
        step_size = _cubic_minimum(low, high) if high else 1.5 * step_size
    return None


def _cubic_minimum(*endpoints: TrialPoint) -> float:
    """Return the minimiser of the cubic through two trial points, clipped away from both."""
    left, right = sorted(endpoints, key=lambda point: point.length)
    span = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / span
    d2 = np.sqrt(d1**2 - left.slope * right.slope)
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - span * np.clip(fraction, 0.1, 0.9)
