"""L-BFGS optimiser for smooth, convex losses (Nocedal and Wright, 2006, algorithms 7.4, 3.5 and 3.6).

The optimiser is a generator that yields each point to evaluate and receives its loss and gradient, so the caller can
drive several optimisers with one pass over the data. Updates and convergence criteria match MLlib's logistic
regression, so both converge to the same weights.
"""

from collections import deque
from collections.abc import Generator, Sequence
from math import inf, sqrt
from typing import NamedTuple

import numpy as np

Optimizer = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]

_STEP_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 20
# Strong Wolfe condition constants: sufficient decrease (c1) and curvature (c2).
_LEAST_GAIN, _MOST_SLOPE = 1e-4, 0.9


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def minimize_lbfgs(point: np.ndarray, tolerance: float, max_steps: int) -> Optimizer:
    """Minimise the loss starting from ``point`` and return the final point.

    Converges when the gradient norm or the recent improvement, relative to the loss, is within ``tolerance``.
    """
    loss, gradient = yield point
    min_improvement = tolerance * loss
    history = deque(maxlen=_STEP_HISTORY_SIZE)
    losses = deque([inf], _LOSS_HISTORY_SIZE)
    for _ in range(max_steps):
        if (
            np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8)
            or max(losses) - loss <= min_improvement
        ):
            break
        direction = _lbfgs_direction(gradient, history)
        result = yield from _line_search(
            point, direction, _LineSearchTrial(0.0, loss, gradient @ direction)
        )
        if not result:
            break
        new_point, loss, new_gradient = result
        history.append((new_point - point, new_gradient - gradient))
        losses.append(loss)
        point, gradient = new_point, new_gradient
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over the (step, gradient change) pairs in ``history``."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _line_search(
    point: np.ndarray, direction: np.ndarray, initial: _LineSearchTrial
) -> Generator:
    """Return a point along ``direction`` meeting the strong Wolfe conditions, with its loss and gradient, or None."""
    best, bracket_end, step_size = initial, None, 1.0
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        candidate = point + step_size * direction
        loss, gradient = yield candidate
        trial = _LineSearchTrial(step_size, loss, gradient @ direction)
        if (
            loss > initial.loss + _LEAST_GAIN * step_size * initial.slope
            or loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _MOST_SLOPE * abs(initial.slope):
            return candidate, loss, gradient
        else:
            if (
                trial.slope * (bracket_end.length - best.length if bracket_end else 1)
                >= 0
            ):
                bracket_end = best
            best = trial
        step_size = (
            _cubic_interpolate(*sorted((best, bracket_end)))
            if bracket_end
            else 1.5 * step_size
        )
    return None


def _cubic_interpolate(lower: _LineSearchTrial, upper: _LineSearchTrial) -> float:
    """Return the step size that minimises the cubic through both trials, clamped away from the endpoints."""
    width = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.loss - lower.loss) / width
    d2 = sqrt(max(d1 * d1 - lower.slope * upper.slope, 0))
    fraction = (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2)
    return upper.length - width * min(max(fraction, 0.1), 0.9)
