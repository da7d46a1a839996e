"""Newton's method for regularized convex losses, solving multiple problems in shared passes.

Scanning a large table is expensive, while a small linear solve is cheap. Newton's method converges
in a few passes where a first-order method needs hundreds.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_PASSES = 200
# Stop when the predicted decrease is below this value. The final step is still applied, and since
# convergence is quadratic by then, the remaining error is much smaller. The tolerance is absolute
# because a rare category's weight contributes very little to the objective on a large table.
_NEGLIGIBLE = 1e-9
# Rounding error in the predicted decrease and in the objective, as fractions of the objective.
_PROMISE_NOISE = 1e-15
_OBJECTIVE_NOISE = 1e-10
# Keeps the Hessian positive definite with collinear terms. Shortens steps but keeps the optimum.
_DAMPING = 1e-12


class Expansion(NamedTuple):
    """A second-order Taylor expansion: the value, gradient and Hessian at given weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten into an array for summing across blocks, keeping the Hessian's lower triangle."""
        lower = np.tri(len(self.gradient), dtype=bool)
        return np.concatenate([[self.value], self.gradient, self.hessian[lower]])

    @staticmethod
    def flat_size(n_weights: int) -> int:
        """Return the length of the array produced by :meth:`flat`."""
        return (n_weights + 1) * (n_weights + 2) // 2

    @classmethod
    def of_flat(cls, flat: np.ndarray) -> "Expansion":
        """Reconstruct an expansion from the output of :meth:`flat`."""
        size = math.isqrt(2 * len(flat)) - 1
        hessian = np.empty((size, size))
        lower = np.tri(size, dtype=bool)
        hessian[lower] = hessian.T[lower] = flat[size + 1 :]
        return cls(flat[0], flat[1 : size + 1], hessian)


@dataclass(frozen=True)
class Penalty:
    """``sum(lasso * |w|) + sum(ridge * w**2) / 2``, with per-weight L1 and L2 strengths."""

    lasso: np.ndarray
    ridge: np.ndarray

    def __call__(self, weights: np.ndarray) -> float:
        return self.lasso @ np.abs(weights) + self.ridge @ weights**2 / 2


class Start(NamedTuple):
    """Initial weights, which are halved until the objective is no worse than at zero."""

    weights: np.ndarray
    loss_at_zero: float = math.inf


def minimize(
    evaluate: Callable[[Mapping[int, np.ndarray]], Sequence[Expansion]],
    penalties: Sequence[Penalty],
    warm_starts: Sequence[Start] | None = None,
    tolerance: float = _PROMISE_NOISE,
) -> list[np.ndarray]:
    """Minimize ``loss_i(w) + penalties[i](w)`` for each problem, from ``warm_starts`` or zero.

    ``evaluate`` takes the trial weights of the unconverged problems and computes their loss
    expansions in one pass. A step that increases the objective is halved. A problem has converged
    once the predicted decrease, relative to its objective, is at most ``tolerance``.
    """
    best_weights = [np.zeros(len(penalty.ridge)) for penalty in penalties]
    warm_starts = warm_starts or [Start(zeros) for zeros in best_weights]
    best_objectives = [start.loss_at_zero for start in warm_starts]
    trials = {i: start.weights for i, start in enumerate(warm_starts)}
    for _ in range(MAX_PASSES):
        if not trials:
            return best_weights
        evaluated = list(zip(trials.items(), evaluate(trials)))
        trials = {}
        for (i, weights), loss in evaluated:
            objective = loss.value + penalties[i](weights)
            if objective > best_objectives[i] * (1 + _OBJECTIVE_NOISE):
                trials[i] = (weights + best_weights[i]) / 2
                continue
            updated, predicted_decrease = step(weights, loss, penalties[i])
            if predicted_decrease <= _NEGLIGIBLE + tolerance * objective:
                best_weights[i] = updated
            else:
                best_weights[i], best_objectives[i], trials[i] = (
                    weights,
                    objective,
                    updated,
                )
    raise ArithmeticError(f"no convergence within {MAX_PASSES} passes")


def step(
    weights: np.ndarray, loss: Expansion, penalty: Penalty
) -> tuple[np.ndarray, float]:
    """Return the minimizer of the penalized quadratic at ``weights`` and the predicted decrease."""
    if not all(np.isfinite(part).all() for part in loss):
        raise OverflowError("the features are too large to fit; scale them down")
    gradient = loss.gradient + penalty.ridge * weights
    hessian = loss.hessian + np.diag(
        penalty.ridge + _DAMPING * (np.diag(loss.hessian) + 1)
    )
    if penalty.lasso.any():
        updated = _solve_lasso(weights, gradient, hessian, penalty.lasso)
    else:
        updated = weights - np.linalg.solve(hessian, gradient)
    return updated, gradient @ (weights - updated) + penalty.lasso @ (
        np.abs(weights) - np.abs(updated)
    )


def _solve_lasso(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    lasso: np.ndarray,
) -> np.ndarray:
    """Minimize a quadratic plus an L1 penalty by feature-sign search (Lee et al., 2007).

    With the signs fixed, the problem is a linear system. A weight that would change sign is clamped
    to exactly zero, and a zero weight enters the active set when its absolute gradient exceeds its
    penalty.
    """
    weights = initial_weights.copy()
    signs = np.sign(initial_weights)
    for _ in range(20 * len(initial_weights)):
        active = (signs != 0) | (lasso == 0)
        current_grad = gradient + hessian @ (weights - initial_weights) + lasso * signs
        direction = np.zeros(len(weights))
        direction[active] = -np.linalg.solve(
            hessian[np.ix_(active, active)], current_grad[active]
        )
        zero_crossings = np.flatnonzero(
            (lasso > 0) & (signs * (weights + direction) < 0)
        )
        if len(zero_crossings):
            step_sizes = -weights[zero_crossings] / direction[zero_crossings]
            first_crossing = zero_crossings[step_sizes.argmin()]
            weights += step_sizes.min() * direction
            weights[first_crossing] = signs[first_crossing] = 0.0
            continue
        weights += direction
        current_grad = gradient + hessian @ (weights - initial_weights)
        violations = np.where(active, 0.0, np.abs(current_grad) - lasso * (1 + 1e-9))
        if violations.max() <= 0:
            break
        signs[violations.argmax()] = -np.sign(current_grad[violations.argmax()])
    return weights
