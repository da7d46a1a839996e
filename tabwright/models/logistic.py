"""Binary logistic regression with L1 or L2 regularization, fitted in a few passes over the data.

In the first pass, each task fits a local model on its first block and builds a quadratic
approximation of its partition's loss around that fit. Minimizing the summed quadratics gives a warm
start close to the optimum. Each subsequent pass is one Newton step on the exact loss.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, cycle
from typing import NamedTuple

import numpy as np

from tabwright.models import newton
from tabwright.models.base import Classifier
from tabwright.models.blocks import Block
from tabwright.models.features import Features
from tabwright.models.linear import LogisticModel, probabilities
from tabwright.models.newton import Expansion, Penalty
from tabwright.models.training import BlockAggregator, TrainingSet
from tabwright.models.wide import fit_wide_logistic

# A Hessian of this width takes 8 MB per fit and task. Wider models use a Hessian-free solver.
NEWTON_MAX_WIDTH = 1024
# Maximum total number of Hessian entries across all fits that share a pass.
_CELLS_PER_PASS = 1 << 20
# Task-local fits are approximate. A weak L2 penalty keeps their weights finite on separable data.
_ROUGH_TOLERANCE = 1e-2
_ROUGH_RIDGE = 0.1


@dataclass(frozen=True)
class LogisticRegression(Classifier):
    """Minimizes ``c`` times the summed log loss plus a penalty on the weights.

    The penalty is ``l2`` (half the sum of squares) or ``l1`` (the sum of absolute values). With
    ``l1``, weights that are zero at the optimum are exactly 0. Fitting raises ``ArithmeticError``
    if it does not converge, and returns all-zero weights for empty input.
    """

    c: float = 1.0
    penalty: str = "l2"
    penalize_intercept: bool = False

    def __post_init__(self):
        if self.penalty not in ("l1", "l2") or not self.c > 0:
            raise ValueError(
                f"need a positive c and the penalty 'l1' or 'l2', not {self}"
            )

    def fit_subsets(self, training: TrainingSet) -> list[LogisticModel]:
        return self.fit_grid([self], training)[0]

    @classmethod
    def fit_grid(
        cls, candidates: Sequence["LogisticRegression"], training: TrainingSet
    ) -> list[list[LogisticModel]]:
        features = training.features
        subsets = range(len(training.subsets))
        fits = [(candidate, subset) for candidate in candidates for subset in subsets]
        if features.width > NEWTON_MAX_WIDTH:
            weights = [
                fit_wide_logistic(training, i, **asdict(settings))
                for settings, i in fits
            ]
        else:
            n_terms = features.width + 1
            problems = [
                Fit(s.penalty_on(n_terms), i, training.scaled[i]) for s, i in fits
            ]
            weights = _fit_in_passes(training, problems)
        models = map(
            LogisticModel, cycle(training.scaled), (w.tolist() for w in weights)
        )
        return [
            list(candidate_models) for candidate_models in batched(models, len(subsets))
        ]

    def penalty_on(self, n_terms: int) -> Penalty:
        """Return the penalty after dividing the objective by ``c``."""
        strengths = np.full(n_terms, 1 / self.c)
        zeros = np.zeros(n_terms)
        strengths[0] *= self.penalize_intercept
        return (
            Penalty(strengths, zeros)
            if self.penalty == "l1"
            else Penalty(zeros, strengths)
        )


class Fit(NamedTuple):
    """One optimization problem, defined by a penalty, a training subset and its features."""

    penalty: Penalty
    subset: int
    features: Features


def fit_weights(
    aggregate: Callable[[BlockAggregator], np.ndarray],
    fits: Sequence[Fit],
    warm_starts: Sequence[newton.Start] | None = None,
) -> list[np.ndarray]:
    """Return the optimal weights for each fit; ``aggregate`` sums a function over all blocks."""

    def evaluate(trials: Mapping[int, np.ndarray]) -> list[Expansion]:
        pending = [
            (fits[i].subset, fits[i].features, weights) for i, weights in trials.items()
        ]

        def evaluate_block(block: Block) -> np.ndarray:
            return np.array(
                [_log_loss(block.training(s), f, w).flat() for s, f, w in pending]
            )

        return [Expansion.of_flat(sums) for sums in aggregate(evaluate_block)]

    return newton.minimize(evaluate, [fit.penalty for fit in fits], warm_starts)


def row_losses(margins: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Compute the log loss of each row, using the natural logarithm."""
    neg_margins = margins * (1 - 2 * label)
    return np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))


def _fit_in_passes(training: TrainingSet, fits: Sequence[Fit]) -> list[np.ndarray]:
    features, weights = training.features, []
    for batch in batched(fits, max(1, _CELLS_PER_PASS // (features.width + 1) ** 2)):
        warm_starts = _compute_warm_starts(training, batch)
        weights += fit_weights(training.total, batch, warm_starts)
    return weights


def _compute_warm_starts(
    training: TrainingSet, fits: Sequence[Fit]
) -> list[newton.Start]:
    """Compute each fit's approximate minimizer and its loss at zero weights in a single pass."""
    subsets = sorted({fit.subset for fit in fits})
    sums = training.total_over_tasks(
        partial(_approximate_losses, training.scaled, subsets)
    )
    zeros = np.zeros(training.features.width + 1)
    warm_starts = []
    for penalty, subset, _ in fits:
        quadratic = Expansion.of_flat(sums[subsets.index(subset)])
        weights, _ = newton.step(zeros, quadratic, penalty)
        warm_starts.append(newton.Start(weights, quadratic.value))
    return warm_starts


def _approximate_losses(
    scaled: Sequence[Features], subsets: Sequence[int], blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Expand each block's per-subset loss around the task-local fit and re-centre it at zero."""
    local_weights = {}
    for block in blocks:
        quadratics = []
        for subset in subsets:
            rows = block.training(subset)
            features = scaled[subset]
            if subset not in local_weights:
                local_weights[subset] = _approximate_fit(rows, features)
            _, gradient, hessian = _log_loss(rows, features, local_weights[subset])
            loss_at_zero = rows.copies.sum() * np.log(2)
            quadratic = Expansion(
                loss_at_zero, gradient - hessian @ local_weights[subset], hessian
            )
            quadratics.append(quadratic.flat())
        yield np.array(quadratics)


def _approximate_fit(rows: Block, features: Features) -> np.ndarray:
    ridge = Penalty(np.zeros(rows.n_terms), np.full(rows.n_terms, _ROUGH_RIDGE))
    (weights,) = newton.minimize(
        lambda trials: [_log_loss(rows, features, trials[0])],
        [ridge],
        tolerance=_ROUGH_TOLERANCE,
    )
    return weights


def _log_loss(rows: Block, features: Features, weights: np.ndarray) -> Expansion:
    margins = rows.margins(features.raw_weights(weights))
    p = probabilities(margins)
    gradient = features.scale(rows.sums(rows.copies * (p - rows.label)))
    hessian = features.scale(features.scale(rows.gram(rows.copies * p * (1 - p))).T)
    return Expansion(rows.copies @ row_losses(margins, rows.label), gradient, hessian)
