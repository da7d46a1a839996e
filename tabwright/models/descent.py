"""Gradient descent for a sigmoid model with squared error loss, hundreds of updates per pass.

Each update depends on the previous weights, so one pass per update would need a thousand Spark
jobs for a thousand epochs. Instead, the whole weight trajectory is solved in parallel by applying
Newton's method to the updates (Lim et al., 2024):

1. One pass evaluates the update and its derivative at *estimated* weights for each upcoming step.
2. The descent is replayed on those linear approximations, without reading the data.
3. Steps are accepted while the replay stays close enough to the estimates for the approximation
   error to be within floating-point precision. The remaining steps provide the next estimates.

The first estimate is always exact, so every pass completes at least one step, and the result
matches sequential gradient descent. A thousand steps typically take eight passes. Datasets that are
trained on sequentially, such as a backlog of files, form a single trajectory and share its passes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, islice, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions.columns import column
from tabwright.models.blocks import Block
from tabwright.models.features import Features
from tabwright.models.linear import LogisticModel, probabilities
from tabwright.models.newton import Expansion
from tabwright.models.training import TrainingSet
from tabwright.operators.splits import kfold_assign
from tabwright.sources.tables import create_local_table

# The distance between two weight vectors is an upper bound on the change in any row's margin.
# The linearization error is roughly the square of that distance.
_ACCURATE_RADIUS = 1e-6
_TRUST_RADIUS = 8.0
# The sigmoid saturates beyond this margin, so outliers are down-weighted in those distances.
_SATURATION_MARGIN = 80.0
# A pass only supports sums, so the maximum across blocks is bounded by a high-order p-norm.
_NORM_ORDER = 8
_CHEAP_GUESSES = 256
_MAX_GUESSES = 1024
_CELLS_PER_PASS = 1 << 20
_CELLS_PER_SLICE = 1 << 15
_TURN = "_turn"


@dataclass(frozen=True)
class DescentHistory:
    """Training history: the squared error and final weights of each epoch."""

    features: Features
    squared_errors: np.ndarray
    weights: np.ndarray

    @property
    def model(self) -> LogisticModel:
        """The model after the final epoch."""
        return LogisticModel(self.features, self.weights[-1].tolist())

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per 1-based ``epoch``, with ``squared_error`` and weights ``w0``, ..."""
        values = np.column_stack([self.squared_errors, self.weights]).tolist()
        weights_ddl = ", ".join(
            f"w{term} double" for term in range(self.weights.shape[1])
        )
        rows = [(epoch, *row) for epoch, row in enumerate(values, 1)]
        return create_local_table(
            spark, rows, f"epoch int, squared_error double, {weights_ddl}"
        )


def split_into_batches(
    df: DataFrame,
    features: Features,
    key: str,
    n_batches: int,
    label: str = "label",
    turns: tuple[str, int] | None = None,
) -> TrainingSet:
    """Build a training set whose subsets are contiguous batches of rows ordered by ``key``.

    ``turns`` is a pair of a 0-based dataset index column and the number of datasets. If given, each
    dataset is split into batches separately.
    """
    subsets = [expr(f"fold = {batch}") for batch in range(n_batches)]
    if turns is None:
        return TrainingSet(kfold_assign(df, key, n_batches), features, subsets, label)
    dataset_col, n_datasets = turns
    batched_df = kfold_assign(
        df.withColumn(_TURN, column(dataset_col)), key, n_batches, _TURN
    )
    # Deduplicating rows would shuffle every dataset across all blocks.
    features = replace(
        features, coded=[*features.coded, (_TURN, n_datasets)], discrete=False
    )
    return TrainingSet(batched_df, features, subsets, label)


def run_gradient_descent(
    training: TrainingSet,
    learning_rate: float,
    epochs: int,
    initial_weights: Sequence[float] | None = None,
) -> DescentHistory:
    """Train from ``initial_weights`` (zeros by default), without regularization or early stopping.

    Each epoch iterates over the subsets of ``training`` as mini-batches. Each batch increments the
    weights by ``learning_rate`` times its mean of ``(label - p) * p * (1 - p) * (1, x)``, where
    ``p`` is the score. If ``turns`` was passed to :func:`split_into_batches`, the datasets are
    trained on in order, for ``epochs`` epochs each.
    """
    coded = dict(training.features.coded)
    n_batches = len(training.subsets)
    features = replace(training.scaled[0], coded=())
    n_datasets = coded.pop(_TURN, 1)
    if epochs < 1 or coded or features.mean is not None:
        raise ValueError(
            "a descent takes at least one epoch, on unscaled numeric features"
        )
    weights = (
        np.zeros(features.width + 1)
        if initial_weights is None
        else np.array(initial_weights, dtype=float)
    )
    steps = _take_steps(
        training,
        weights,
        learning_rate,
        np.arange(n_datasets).repeat(epochs * n_batches),
    )
    errors = np.reshape(
        [step.squared_error for step in steps], (n_datasets * epochs, n_batches)
    )
    epoch_weights = [step.after for step in steps[n_batches - 1 :: n_batches]]
    return DescentHistory(features, errors.sum(axis=1), np.array(epoch_weights))


class _Step(NamedTuple):
    """A replayed weight update and the distance of its weights from the linearization point."""

    before: np.ndarray
    after: np.ndarray
    squared_error: float
    distance: float


class _Approximation(NamedTuple):
    """The Taylor expansion of a batch's squared error around the estimated weights ``guess``.

    ``reach`` bounds, for each weight, how much a unit change can shift any row's margin.
    """

    guess: np.ndarray
    n_rows: float
    reach: np.ndarray
    error: Expansion


def _take_steps(
    training: TrainingSet,
    initial_weights: np.ndarray,
    learning_rate: float,
    dataset_ids: np.ndarray,
) -> list[_Step]:
    """Run one descent step per entry of ``dataset_ids``, on the rows of that dataset."""
    n_steps = len(dataset_ids)
    n_datasets = dataset_ids[-1] + 1
    max_lookahead = min(
        _MAX_GUESSES * n_datasets, max(1, _CELLS_PER_PASS // len(initial_weights) ** 2)
    )
    accepted, estimates = [], [initial_weights]
    while len(accepted) < n_steps:
        pending_ids = dataset_ids[len(accepted) :][: len(estimates)]
        approximations = _compute_approximations(
            training, np.array(estimates), len(accepted), pending_ids
        )
        estimates = []
        replay = islice(
            _replay_descent(approximations, learning_rate), n_steps - len(accepted)
        )
        for offset, step in enumerate(replay):
            if (
                not estimates
                and offset < len(approximations)
                and step.distance <= _ACCURATE_RADIUS
            ):
                accepted.append(step)
                continue
            estimates.append(step.before)
            # Evaluating a few estimates is cheap, so the first ones get a much looser tolerance.
            max_distance = _TRUST_RADIUS * max(1, _CHEAP_GUESSES / len(estimates))
            if step.distance > max_distance or len(estimates) == max_lookahead:
                break
    return accepted


def _replay_descent(
    approximations: Sequence[_Approximation], learning_rate: float
) -> Iterator[_Step]:
    """Yield one descent step per approximation, then keep extrapolating from the last one."""
    weights = approximations[0].guess
    for estimate, n_rows, sensitivity, error in chain(
        approximations, repeat(approximations[-1])
    ):
        delta = weights - estimate
        updated = weights - learning_rate * (error.gradient + error.hessian @ delta) / (
            2 * max(n_rows, 1)
        )
        yield _Step(
            weights,
            updated,
            error.value + error.gradient @ delta,
            np.abs(delta) @ sensitivity,
        )
        weights = updated


def _compute_approximations(
    training: TrainingSet,
    estimates: np.ndarray,
    first_step: int,
    dataset_ids: np.ndarray,
) -> list[_Approximation]:
    """Evaluate the weight estimates of consecutive steps in one pass, each on its step's batch."""
    batch_ids = (first_step + np.arange(len(estimates))) % len(training.subsets)
    n_terms = estimates.shape[1]

    def aggregate_block(block: Block) -> np.ndarray:
        partial_sums = np.zeros(
            (len(estimates), 1 + n_terms + Expansion.flat_size(n_terms))
        )
        # The dataset index is the only category code. Without codes, all rows are in dataset 0.
        row_datasets = (block.hot - n_terms).sum(axis=1)
        for dataset in np.intersect1d(row_datasets, dataset_ids):
            rows = block.where(row_datasets == dataset)
            steps = np.flatnonzero(dataset_ids == dataset)
            for batch in set(batch_ids[steps]):
                batch_steps = steps[batch_ids[steps] == batch]
                partial_sums[batch_steps] = _compute_batch_stats(
                    rows.training(batch), estimates[batch_steps]
                )
        return partial_sums

    sums = training.total(aggregate_block)
    if not np.isfinite(sums).all():
        raise OverflowError("the features are too large to fit; scale them down")
    sensitivities = sums[:, 1 : n_terms + 1] ** (1 / _NORM_ORDER)
    errors = map(Expansion.of_flat, sums[:, n_terms + 1 :])
    return list(map(_Approximation, estimates, sums[:, 0], sensitivities, errors))


def _compute_batch_stats(block: Block, estimates: np.ndarray) -> np.ndarray:
    """Return the block's partial row count, sensitivity and flattened expansion per estimate."""
    sensitivity = np.zeros(estimates.shape)
    errors = 0.0
    for rows in block.slices(
        max(1, _CELLS_PER_SLICE // max(len(estimates), block.n_terms**2))
    ):
        margins = rows.dense @ estimates.T
        sensitivity = np.maximum(sensitivity, _margin_sensitivity(rows, margins))
        errors += _squared_errors(rows, margins)
    return np.column_stack(
        [
            np.full(len(estimates), block.copies.sum()),
            sensitivity**_NORM_ORDER,
            errors.T,
        ]
    )


def _margin_sensitivity(rows: Block, margins: np.ndarray) -> np.ndarray:
    """Return each term's maximum magnitude, down-weighting rows by their sigmoid saturation."""
    abs_values = np.abs(rows.dense)
    abs_margins = np.abs(margins)
    if abs_margins.max(initial=0) <= _SATURATION_MARGIN:
        return abs_values.max(axis=0, initial=0)
    discount = _SATURATION_MARGIN / np.maximum(abs_margins, _SATURATION_MARGIN)
    return (discount[:, :, None] * abs_values[:, None, :]).max(axis=0)


def _squared_errors(rows: Block, margins: np.ndarray) -> np.ndarray:
    """Return the flattened Taylor expansion of the squared error for each column of ``margins``."""
    x = rows.dense
    weighted = rows.dense.T * rows.copies
    score = probabilities(margins)
    residual = score - rows.label[:, None]
    derivative = score * (1 - score)
    curvature = derivative * (derivative + residual * (1 - 2 * score))
    row_idx, col_idx = np.tri(x.shape[1], dtype=bool).nonzero()
    return np.vstack(
        [
            rows.copies @ (residual * residual),
            2 * weighted @ (residual * derivative),
            2 * weighted[row_idx] * x.T[col_idx] @ curvature,
        ]
    )
