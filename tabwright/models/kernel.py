"""An approximate RBF-kernel support vector classifier that scales linearly with row count.

An exact SVM has one kernel term per support vector, and their number grows with the data. This
implementation uses the Nystroem approximation with a fixed number of *landmarks* (Williams and
Seeger, 2001). Their weights are fitted on all training rows using Newton's method on a
Huber-smoothed hinge loss (Chapelle, 2007).

A cold start takes about ten passes. For large tables of ``discrete`` features, the solver is
therefore warm-started on progressively larger samples, and the final steps use a subsampled
Hessian. Those steps still compute the loss and gradient on all rows, so the optimum is unchanged.
"""

from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col

from tabwright.functions.scoring import threshold_label
from tabwright.models.base import BlockModel, Classifier
from tabwright.models.blocks import Block, iter_blocks
from tabwright.models.features import Features
from tabwright.models.newton import MAX_PASSES, Expansion
from tabwright.models.training import TrainingSet
from tabwright.session import run_concurrently
from tabwright.sources.tables import cached, spread

_CANDIDATES_PER_LANDMARK = 8
_ROWS_PER_SLICE = 256
_ROWS_PER_PRODUCT = 1024
_FITS_PER_PASS = 8
_SAMPLE_GROWTH = 8
_MIN_SAMPLE_PER_LANDMARK = 32
_DAMPING = 0.02
# Half-width (delta) of the quadratic region of the smoothed hinge loss.
_CORNER = 0.3
# Stop when the predicted decrease is below this fraction of the objective. Beyond that, agreement
# with the exact SVM is limited by the landmark approximation rather than the solver.
_TOLERANCE = 3e-3
# Kernel terms are rounded to float32. This relative jitter keeps the Hessian positive definite.
_PRECISION = 1e-5


@dataclass(frozen=True)
class KernelModel(BlockModel):
    """``weights[0] + sum(weights[j + 1] * exp(-gamma * |x - landmarks[j]|**2))``."""

    features: Features
    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the decision value ``margin`` and ``predicted``, which is 1 for a positive margin."""

        @arrow_udf("double")
        def margin(numeric: pa.Array, hot_indices: pa.Array) -> pa.Array:
            return pa.array(
                self.margins(self.features.block(numeric, hot_indices)),
                from_pandas=True,
            )

        predicted = threshold_label(col("margin"), 0.0, inclusive=False)
        scored_df = spread(df).withColumn("margin", margin(*self.features.inputs))
        return scored_df.withColumn("predicted", predicted)

    def hits(self, block: Block) -> np.ndarray:
        return (self.margins(block) > 0) == block.label

    def margins(self, block: Block) -> np.ndarray:
        return self.margins_of([self], block)[0]

    @classmethod
    def margins_of(
        cls, models: Sequence["KernelModel"], block: Block
    ) -> list[np.ndarray]:
        """Compute margins, sharing kernel terms among jointly fitted models differing only in c."""
        by_kernel, margins = {}, [[] for _ in models]
        for i, model in enumerate(models):
            kernel_key = id(model.features), id(model.landmarks), model.gamma
            by_kernel.setdefault(kernel_key, []).append(i)
        for model_indices in by_kernel.values():
            first = models[model_indices[0]]
            kernel = _Kernel(first.landmarks, first.gamma)
            for rows in block.slices(_ROWS_PER_SLICE):
                terms = kernel.terms(_scaled_features(first.features, rows))
                for i in model_indices:
                    margins[i].append(terms @ models[i].weights)
        return list(map(np.concatenate, margins))


@dataclass(frozen=True)
class RbfSvm(Classifier):
    """A soft-margin SVM with an unpenalized intercept; ``gamma`` defaults to 1 / feature width.

    Landmarks are sampled from the training rows by hashing ``seed`` and the feature values, so the
    model is independent of row order and partitioning. Tasks convert rows to dense vectors, so
    inputs with more than ``max_width`` terms are rejected.
    """

    c: float = 1.0
    gamma: float | None = None
    n_landmarks: int = 512
    seed: int = 0
    max_width: int = 16_384

    def fit_subsets(self, training: TrainingSet) -> list[KernelModel]:
        return self.fit_grid([self], training)[0]

    @classmethod
    def fit_grid(
        cls, candidates: Sequence["RbfSvm"], training: TrainingSet
    ) -> list[list[KernelModel]]:
        width = training.features.width
        max_width = min(c.max_width for c in candidates)
        if width > max_width:
            raise ValueError(f"{width} terms exceed max_width, which is {max_width}")
        grid, seed = [], candidates[0].seed
        min_rows = _MIN_SAMPLE_PER_LANDMARK * max(c.n_landmarks for c in candidates)
        with _nested_samples(training, min_rows, seed) as samples:
            for batch in batched(candidates, _FITS_PER_PASS):
                subsets = range(len(training.subsets))
                fits = [
                    partial(_fit, samples, seed, subset, batch) for subset in subsets
                ]
                grid += map(
                    list, zip(*run_concurrently(training.rows.sparkSession, *fits))
                )
        return grid


class _Solution(NamedTuple):
    """The Newton solver's final weights and damping state."""

    weights: np.ndarray
    damper: np.ndarray
    damping: float


class _Kernel:
    """Computes the intercept and landmark kernel terms with one matrix product and ``exp``."""

    def __init__(self, landmarks: np.ndarray, gamma: float):
        self.centre = landmarks.sum(axis=0) / max(len(landmarks), 1)
        centred = landmarks - self.centre
        exponents = np.column_stack(
            [2 * centred, -np.ones(len(centred)), -_squared_norms(centred)]
        )
        self.exponents = np.pad(gamma * exponents, ((1, 0), (0, 0))).T

    def terms(self, points: np.ndarray, precision: type = np.float64) -> np.ndarray:
        centred = points - self.centre
        augmented = np.ones((len(points), len(self.exponents)))
        augmented[:, :-2], augmented[:, -2] = centred, _squared_norms(centred)
        exponent = (augmented @ self.exponents).astype(precision, copy=False)
        # The lower bound keeps terms out of the subnormal range, where arithmetic is slow.
        np.exp(np.clip(exponent, -40.0, 0.0, out=exponent), out=exponent)
        return exponent.astype(np.float64, copy=False)


@contextmanager
def _nested_samples(
    training: TrainingSet, min_rows: int, seed: int
) -> Iterator[dict[float, TrainingSet]]:
    """Yield the full set and nested samples of at least ``min_rows`` distinct rows, by fraction.

    Duplicate rows are sampled together, so samples are representative only if duplicates have
    been aggregated into counts.
    """
    n_rows = training.term_sums[:, 0].min() if training.features.discrete else 0
    fraction, sample = 1.0, training.coalesced()
    samples = {fraction: sample}
    with ExitStack() as stack:
        while n_rows * (fraction := fraction / _SAMPLE_GROWTH) >= min_rows:
            sample = sample.filtered(
                lambda rows, frac=fraction: _sample_weights([frac], seed, rows)[0] > 0
            )
            if (
                _count_distinct(stack.enter_context(cached(sample.blocks)), seed)
                < min_rows
            ):
                break
            samples[fraction] = sample
        yield samples


def _sample_weights(shares: Sequence[float], seed: int, block: Block) -> np.ndarray:
    """Return inverse-probability row weights for each sampling fraction; 0 for unsampled rows.

    Inclusion probability grows with a row's duplicate count, so no row dominates by chance.
    """
    inclusion_probs = np.minimum(np.outer(shares, block.copies), 1)
    return (_hashes(block, seed) <= inclusion_probs) / inclusion_probs


def _count_distinct(blocks: DataFrame, seed: int) -> int:
    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"hash": _hashes(block, seed)})
            for block in iter_blocks(batches)
        )

    return (
        blocks.mapInArrow(hash_rows, "hash double")
        .agg(approx_count_distinct("hash"))
        .first()[0]
    )


def _fit(
    samples: dict[float, TrainingSet],
    seed: int,
    subset: int,
    candidates: Sequence[RbfSvm],
) -> list[KernelModel]:
    """Fit the candidates on one subset, in shared passes. Those that differ in c share a kernel."""
    training = samples[1.0]
    features = training.scaled[subset]
    specs = [(c.n_landmarks, c.seed, c.gamma or 1 / features.width) for c in candidates]
    pools = {
        key: _sample_landmark_candidates(training, subset, *key)
        for key in {s[:2] for s in specs}
    }
    landmarks = {spec: _select_landmarks(pools[spec[:2]], *spec) for spec in set(specs)}
    kernels = {spec: _Kernel(points, spec[2]) for spec, points in landmarks.items()}
    ridges = [
        np.pad(kernels[spec].terms(landmarks[spec])[:, 1:], (1, 0)) / candidate.c
        for candidate, spec in zip(candidates, specs)
    ]
    solutions = [None] * len(candidates)
    fractions = sorted(samples)
    for fraction in fractions:
        weight_fn = partial(
            _sample_weights, [fraction, min(fraction, max(fractions[:2]))], seed
        )
        solvers = list(map(_newton, ridges, solutions))
        trials = dict(enumerate(map(next, solvers)))
        while trials:
            pending = [(kernels[specs[i]], *trial) for i, trial in trials.items()]
            sums = samples[fraction].total(
                partial(_hinges, features, subset, pending, weight_fn)
            )
            offsets = np.cumsum(
                [Expansion.flat_size(len(w)) for w, _ in trials.values()]
            )
            for i, flat in zip(list(trials), np.split(sums, offsets)):
                try:
                    trials[i] = solvers[i].send(Expansion.of_flat(flat))
                except StopIteration as exc:
                    solutions[i] = exc.value
                    del trials[i]
    return [
        KernelModel(features, s[2], landmarks[s], sol.weights)
        for s, sol in zip(specs, solutions)
    ]


def _newton(
    ridge: np.ndarray, start: _Solution | None
) -> Generator[tuple[np.ndarray, float], Expansion, _Solution]:
    """Run damped Newton steps, yielding ``(weights, delta)`` and receiving the loss expansion."""

    def objective(weights: np.ndarray, delta: float = _CORNER):
        loss, gradient, hessian = yield weights, delta
        hessian += _PRECISION * np.diag(np.diag(hessian) + 1)
        ridge_grad = ridge @ weights
        return Expansion(
            loss + weights @ ridge_grad / 2, gradient + ridge_grad, hessian + ridge
        )

    if start is None:
        # With delta = 1, the first step from zero is a least-squares fit that slightly overshoots.
        # Its Hessian covers all rows, so use it to damp later steps, whose Hessians only cover
        # rows in the quadratic region.
        _, gradient, damping_matrix = yield from objective(np.zeros(len(ridge)), 1.0)
        start = _Solution(
            -0.9 * np.linalg.solve(damping_matrix, gradient), damping_matrix, _DAMPING
        )
    weights, damping_matrix, damping = (
        start.weights,
        start.damper,
        min(start.damping, _DAMPING),
    )
    current = yield from objective(weights)
    for _ in range(MAX_PASSES):
        step = -np.linalg.solve(
            current.hessian + damping * damping_matrix, current.gradient
        )
        if -current.gradient @ step <= _TOLERANCE * max(current.value, 1.0):
            return _Solution(weights + step, damping_matrix, damping)
        trial = yield from objective(weights + step)
        if trial.value < current.value:
            weights, current, damping = weights + step, trial, damping / 4
        else:
            damping *= 8
    raise ArithmeticError(f"no convergence within {MAX_PASSES} passes")


def _hinges(
    features: Features,
    subset: int,
    trials: Sequence[tuple],
    weigh: Callable,
    block: Block,
) -> np.ndarray:
    """Compute the smoothed hinge loss expansion for each ``(kernel, weights, delta)`` trial.

    ``weigh`` returns each row's sample weights for the loss and for the Hessian.
    """
    rows = block.where(block.member[:, subset] > 0)
    losses = {}
    counts = rows.member[:, subset] * weigh(rows)
    for kernel in {trial[0] for trial in trials}:
        kernel_trials = {
            i: trial[1:] for i, trial in enumerate(trials) if trial[0] is kernel
        }
        chunks = rows.slices(_ROWS_PER_SLICE)
        slices = (
            kernel.terms(_scaled_features(features, chunk), np.float32)
            for chunk in chunks
        )
        weights, deltas = map(np.vstack, zip(*kernel_trials.values()))
        losses.update(
            zip(
                kernel_trials,
                _expand_loss(slices, 2.0 * rows.label - 1, counts, weights, deltas),
            )
        )
    return np.concatenate([losses[i].flat() for i in range(len(trials))])


def _expand_loss(
    slices: Iterator[np.ndarray],
    signed_labels: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    deltas: np.ndarray,
) -> Iterator[Expansion]:
    """Expand the loss at each row of ``weights``, over consecutive slices of one kernel's terms."""
    losses, gradients, stop = 0.0, 0.0, 0
    hessians = np.zeros((*weights.shape, weights.shape[1]))
    buffers = [[] for _ in weights]
    for terms in slices:
        start, stop = stop, stop + len(terms)
        y, (loss_weights, hessian_weights) = (
            signed_labels[start:stop],
            counts[:, start:stop],
        )
        slack = 1 - y * (weights @ terms.T)
        slope = np.clip((slack + deltas) / (2 * deltas), 0, 1)
        losses += np.where(slack > deltas, slack, deltas * slope**2) @ loss_weights
        gradients -= (loss_weights * y * slope) @ terms
        curvatures = (np.abs(slack) <= deltas) * hessian_weights / (2 * deltas)
        for hessian, buffer, curvature in zip(hessians, buffers, curvatures):
            buffer.append(
                terms[curvature > 0] * np.sqrt(curvature[curvature > 0, None])
            )
            if stop == len(signed_labels) or sum(map(len, buffer)) >= _ROWS_PER_PRODUCT:
                weighted_terms = np.concatenate(buffer)
                hessian += weighted_terms.T @ weighted_terms
                buffer.clear()
    return map(Expansion, losses, gradients, hessians)


def _sample_landmark_candidates(
    training: TrainingSet, subset: int, n_landmarks: int, seed: int
) -> np.ndarray:
    """Sample the distinct training rows with the smallest hashes, several per landmark.

    Each pass collects rows hashing below a bound, which is raised if deduplication leaves too few.
    """
    features = training.scaled[subset]
    n_candidates = _CANDIDATES_PER_LANDMARK * n_landmarks
    bound = 1.25 * n_candidates / max(training.term_sums[subset, 0], 1)
    n_dense = len(features.numeric) + 1
    while True:
        hash_filter = partial(_filter_by_hash, subset=subset, seed=seed, bound=bound)
        rows = training.blocks.mapInArrow(
            hash_filter, "hash double, row array<double>"
        ).distinct()
        sampled = rows.toArrow().sort_by("hash")["row"][:n_candidates].combine_chunks()
        if len(sampled) == n_candidates or bound >= 1:
            break
        bound *= 1.25 * n_candidates / (len(sampled) + 1) + 1
    values = (
        sampled.flatten()
        .to_numpy()
        .reshape(len(sampled), n_dense + len(features.coded))
    )
    block = Block(
        values[:, :n_dense], values[:, n_dense:].astype(int), features.width + 1
    )
    return _scaled_features(features, block)


def _filter_by_hash(
    batches: Iterator[pa.RecordBatch], subset: int, seed: int, bound: float
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and raw features of training rows whose normalized hash is below ``bound``."""
    for block in iter_blocks(batches):
        rows = block.training(subset)
        values = _raw_features(rows)
        hashes = _hashes(rows, seed)
        sampled = pa.array(list(values[hashes < bound]), pa.list_(pa.float64()))
        yield pa.record_batch({"hash": hashes[hashes < bound], "row": sampled})


def _hashes(block: Block, seed: int) -> np.ndarray:
    """Deterministically hash each row's features to a value between 0 and 1."""
    hashes = np.full(len(block), seed, np.uint64)
    for values in [*_raw_features(block).view(np.uint64).T, 0]:
        hashes += values
        hashes = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15
    return hashes / 2.0**64


def _raw_features(block: Block) -> np.ndarray:
    return np.hstack([block.dense, block.hot]) + 0.0


def _select_landmarks(
    candidates: np.ndarray, n_landmarks: int, seed: int, gamma: float
) -> np.ndarray:
    """Select well-separated landmarks using randomly pivoted Cholesky (Chen et al., 2022).

    Each pivot is sampled in proportion to the diagonal of the residual kernel matrix.
    """
    centred = candidates - candidates[:1]
    sq_norms = _squared_norms(centred)
    rng = np.random.default_rng(seed)
    factor = np.zeros((n_landmarks, len(candidates)))
    residual_diag = np.ones(len(candidates))
    pivots = []
    while (rank := len(pivots)) < n_landmarks and residual_diag.any():
        pivot = rng.choice(len(candidates), p=residual_diag / residual_diag.sum())
        similarity = np.exp(
            gamma * (2 * (centred @ centred[pivot]) - sq_norms - sq_norms[pivot])
        )
        residual = similarity - factor[:rank, pivot] @ factor[:rank]
        factor[rank] = residual / np.sqrt(residual[pivot])
        residual_diag -= factor[rank] ** 2
        residual_diag[residual_diag < 1e-6] = 0.0
        pivots.append(pivot)
    return candidates[pivots]


def _scaled_features(features: Features, block: Block) -> np.ndarray:
    """Return the scaled feature matrix without the intercept column."""
    points = block.matrix()[:, 1:]
    return (
        points if features.mean is None else (points - features.mean) / features.divisor
    )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
