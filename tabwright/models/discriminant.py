"""Multiclass linear discriminant analysis, fitted in two passes over the data."""

from dataclasses import dataclass, replace

import numpy as np

from tabwright.models.base import Classifier
from tabwright.models.blocks import Block
from tabwright.models.features import Features
from tabwright.models.linear import DiscriminantModel
from tabwright.models.training import TrainingSet

# After scaling every term to unit norm, scatter below this tolerance is treated as zero.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearDiscriminant(Classifier):
    """Predicts the class that maximizes ``x'Pm - m'Pm/2 + ln(q)``.

    ``m`` is the class mean, ``q`` the class prior and ``P`` the Moore-Penrose inverse of the pooled
    within-class covariance, which is singular given constant terms or full one-hot encodings.
    Each task holds one such matrix per subset, so fits with over ``max_width`` terms are rejected.
    """

    max_width: int = 4096

    def fit_subsets(self, training: TrainingSet) -> list[DiscriminantModel]:
        features = training.features
        n_classes = training.n_classes
        if features.width > self.max_width:
            raise ValueError(
                f"{features.width} terms exceed max_width, which is {self.max_width}"
            )
        subsets = range(len(training.subsets))

        # Centre on the global mean before summing products to avoid precision loss at large offsets.
        sums = training.term_sums.sum(axis=0)[: len(features.numeric) + 1]
        centre = np.concatenate([[0.0], sums[1:] / max(sums[0], 1)])

        def compute_moments(rows: Block) -> np.ndarray:
            rows = replace(rows, dense=rows.dense - centre)
            class_sums = [
                rows.sums(rows.copies * (rows.label == k)) for k in range(n_classes)
            ]
            return np.vstack([class_sums, rows.gram(rows.copies)])

        totals = training.total(
            lambda b: np.array([compute_moments(b.training(s)) for s in subsets])
        )
        by_subset = zip(training.scaled, totals)
        return [
            _solve(scaled, t[:n_classes], t[n_classes:], centre)
            for scaled, t in by_subset
        ]


def _solve(
    features: Features, class_sums: np.ndarray, gram: np.ndarray, centre: np.ndarray
) -> DiscriminantModel:
    classes = np.flatnonzero(class_sums[:, 0])
    sums = class_sums[classes]
    counts = sums[:, 0]
    centred_means = sums / counts[:, None]
    divisor = (
        np.ones(features.width)
        if features.divisor is None
        else np.array(features.divisor)
    )
    scatter = (gram - sums.T @ centred_means)[1:, 1:] / np.outer(divisor, divisor)
    norms = np.sqrt(np.diag(gram)[1:]) / divisor
    non_constant = np.flatnonzero(np.diag(scatter) > _RANK_TOLERANCE * norms**2)
    submatrix_idx = np.ix_(non_constant, non_constant)
    precision = np.zeros_like(scatter)
    degrees_of_freedom = counts.sum() - len(classes)
    precision[submatrix_idx] = (
        _pseudo_inverse(scatter[submatrix_idx], norms[non_constant])
        * degrees_of_freedom
    )

    raw_means = centred_means + np.pad(centre, (0, len(gram) - len(centre)))
    means = features.scale(raw_means.T)[1:].T
    slopes = means @ precision
    intercepts = np.log(counts / counts.sum()) - (slopes * means).sum(axis=1) / 2
    weights = np.column_stack([intercepts, slopes])
    return DiscriminantModel(features, classes.tolist(), weights.tolist())


def _pseudo_inverse(scatter: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute the Moore-Penrose inverse with a scale-invariant rank test.

    Inverting the normalized matrix gives a generalized inverse. Projecting out the null space of
    the scatter matrix turns it into the Moore-Penrose inverse.
    """
    eigvals, eigvecs = np.linalg.eigh(scatter / np.outer(norms, norms))
    eigvecs = eigvecs / norms[:, None]
    is_nonzero = eigvals > _RANK_TOLERANCE
    inverse = eigvecs[:, is_nonzero] / eigvals[is_nonzero] @ eigvecs[:, is_nonzero].T
    null_basis = np.linalg.qr(eigvecs[:, ~is_nonzero]).Q
    projection = np.eye(len(scatter)) - null_basis @ null_basis.T
    return projection @ inverse @ projection
