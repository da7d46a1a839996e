"""Model selection. All fits within one call share a cached training set.

With ``scale``, each fit standardizes features using its own training rows. ``scoring`` names
metrics from :data:`tabwright.models.evaluation.MEASURES`, each of which becomes a result column.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabwright.models.base import Classifier, Model
from tabwright.models.evaluation import validate_scoring, held_out_scores
from tabwright.models.features import Features
from tabwright.models.training import TrainingSet
from tabwright.operators.splits import find_holdouts, kfold_assign
from tabwright.session import run_concurrently
from tabwright.sources.tables import create_local_table

_PARAMETER_TYPES = {str: "string", int: "int", float: "double", bool: "boolean"}


@dataclass(frozen=True)
class GridSearchResult:
    """The result of :func:`grid_search`, with the best candidate refitted on all rows."""

    results: DataFrame
    best: int | str | dict
    best_model: Model


def fit_candidates(
    candidates: Sequence[Classifier], training: TrainingSet
) -> list[list[Model]]:
    """Fit one model per candidate and subset. Candidates of the same type share data passes."""
    by_type = {}
    for candidate in candidates:
        by_type.setdefault(type(candidate), []).append(candidate)
    jobs = [partial(cls.fit_grid, group, training) for cls, group in by_type.items()]
    fitted = dict(
        zip(by_type, map(iter, run_concurrently(training.rows.sparkSession, *jobs)))
    )
    return [next(fitted[type(candidate)]) for candidate in candidates]


def fit_classifiers(
    df: DataFrame,
    classifiers: Mapping[str, Classifier],
    features: Features,
    label: str = "label",
    n_classes: int = 2,
) -> dict[str, Model]:
    """Fit every named classifier on all rows of ``df``."""
    with TrainingSet(df, features, label=label, n_classes=n_classes) as training:
        grid = fit_candidates(list(classifiers.values()), training)
    return {name: model for name, (model,) in zip(classifiers, grid)}


def compare_classifiers(
    df: DataFrame,
    classifiers: Mapping[str, Classifier],
    features: Features,
    label: str = "label",
    n_classes: int = 2,
    scale: bool = False,
    scoring: str | Sequence[str] = "accuracy",
) -> DataFrame:
    """Fit on the rows where ``is_test`` is false, and score each ``model`` on the rest."""
    training = TrainingSet(df, features, [~col("is_test")], label, n_classes)
    return _build_score_table(training, classifiers, scale, scoring, "split", [0]).drop(
        "split"
    )


def repeated_holdout(
    df: DataFrame,
    classifier: Classifier | Mapping[str, Classifier],
    features: Features,
    key: str,
    seeds: Iterable[int] = range(10),
    test_size: float = 0.3,
    label: str = "label",
    n_classes: int = 2,
    scale: bool = False,
    scoring: str | Sequence[str] = "accuracy",
) -> DataFrame:
    """Split and fit once per ``seed``, returning ``n_train``, ``n_test`` and the scores.

    Named classifiers share the same splits and are identified by the ``model`` column.
    """
    holdouts = find_holdouts(df, key, test_size, seeds)
    training = TrainingSet(
        df, features, [~h.is_test for h in holdouts], label, n_classes
    )
    return _build_score_table(
        training, classifier, scale, scoring, "seed", [h.seed for h in holdouts]
    )


def cross_val_score(
    df: DataFrame,
    classifier: Classifier | Mapping[str, Classifier],
    features: Features,
    key: str,
    folds: int = 5,
    label: str = "label",
    n_classes: int = 2,
    scale: bool = False,
    scoring: str | Sequence[str] = "accuracy",
) -> DataFrame:
    """Cross-validate, returning ``n_train``, ``n_test`` and the scores per contiguous ``fold``.

    Named classifiers share the same folds and are identified by the ``model`` column.
    """
    folds_df = kfold_assign(df, key, folds)
    training = TrainingSet(
        folds_df, features, _training_fold_filters(folds), label, n_classes
    )
    return _build_score_table(
        training, classifier, scale, scoring, "fold", range(folds)
    )


def grid_search(
    df: DataFrame,
    candidates: Classifier | Mapping[int, Classifier] | Mapping[str, Classifier],
    features: Features,
    key: str,
    folds: int = 5,
    label: str = "label",
    n_classes: int = 2,
    scale: bool = False,
    scoring: str = "accuracy",
    param_grid: Mapping[str, Sequence] | None = None,
) -> GridSearchResult:
    """Cross-validate all candidates on the same folds and refit the best (the first, if tied).

    Pass named candidates, or one classifier and a ``param_grid`` to search exhaustively. Each
    result row has the ``candidate`` or its parameters, its ``fold_scores``, their ``mean_score``
    and population ``std_score``, its ``score_rank`` and ``is_best``.
    """
    if param_grid is None:
        param_sets, classifiers = [{"candidate": name} for name in candidates], [
            *candidates.values()
        ]
    else:
        param_sets = [
            dict(zip(param_grid, values)) for values in product(*param_grid.values())
        ]
        classifiers = [replace(candidates, **params) for params in param_sets]
    # No row is in fold number ``folds``, so the last subset is the refit on all rows.
    folds_df = kfold_assign(df, key, folds)
    training = TrainingSet(
        folds_df, features, _training_fold_filters(folds + 1), label, n_classes
    )
    grid, scores = _fit_and_score(training, classifiers, scale, [scoring], folds)

    fold_scores = [[score for *_, score in per_fold] for per_fold in scores]
    valid_scores = [
        [s for s in per_fold if s is not None] or [0.0] for per_fold in fold_scores
    ]
    means = [fmean(per_fold) for per_fold in valid_scores]
    best_idx = means.index(max(means))
    ranks = [1 + sum(m > mean for m in means) for mean in means]
    results = [
        (
            *params.values(),
            fold_scores[i],
            means[i],
            pstdev(valid_scores[i]),
            ranks[i],
            i == best_idx,
        )
        for i, params in enumerate(param_sets)
    ]
    schema = f"""{", ".join(f"{c} {_infer_parameter_type([params[c] for params in param_sets])}" for c in param_sets[0])},
        fold_scores array<double>, mean_score double, std_score double,
        score_rank int, is_best boolean"""
    best = (
        param_sets[best_idx]["candidate"]
        if param_grid is None
        else param_sets[best_idx]
    )
    return GridSearchResult(
        create_local_table(df.sparkSession, results, schema),
        best,
        grid[best_idx][folds],
    )


def _training_fold_filters(folds: int) -> list[Column]:
    return [col("fold") != fold for fold in range(folds)]


def _infer_parameter_type(values: Sequence) -> str:
    types = {type(value) for value in values if value is not None}
    return "double" if float in types or not types else _PARAMETER_TYPES[types.pop()]


def _fit_and_score(
    unscaled: TrainingSet,
    classifiers: Sequence[Classifier],
    scale: bool,
    scoring: Sequence[str],
    n_scored: int,
) -> tuple[list[list[Model]], list[list[tuple]]]:
    """Fit each classifier on every subset, and score the first ``n_scored`` subsets."""
    validate_scoring(scoring, unscaled.n_classes)
    with unscaled:
        training = unscaled.standardized() if scale else unscaled
        grid = fit_candidates(classifiers, training)
        return grid, held_out_scores(
            training, [models[:n_scored] for models in grid], scoring
        )


def _build_score_table(
    training: TrainingSet,
    classifiers: Classifier | Mapping[str, Classifier],
    scale: bool,
    scoring: str | Sequence[str],
    subset: str,
    subset_ids: Sequence[int],
) -> DataFrame:
    """Return one row of scores per classifier and subset. ``subset`` names the subset ID column."""
    is_single = isinstance(classifiers, Classifier)
    by_name = {"": classifiers} if is_single else classifiers
    scoring = [scoring] if isinstance(scoring, str) else scoring
    _, scores = _fit_and_score(
        training, list(by_name.values()), scale, scoring, len(subset_ids)
    )
    rows = [
        (name, i, *score)
        for name, per_subset in zip(by_name, scores)
        for i, score in zip(subset_ids, per_subset)
    ]
    metric_fields = ", ".join(f"{metric} double" for metric in scoring)
    schema = (
        f"model string, {subset} int, n_train bigint, n_test bigint, {metric_fields}"
    )
    scores_df = create_local_table(training.rows.sparkSession, rows, schema)
    return scores_df.drop("model") if is_single else scores_df
