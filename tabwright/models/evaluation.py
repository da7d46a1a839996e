"""Evaluation of fitted models on held-out data, and of supplied weights on a full dataset."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, try_divide
from pyspark.sql.types import StructType

from tabwright.functions.columns import column, aliased_exprs, with_sql_columns
from tabwright.functions.scoring import threshold_label
from tabwright.models.base import BlockModel, Model
from tabwright.models.blocks import Block, iter_blocks
from tabwright.models.features import Features
from tabwright.models.linear import LogisticModel
from tabwright.models.training import TrainingSet
from tabwright.models.tree import PREDICTION, TreeModel
from tabwright.operators.curves import ScoreRanking
from tabwright.sources.tables import map_pages
from tabwright.sources.workspace import materialize

MEASURES = ("accuracy", "roc_auc", "average_precision")
_TALLIES = "candidate long, subset long, score double, positives long, negatives long"
# Round margins so that identical rows tie regardless of their position in a matrix product.
_MARGIN_DECIMALS = 10
_SCORERS_PER_PASS = 64


def held_out_scores(
    training: TrainingSet,
    grid: list[list[Model]],
    scoring: Sequence[str] = ("accuracy",),
) -> list[list[tuple]]:
    """Return n_train, n_test and the ``scoring`` metrics for each candidate and subset.

    Accuracy takes one pass for all models, and the exact AUC metrics take one more. Undefined
    metrics are None. All trees in the grid must come from the same ``fit_grid`` call.
    """
    validate_scoring(scoring, training.n_classes)
    trees = {
        n: models for n, models in enumerate(grid) if isinstance(models[0], TreeModel)
    }
    block_models = {n: models for n, models in enumerate(grid) if n not in trees}
    counts = (
        _count_in_blocks(training, block_models, "accuracy" in scoring)
        if block_models
        else {}
    )
    counts |= _count_in_leaves(trees) if trees else {}
    auc_metrics = (
        {} if set(scoring) == {"accuracy"} else _areas(training, block_models, trees)
    )

    def get_scores(candidate: int, subset: int) -> tuple:
        n_train, n_test, n_correct = counts[candidate, subset]
        accuracy = n_correct / n_test if n_test else None
        metrics = {**auc_metrics.get((candidate, subset), {}), "accuracy": accuracy}
        return n_train, n_test, *map(metrics.get, scoring)

    return [
        [get_scores(n, subset) for subset in range(len(models))]
        for n, models in enumerate(grid)
    ]


def validate_scoring(scoring: Sequence[str], n_classes: int) -> None:
    """Raise ValueError for unknown metrics, or for binary-only metrics on a non-binary problem."""
    if not set(scoring) <= set(MEASURES if n_classes == 2 else MEASURES[:1]):
        raise ValueError(f"cannot score {n_classes} classes by {scoring}; see MEASURES")


def scorer_accuracies(
    df: DataFrame,
    features: Features,
    scorers_df: DataFrame,
    label: str = "label",
    by: str | None = None,
) -> DataFrame:
    """Add ``n_rows``, ``n_right`` and ``accuracy`` on ``df`` to a table of logistic ``weights``.

    Each scorer is evaluated as one aggregate expression, which avoids a cross join. If ``by`` names
    a column in both tables, each scorer is evaluated only on the rows with a matching value.
    """

    def count_correct(page: Sequence[Row]) -> list[tuple]:
        scores = [LogisticModel(features, scorer.weights).score for scorer in page]
        is_correct = [
            threshold_label(score, inclusive=False) == column(label) for score in scores
        ]
        if by is None:
            ((n_rows, *n_correct),) = df.agg(
                count("*"), *map(count_if, is_correct)
            ).collect()
            return [
                (*scorer, n_rows, correct) for scorer, correct in zip(page, n_correct)
            ]
        is_correct = [
            column(by).eqNullSafe(s[by]) & correct
            for s, correct in zip(page, is_correct)
        ]
        counts_df = df.groupBy(column(by)).agg(count("*"), *map(count_if, is_correct))
        group_counts = {group: counts for group, *counts in counts_df.collect()}
        matched = (
            group_counts.get(scorer[by], [0] * (len(page) + 1)) for scorer in page
        )
        return [
            (*scorer, counts[0], counts[n])
            for n, (scorer, counts) in enumerate(zip(page, matched), 1)
        ]

    schema = StructType(
        [*scorers_df.schema, *StructType.fromDDL("n_rows bigint, n_right bigint")]
    )
    evaluated_df = map_pages(scorers_df, _SCORERS_PER_PASS, count_correct, schema)
    return evaluated_df.withColumn("accuracy", try_divide("n_right", "n_rows"))


def _count_in_blocks(
    training: TrainingSet, grid: Mapping[int, list[BlockModel]], predict: bool
) -> dict:
    """Count training, held-out and (if ``predict``) correct rows by candidate and subset."""
    by_subset = list(zip(*grid.values()))

    def aggregate_block(block: Block) -> np.ndarray:
        counts = []
        for subset, models in enumerate(by_subset):
            rows = block.held_out(subset)
            sizes = block.member[:, subset].sum(), rows.copies.sum()
            counts += [
                (*sizes, rows.copies @ m.hits(rows) if predict else 0) for m in models
            ]
        return np.array(counts)

    model_keys = [
        (candidate, subset) for subset in range(len(by_subset)) for candidate in grid
    ]
    return dict(
        zip(model_keys, training.total(aggregate_block).astype(np.int64).tolist())
    )


def _count_in_leaves(trees: Mapping[int, list[TreeModel]]) -> dict:
    """Compute the :func:`_count_in_blocks` counts from tree nodes, without scanning the data."""
    agg_exprs = {
        "n_train": "sum(n_rows)",
        "n_test": "sum(aggregate(held_out_counts, 0L, (total, n) -> total + n))",
        "n_right": "sum(if(top_share > needed_share, held_out_counts[top_class], 0))",
    }
    counts_df = (
        _tree_leaves(trees)
        .groupBy("candidate", "subset")
        .agg(*aliased_exprs(agg_exprs))
    )
    return {row[:2]: row[2:] for row in counts_df.collect()}


def _areas(
    training: TrainingSet,
    grid: Mapping[int, list[BlockModel]],
    trees: Mapping[int, list[TreeModel]],
) -> dict[tuple, dict]:
    """Compute each model's held-out AUC metrics, keyed by candidate and subset."""
    model_groups = {}
    for candidate, models in grid.items():
        for subset, model in enumerate(models):
            model_groups.setdefault((type(model), subset), {})[candidate] = model

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            for (model_cls, subset), models in model_groups.items():
                rows = block.held_out(subset)
                for candidate, margins in zip(
                    models, model_cls.margins_of([*models.values()], rows)
                ):
                    batch_data = {
                        "candidate": np.full(len(rows), candidate),
                        "subset": np.full(len(rows), subset),
                        "score": margins.round(_MARGIN_DECIMALS),
                        "positives": (rows.copies * rows.label).astype(np.int64),
                        "negatives": (rows.copies * (1 - rows.label)).astype(np.int64),
                    }
                    yield pa.record_batch(batch_data)

    score_dfs = [training.blocks.mapInArrow(score_partition, _TALLIES)] if grid else []
    if trees:
        positive_rate = "class_counts[1] / greatest(n_rows, 1)"
        leaf_exprs = positive_rate, "held_out_counts[1]", "held_out_counts[0]"
        score_dfs.append(
            _tree_leaves(trees).selectExpr("candidate", "subset", *leaf_exprs)
        )
    combined_df = reduce(DataFrame.union, score_dfs).toDF(
        *StructType.fromDDL(_TALLIES).names
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    counts_df = materialize(
        combined_df.groupBy("candidate", "subset", "score").agg(*agg_exprs),
        "held-out-tallies",
    )
    summary_df = ScoreRanking.of_tallies(counts_df, ["candidate", "subset"]).summary()
    return {(row.candidate, row.subset): row.asDict() for row in summary_df.collect()}


def _tree_leaves(trees: Mapping[int, list[TreeModel]]) -> DataFrame:
    """Return the leaves of each ``candidate``; all candidates are truncations of the same trees."""
    params_sql = ", ".join(
        f"struct({n} AS candidate, {m.max_depth} AS max_depth, {m.needed_share}D AS needed_share)"
        for n, (m, *_) in trees.items()
    )
    by_subset = enumerate(next(iter(trees.values())))
    nodes_df = reduce(
        DataFrame.union, (m.nodes.withColumn("subset", lit(s)) for s, m in by_subset)
    )
    exploded_df = with_sql_columns(nodes_df, PREDICTION).selectExpr(
        "*", f"inline(array({params_sql}))"
    )
    return exploded_df.where(
        "depth = max_depth OR depth < max_depth AND feature IS NULL"
    )
