"""Per-group logistic regression that handles skewed group sizes.

Small groups are shuffled, and each is fitted in a single task. Large groups are never moved to one
task: they are fitted across their partitions, in shared passes over the data.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.columns import column, columns
from tabwright.models.blocks import Block
from tabwright.models.features import Features
from tabwright.models.logistic import Fit, LogisticRegression, fit_weights, row_losses
from tabwright.models.newton import Penalty
from tabwright.models.training import BlockAggregator, TrainingSet, build_labelled_block
from tabwright.sources.tables import map_pages
from tabwright.sources.workspace import materialize

ROWS_PER_TASK = 200_000
_GROUPS_PER_PASS = 64
_RESULT = """n_rows bigint, n_positive bigint, coefficients array<double>, log_loss double,
    accuracy double"""


def fit_per_group(
    df: DataFrame,
    group_col: str,
    features: Features,
    estimator: LogisticRegression = LogisticRegression(),
    label: str = "label",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit a model for each non-null group that has both classes, and report its training metrics.

    Returns the group key, ``n_rows``, ``n_positive``, ``coefficients`` (intercept first), the mean
    ``log_loss`` and ``accuracy``. A group is treated as large if it has more than ``rows_per_task``
    rows, counting only distinct rows if the features are discrete.
    """
    input_df = df.where(column(group_col).isNotNull()).select(
        column(group_col).alias("_group"),
        *columns(features.columns),
        column(label).cast("int").alias("label"),
    )
    schema = StructType([input_df.schema["_group"], *StructType.fromDDL(_RESULT)])
    if features.discrete:
        weighted_df = input_df.groupBy(*columns(input_df.columns)).agg(
            count("*").alias("_copies")
        )
        weighted_df = materialize(weighted_df, "group-tallies")
    else:
        weighted_df = input_df.withColumn("_copies", lit(1))

    penalty = estimator.penalty_on(features.width + 1)

    def fit_large_groups(groups: Sequence[Row]) -> list[tuple]:
        names = [name for (name,) in groups]
        subsets = [col("_group") == name for name in names]
        with TrainingSet(
            input_df.where(col("_group").isin(names)), features, subsets
        ) as training:
            return _fit(training.total, names, penalty, features)

    large_keys_df = (
        weighted_df.groupBy("_group")
        .count()
        .where(col("count") > rows_per_task)
        .drop("count")
    )
    large_fits_df = map_pages(large_keys_df, _GROUPS_PER_PASS, fit_large_groups, schema)
    small_groups_df = weighted_df.join(large_fits_df, "_group", "left_anti")
    return (
        _fit_in_tasks(small_groups_df, penalty, features, schema)
        .unionByName(large_fits_df)
        .where("0 < n_positive AND n_positive < n_rows")
        .withColumnRenamed("_group", group_col)
    )


def _fit_in_tasks(
    weighted_df: DataFrame, penalty: Penalty, features: Features, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def fit_group(table: pa.Table) -> pa.Table:
        names, numbers, hot, label, counts = (
            values.combine_chunks() for values in table.columns
        )
        block = build_labelled_block(features, 2, numbers, hot, label, counts, counts)
        (result,) = _fit(
            lambda aggregator: aggregator(block), [names[0].as_py()], penalty, features
        )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, result))], arrow_schema
        )

    input_df = weighted_df.select("_group", *features.inputs, "label", "_copies")
    return input_df.groupBy("_group").applyInArrow(fit_group, schema)


def _fit(
    aggregate: Callable[[BlockAggregator], np.ndarray],
    names: Sequence,
    penalty: Penalty,
    features: Features,
) -> list[tuple]:
    """Fit the groups in ``names``, one per subset of ``aggregate``, and return a row for each."""
    weights = fit_weights(
        aggregate, [Fit(penalty, subset, features) for subset in range(len(names))]
    )

    def sum_metrics(rows: Block, coefficients: np.ndarray) -> np.ndarray:
        margins = rows.margins(coefficients)
        losses = row_losses(margins, rows.label)
        is_correct = (margins > 0) == rows.label
        return (
            np.array([np.ones(len(rows)), rows.label, losses, is_correct]) @ rows.copies
        )

    sums = aggregate(
        lambda b: np.array(
            [sum_metrics(b.training(i), w) for i, w in enumerate(weights)]
        )
    )
    return [
        (name, int(n), int(n_positive), coefficients.tolist(), loss / n, n_correct / n)
        for name, coefficients, (n, n_positive, loss, n_correct) in zip(
            names, weights, sums
        )
    ]
