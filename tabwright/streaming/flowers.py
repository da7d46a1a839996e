"""Streaming inference and online training on the flowers dataset."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabwright.models.descent import run_gradient_descent, split_into_batches
from tabwright.models.evaluation import scorer_accuracies
from tabwright.plans.flowers import (
    BATCHES,
    FEATURES,
    LEARNING_RATE,
    filter_valid_flowers,
    with_fixed_score,
)
from tabwright.sources.tables import cached, create_local_table, stream_table
from tabwright.sources.workspace import Outputs
from tabwright.streaming.runner import append_stream, for_each_file_batch
from tabwright.streaming.stored import AppendTable

EPOCHS_PER_DELIVERY = 20
DELIVERIES_PER_RUN = 64
_WEIGHTS = [f"w{i}" for i in range(FEATURES.width + 1)]
_HISTORY = f"""delivery bigint, n_rows bigint, accuracy_before double, accuracy_after double,
    squared_error double, {", ".join(f"{name} double" for name in _WEIGHTS)}"""


def stream_flower_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming flower records using fixed weights.

    Appends to ``predictions``, where malformed records are quarantined with their raw features.
    """
    outputs = Outputs(spark, "stream_flower_scoring", output_dir)
    outcomes = with_fixed_score(stream_table(spark, data_dir, "flowers")).selectExpr(
        "row_id",
        "score",
        "predicted",
        "if(score IS NULL, features, NULL) AS malformed_features",
        "if(score IS NULL, 'rejected', 'scored') AS outcome",
    )
    predictions = append_stream(outcomes, outputs, "predictions", "outcome")
    return predictions.where(col("outcome") == "scored").select(
        "row_id", "score", "predicted"
    )


def stream_online_descent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally train the sigmoid scorer on each new file, resuming from the saved weights.

    Training follows file arrival order, so any cluster learns the same weights. Appends one row
    per file to ``weights``; the last row holds the current model. ``accuracy_before`` is measured
    before training on the file, so it is a held-out estimate. A backlog is processed in
    micro-batches of files that share passes over the data, which does not affect the weights.
    """
    outputs = Outputs(spark, "stream_online_descent", output_dir)
    history = AppendTable(spark, outputs.path("weights"), StructType.fromDDL(_HISTORY))

    def train_on_batch(batch_df: DataFrame, batch_id: int, n_files: int) -> None:
        committed_ids = history.deliveries()
        if batch_id in committed_ids:
            return
        latest_rows = (
            history.read(committed_ids[-1:]).select("delivery", *_WEIGHTS).collect()
        )
        last_index, *weights = max(latest_rows, default=[-1] + [0.0] * len(_WEIGHTS))
        rows = [
            (i, *row)
            for i, row in enumerate(
                _train_on_files(batch_df, n_files, weights), last_index + 1
            )
        ]
        history.apply(
            create_local_table(spark, rows, history.schema).coalesce(1), batch_id
        )

    stream_df = stream_table(spark, data_dir, "flowers", DELIVERIES_PER_RUN)
    for_each_file_batch(stream_df, outputs, train_on_batch)
    return history.read()


def _train_on_files(
    batch_df: DataFrame, n_files: int, start: list[float]
) -> Iterator[tuple]:
    """Train on each ``file`` in order and yield its history row, without the ``delivery`` index."""
    with cached(filter_valid_flowers(batch_df)) as flowers:
        with split_into_batches(
            flowers, FEATURES, "row_id", BATCHES, turns=("file", n_files)
        ) as training_set:
            descent = run_gradient_descent(
                training_set, LEARNING_RATE, EPOCHS_PER_DELIVERY, start
            )
        final_epochs = slice(EPOCHS_PER_DELIVERY - 1, None, EPOCHS_PER_DELIVERY)
        weights = [start, *descent.weights[final_epochs].tolist()]
        scorer_rows = [
            (file, n, weights[n]) for file in range(n_files) for n in (file, file + 1)
        ]
        scorers = create_local_table(
            batch_df.sparkSession, scorer_rows, "file int, n int, weights array<double>"
        )
        accuracy_rows = scorer_accuracies(
            flowers, FEATURES, scorers, by="file"
        ).collect()
    scores = {(row.file, row.n): row for row in accuracy_rows}
    for file, error in enumerate(descent.squared_errors[final_epochs]):
        before = scores[file, file]
        after = scores[file, file + 1]
        yield after.n_rows, before.accuracy, after.accuracy, error, *after.weights
