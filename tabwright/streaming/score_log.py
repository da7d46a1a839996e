"""Monitor deployed models using the score log and label report streams.

Rows may be duplicated, arbitrarily late or out of order, so these jobs do not set a watermark.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.functions.dates import utc_date
from tabwright.functions.missing import is_finite
from tabwright.functions.scoring import threshold_label
from tabwright.operators.metrics import (
    confusion_counts,
    filter_evaluable_rows,
    with_rates,
)
from tabwright.operators.sweeps import sweep_bins, sweep_from_bins
from tabwright.plans.score_log import CASE_AND_MODEL, MODEL, REPORT_ORDER, SCORE_ORDER
from tabwright.sources.tables import stream_table
from tabwright.sources.workspace import Outputs
from tabwright.streaming.runner import (
    count_distinct_rows,
    for_each_batch,
    upsert_stream,
)
from tabwright.streaming.stored import UpsertTable


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain confusion counts per model and UTC day. Late scores update the day they were scored.

    Writes the counts to ``days`` and the deduplicated scores to ``seen``.
    """
    outputs = Outputs(spark, "stream_daily_confusion", output_dir)
    scores = _stream_dated_scores(spark, data_dir)
    key_cols = (*MODEL, "score_date")
    count_fn = partial(confusion_counts, by=key_cols)
    daily_counts = count_distinct_rows(
        scores, outputs, "days", count_fn, key_cols, "score_id", "score_date"
    )
    return with_rates(daily_counts, "accuracy", "precision")


def stream_threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's 99-point threshold sweep.

    Writes at most 100 bins per model to ``bins`` and the deduplicated scores to ``seen``.
    """
    outputs = Outputs(spark, "stream_threshold_sweep", output_dir)
    scores = _stream_dated_scores(spark, data_dir)
    key_cols = (*MODEL, "reached")
    count_fn = partial(sweep_bins, by=MODEL)
    bins = count_distinct_rows(
        scores, outputs, "bins", count_fn, key_cols, "score_id", "score_date"
    )
    return sweep_from_bins(bins, MODEL).drop("fn", "tn")


def stream_latest_label_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert label reports, corrections and retractions to maintain the latest label per case.

    Writes the ``labels`` table. Retractions are retained as tombstones so that an older report
    cannot restore the label.
    """
    outputs = Outputs(spark, "stream_latest_label_upsert", output_dir)
    reports = stream_table(spark, data_dir, "late_labels")
    latest_reports = upsert_stream(
        reports, outputs, "labels", ["case_id"], REPORT_ORDER
    )
    return latest_reports.where("label IS NOT NULL").select(
        "case_id", "label_id", "recorded_at", "label"
    )


def latest_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest prediction per model and case. Late scores never overwrite newer ones.

    Writes the ``predictions`` table. Each micro-batch is split by score ID range and committed as
    two batches, so an interruption during a large backlog does not lose all progress.
    """
    outputs = Outputs(spark, "latest_score_upsert", output_dir)
    predictions = (
        stream_table(spark, data_dir, "scored_rows")
        .where(is_finite(col("score")))
        .select(*MODEL, "case_id", "score_id", "scored_at", "score")
        .withColumn("predicted", threshold_label(col("score"), inclusive=True))
    )
    path = outputs.path("predictions")
    table = UpsertTable(spark, path, predictions.schema, CASE_AND_MODEL, SCORE_ORDER)

    def upsert_by_id_range(batch_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = batch_df.agg(F.min("score_id"), F.max("score_id")).first()
        if min_id is not None:
            in_lower_half = col("score_id") <= (min_id + max_id) // 2
            table.apply(batch_df.where(in_lower_half), 2 * batch_id)
            table.apply(batch_df.where(~in_lower_half), 2 * batch_id + 1)

    for_each_batch(predictions, outputs, upsert_by_id_range)
    return table.read()


def _stream_dated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = filter_evaluable_rows(stream_table(spark, data_dir, "scored_rows"))
    score_date = utc_date(col("scored_at")).alias("score_date")
    return scores.select("score_id", *MODEL, "score", "label", score_date)
