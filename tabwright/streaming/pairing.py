"""Join streaming scores to subsequent label reports.

Either side may arrive first and be arbitrarily late, so no watermark could safely evict the state
of a stream-stream join. That state would also send all rows of a skewed ``case_id`` to one task.
The history is instead stored in a table partitioned by event type and week. Each micro-batch scans
the partitions in its join window once and filters them to its own case IDs before joining.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabwright.functions.missing import is_finite
from tabwright.operators.joins import interval_join
from tabwright.sources.tables import stream_table
from tabwright.sources.workspace import Outputs, staging
from tabwright.streaming.runner import for_each_batch
from tabwright.streaming.stored import AppendTable

MAX_LABEL_DELAY = timedelta(hours=336)
_WEEK_SECONDS = 7 * 24 * 3600
_PARTITION_EXPR = (
    f"if(is_report, 'reports_', 'scores_') || floor(unix_seconds(at) / {_WEEK_SECONDS})"
)
_JOINED_SCHEMA = """score_id bigint, label_id bigint, case_id bigint, model_name string, score double,
    reported_label int"""


def stream_score_label_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each score to the label reports recorded for its case in the following two weeks.

    Writes the joined rows to ``pairs`` and the deduplicated scores and reports to ``arrivals``.
    """
    outputs = Outputs(spark, "stream_score_label_join", output_dir)
    events = _read_event_stream(spark, data_dir)
    events_table = AppendTable(
        spark, outputs.path("arrivals"), events.schema, _PARTITION_EXPR
    )
    pairs_table = AppendTable(
        spark, outputs.path("pairs"), StructType.fromDDL(_JOINED_SCHEMA)
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(spark, "pairing-history") as stage:
            history_df = events_table.read([])
            if batch_id:
                candidates_df = events_table.read(
                    range(batch_id),
                    _get_candidate_partitions(events_table.slices_of(batch_df)),
                )
                history_df = stage(
                    candidates_df.join(
                        batch_df.select("case_id").distinct(), "case_id", "left_semi"
                    )
                )
            events_table.apply(
                batch_df.distinct().join(history_df, ["is_report", "id"], "left_anti"),
                batch_id,
            )
            new_df = events_table.read([batch_id])
            joined_df = _join_scores_to_reports(new_df, new_df.unionByName(history_df))
            pairs_table.apply(
                (
                    joined_df.unionByName(_join_scores_to_reports(history_df, new_df))
                    if batch_id
                    else joined_df
                ),
                batch_id,
            )

    for_each_batch(events, outputs, join_batch)
    return pairs_table.read()


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid scores and reports into one stream so that each micro-batch covers both."""
    scores = stream_table(spark, data_dir, "scored_rows").where(is_finite(col("score")))
    reports = stream_table(spark, data_dir, "late_labels").where("label IS NOT NULL")
    scores = scores.selectExpr(
        "false AS is_report",
        "score_id AS id",
        "case_id",
        "scored_at AS at",
        "model_name",
        "score",
    )
    reports = reports.selectExpr(
        "true AS is_report", "label_id AS id", "case_id", "recorded_at AS at", "label"
    )
    return scores.unionByName(reports, allowMissingColumns=True)


def _get_candidate_partitions(partitions: set[str]) -> set[str]:
    """Return the partitions that may hold duplicates or join matches for the given partitions."""
    window_weeks = math.ceil(MAX_LABEL_DELAY.total_seconds() / _WEEK_SECONDS)
    join_partitions = set()
    for side, week in (name.split("_") for name in partitions):
        other_side, direction = ("reports", 1) if side == "scores" else ("scores", -1)
        join_partitions |= {
            f"{other_side}_{int(week) + direction * offset}"
            for offset in range(window_weeks + 1)
        }
    return partitions | join_partitions


def _join_scores_to_reports(
    score_events: DataFrame, report_events: DataFrame
) -> DataFrame:
    scores = score_events.where("NOT is_report").selectExpr(
        "id AS score_id", "case_id", "model_name", "score", "at AS scored_at"
    )
    reports = report_events.where("is_report").selectExpr(
        "id AS label_id", "case_id", "label AS reported_label", "at AS known_at"
    )
    return interval_join(
        scores, reports, "case_id", ("scored_at", "known_at"), MAX_LABEL_DELAY
    )
