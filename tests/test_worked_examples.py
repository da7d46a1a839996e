"""Tests for jobs on small synthetic inputs with hand-calculated expected results."""

import pandas as pd

from tabwright.plans import score_log, survey
from tests.comparing import collect_sorted_rows

SUNDAY = "2025-03-09 23:59"
MONDAY = "2025-03-10 00:00"


def write(data_dir, table_name, columns, rows) -> str:
    df = pd.DataFrame(rows, columns=columns.split())
    for column in df.filter(regex="_at$"):
        df[column] = pd.to_datetime(df[column], utc=True).dt.as_unit("us")
    label_dtypes = dict.fromkeys(df.filter(["label", "affair"]), "Int32")
    df.astype(label_dtypes).to_parquet(data_dir / f"{table_name}.parquet")
    return str(data_dir)


def write_scores(data_dir, rows) -> str:
    columns = "score_id case_id model_name segment scored_at score label"
    return write(data_dir, "scored_rows", columns, rows)


def test_late_labels_apply_updates_inserts_and_retractions(spark, tmp_path):
    scores = [
        (1, 1, "m", "web", SUNDAY, 0.9, 0),  # Duplicated row; label is corrected to 1.
        (1, 1, "m", "web", SUNDAY, 0.9, 0),
        (2, 2, "m", "web", SUNDAY, 0.6, None),  # Missing label is backfilled with 0.
        (3, 3, "m", "web", SUNDAY, 0.4, 1),  # No late label.
        (4, 4, "m", "web", SUNDAY, 0.1, 0),  # Label is retracted.
        (5, 1, "m", "web", SUNDAY, None, 0),
    ]
    late_labels = [
        (9, 1, SUNDAY, 0),
        (1, 1, MONDAY, 1),
        (2, 2, MONDAY, 1),
        (3, 2, MONDAY, 0),
    ]
    late_labels.append((4, 4, MONDAY, None))
    write(tmp_path, "late_labels", "label_id case_id recorded_at label", late_labels)
    actual = score_log.late_label_evaluation(spark, write_scores(tmp_path, scores))
    # Only 0.9 is classified correctly. One of the positives (0.9, 0.4) outranks the negative (0.6).
    assert collect_sorted_rows(actual) == [("m", 4, 3, 3, 1 / 3, 0.5)]


def test_paired_comparison_uses_shared_cases_and_baseline_labels(spark, tmp_path):
    scores = [
        (1, 1, "base", "web", SUNDAY, 0.8, 1),
        (2, 2, "base", "web", SUNDAY, 0.8, 0),
        (3, 3, "base", "web", SUNDAY, 0.3, 0),
        (4, 4, "base", "web", SUNDAY, 0.9, 0),
        (5, 5, "base", "web", SUNDAY, 0.9, 0),
        (
            6,
            1,
            "rival",
            "web",
            MONDAY,
            0.5,
            0,
        ),  # Supersedes the older score in the next row.
        (7, 1, "rival", "web", SUNDAY, 0.99, 1),
        (8, 2, "rival", "web", SUNDAY, 0.7, 1),
        (9, 3, "rival", "web", SUNDAY, 0.2, 1),
        (10, 6, "rival", "web", SUNDAY, 0.1, 1),
    ]
    actual = score_log.paired_model_comparison(spark, write_scores(tmp_path, scores))
    # Shared cases 1-3 form two AUC pairs. Both models rank one correctly; "base" ties the other.
    assert collect_sorted_rows(actual) == [("rival", "base", 3, 0.5, 0.75)]


def test_weeks_start_on_monday_utc_and_null_segment_is_grouped_separately(
    spark, tmp_path
):
    scores = [
        (1, 1, "m", "web", SUNDAY, 0.5, 1),
        (2, 2, "m", "web", SUNDAY, 0.7, 0),
        (3, 3, "m", "web", SUNDAY, 0.2, 2),
        (4, 4, "m", "web", MONDAY, 0.2, 1),
        (5, 5, "m", None, MONDAY, 0.2, 0),
        (6, 6, "m", None, MONDAY, 0.9, None),
    ]
    actual = collect_sorted_rows(
        score_log.segment_weekly_metrics(spark, write_scores(tmp_path, scores))
    )
    assert [
        (segment, str(week), *metrics) for _, segment, week, *metrics in actual
    ] == [
        (None, "2025-03-10", 1, 0, 1.0, None),
        ("web", "2025-03-03", 3, 1, 2 / 3, 0.5),
        ("web", "2025-03-10", 1, 1, 0.0, None),
    ]


def test_split_balance_reports_train_test_counts_and_overlap(spark, tmp_path):
    data_dir = write(
        tmp_path, "survey", "row_id affair", [(1, 1), (2, 0), (3, 1), (4, None), (5, 9)]
    )
    actual = collect_sorted_rows(survey.survey_split_balance(spark, data_dir))
    # The two smallest hashes come from 0:1 and 0:5 for seed 0, and from 1:3 and 1:1 for seed 1.
    assert len(actual) == 20 and actual[:4] == [
        (0, "test", 2, 1, 0.5, 2),
        (0, "train", 3, 1, 1 / 3, 3),
        (1, "test", 2, 2, 1.0, 1),
        (1, "train", 3, 0, 0.0, 2),
    ]
