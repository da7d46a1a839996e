"""DuckDB SQL for the final results of the jobs in :mod:`tabwright.streaming.score_log`."""

from tabwright.plans.score_log_sql import (
    LATEST_REPORTS,
    ACCURACY_AND_PRECISION,
    VALID_SCORES,
    confusion_counts_sql,
    sweep,
)

_DISTINCT_SCORES = f"SELECT DISTINCT * FROM ({VALID_SCORES})"

STREAM_DAILY_CONFUSION = f"""
    SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
           {confusion_counts_sql("0.5")}, {ACCURACY_AND_PRECISION}
    FROM ({_DISTINCT_SCORES}) GROUP BY model_name, score_date"""

STREAM_THRESHOLD_SWEEP = f"SELECT * EXCLUDE (fn, tn) FROM ({sweep(_DISTINCT_SCORES)})"

STREAM_LATEST_LABEL_UPSERT = f"""
    SELECT case_id, label_id, recorded_at, label FROM ({LATEST_REPORTS}) WHERE label IS NOT NULL"""

LATEST_SCORE_UPSERT = """
    SELECT model_name, case_id, score_id, scored_at, score, (score >= 0.5)::INT AS predicted
    FROM scored_rows WHERE isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, case_id ORDER BY scored_at DESC, score_id DESC) = 1"""
