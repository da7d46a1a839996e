"""DuckDB SQL for the final result of the job in :mod:`tabwright.streaming.pairing`."""

STREAM_SCORE_LABEL_JOIN = """
    SELECT DISTINCT score_id, label_id, case_id, model_name, score, report.label AS reported_label
    FROM scored_rows JOIN late_labels report USING (case_id)
    WHERE isfinite(score) AND report.label IS NOT NULL
      AND epoch_us(recorded_at) - epoch_us(scored_at) BETWEEN 0 AND epoch_us(INTERVAL 336 HOUR)"""
