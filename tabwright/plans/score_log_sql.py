"""DuckDB reference queries for the jobs in :mod:`tabwright.plans.score_log`."""

VALID_SCORES = """
    SELECT *, label = 1 AS positive FROM scored_rows WHERE isfinite(score) AND label IS NOT NULL"""

LATEST_REPORTS = """
    FROM late_labels
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY recorded_at DESC, label_id DESC) = 1"""

RATES = "tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr"
ACCURACY_AND_PRECISION = '(tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / nullif(tp + fp, 0) AS "precision"'


def confusion_counts_sql(threshold: str) -> str:
    """Build the aggregate expressions for the four confusion matrix counts."""
    return f"""
        count(*) FILTER (score >= {threshold} AND positive) AS tp,
        count(*) FILTER (score >= {threshold} AND NOT positive) AS fp,
        count(*) FILTER (score < {threshold} AND positive) AS fn,
        count(*) FILTER (score < {threshold} AND NOT positive) AS tn"""


def sweep(scores_sql: str) -> str:
    """Build a query for per-model counts and rates by evaluating every row at every threshold."""
    return f"""
        SELECT model_name, step, step / 100 AS threshold, {confusion_counts_sql("step / 100")}, {RATES}
        FROM (SELECT *, unnest(range(1, 100))::INT AS step FROM ({scores_sql}))
        GROUP BY model_name, step"""


def _metrics_sql(scores_sql: str, by: str) -> str:
    """Build a query for each group's ROC AUC (rank-sum formula), accuracy and average precision."""
    return f"""
        SELECT {by}, count(*) AS n_rows, count(*) FILTER (positive) AS n_positive,
               n_rows - n_positive AS n_negative,
               avg(((score >= 0.5) = positive)::INT) AS accuracy,
               avg(precision_here) FILTER (positive) AS average_precision,
               (sum(middle_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS roc_auc
        FROM (
            SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank,
                   avg(positive::INT) OVER (PARTITION BY {by} ORDER BY score DESC) AS precision_here
            FROM ({scores_sql}) WINDOW upwards AS (PARTITION BY {by} ORDER BY score))
        GROUP BY {by}"""


def _curve_points_sql(scores_sql: str) -> str:
    """Build a query for class counts per model and score, with the rates at that threshold."""
    return f"""
        SELECT model_name, score,
               count(*) FILTER (positive) AS pos, count(*) FILTER (NOT positive) AS neg,
               sum(neg) OVER downwards / nullif(sum(neg) OVER model, 0) AS fpr,
               sum(pos) OVER downwards / nullif(sum(pos) OVER model, 0) AS tpr,
               sum(pos) OVER downwards / sum(pos + neg) OVER downwards AS "precision"
        FROM ({scores_sql}) GROUP BY model_name, score
        WINDOW model AS (PARTITION BY model_name), downwards AS (model ORDER BY score DESC)"""


def _with_origin(points_sql: str) -> str:
    return f"""
        WITH points AS ({points_sql})
        SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point,
               score AS threshold, fpr, tpr FROM points
        UNION ALL
        SELECT model_name, 0, max(score) + 1, 0 * max(fpr), 0 * max(tpr) FROM points
        GROUP BY model_name"""


_METRICS_BY_MODEL = _metrics_sql(VALID_SCORES, "model_name")
_POOLED = f"SELECT * REPLACE ('all' AS model_name) FROM ({VALID_SCORES})"
_WEEKLY = f"""
    SELECT *, date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start
    FROM ({VALID_SCORES})"""

THRESHOLD_LABELS = """
    SELECT score_id, (if(isnan(score), NULL, score) >= 0.5)::INT AS predicted_inclusive,
           (if(isnan(score), NULL, score) > 0.5)::INT AS predicted_strict
    FROM scored_rows"""

CONFUSION_METRICS = f"""
    SELECT model_name, {confusion_counts_sql("0.5")}, {ACCURACY_AND_PRECISION}, {RATES}
    FROM ({VALID_SCORES}) GROUP BY model_name"""

STRICT_ACCURACY = f"""
    SELECT model_name, count(*) AS n_rows, count(*) FILTER ((score > 0.5)::INT = label) AS n_right,
           n_right / n_rows AS accuracy
    FROM ({VALID_SCORES}) GROUP BY model_name"""

ROC_CURVE_POINTS = _with_origin(f"""
    FROM ({_curve_points_sql(VALID_SCORES)})
    WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER downwards = 1
         OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER downwards""")

PR_CURVE_POINTS = f"""
    WITH points AS (
        FROM ({_curve_points_sql(VALID_SCORES)})
        QUALIFY score >= min(score) FILTER (pos > 0) OVER (PARTITION BY model_name))
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score) - 1 AS point,
           score AS threshold, "precision", tpr AS recall FROM points
    UNION ALL
    SELECT model_name, count(*), NULL, 1, 0 FROM points GROUP BY model_name"""

ROC_AUC = (
    f"SELECT model_name, n_positive, n_negative, roc_auc FROM ({_METRICS_BY_MODEL})"
)

AVERAGE_PRECISION = f"SELECT model_name, n_rows, n_positive, average_precision FROM ({_METRICS_BY_MODEL})"

MODEL_LEADERBOARD = f"""
    SELECT model_name, n_rows, accuracy, average_precision, roc_auc,
           rank() OVER (ORDER BY roc_auc DESC)::INT AS auc_rank
    FROM ({_METRICS_BY_MODEL}) WHERE roc_auc IS NOT NULL"""

SEGMENT_WEEKLY_METRICS = f"""
    SELECT model_name, segment, week_start, n_rows, n_positive, accuracy, roc_auc
    FROM ({_metrics_sql(_WEEKLY, "model_name, segment, week_start")})"""

THRESHOLD_SWEEP = sweep(VALID_SCORES)

THRESHOLD_SWEEP_CUMULATIVE = f"""
    SELECT *, {RATES}
    FROM (
        SELECT model_name, step, threshold,
               sum(COLUMNS(['tp', 'fp', 'fn', 'tn']))
                   OVER (PARTITION BY model_name ORDER BY step)::BIGINT
        FROM ({THRESHOLD_SWEEP}))"""

BEST_THRESHOLD_PER_MODEL = f"""
    SELECT model_name, step, threshold, tpr, fpr, tp / nullif(tp + fp, 0) AS "precision"
    FROM ({THRESHOLD_SWEEP}) WHERE tpr + fpr IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name
        ORDER BY tp::HUGEINT * (fp + tn) - fp::HUGEINT * (tp + fn) DESC, step
    ) = 1"""

TRAPEZOID_AREAS = f"""
    WITH exact AS (
        SELECT model_name,
               (fpr - lag(fpr, 1, 0) OVER w) * (tpr + lag(tpr, 1, 0) OVER w) / 2 AS roc,
               (tpr - lag(tpr, 1, 0) OVER w)
                   * ("precision" + lag("precision", 1, 1) OVER w) / 2 AS pr
        FROM ({_curve_points_sql(VALID_SCORES)}) WHERE tpr + fpr IS NOT NULL
        WINDOW w AS (PARTITION BY model_name ORDER BY score DESC)),
    swept AS (
        SELECT model_name, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS piece
        FROM ({THRESHOLD_SWEEP}) WINDOW w AS (PARTITION BY model_name ORDER BY step DESC))
    FROM (SELECT model_name, sum(roc) AS roc_area, sum(pr) AS pr_area FROM exact GROUP BY ALL)
    JOIN (SELECT model_name, sum(piece) AS sweep_area FROM swept GROUP BY ALL) USING (model_name)"""

POOLED_ROC_OVERLAY = f"""
    SELECT 'exact' AS series, point, threshold, fpr, tpr FROM ({_with_origin(_curve_points_sql(_POOLED))})
    UNION ALL
    SELECT 'sweep', 99 - step, step / 100, fpr, tpr
    FROM range(1, 100) steps (step) LEFT JOIN ({sweep(_POOLED)}) USING (step)"""

ALIGN_LABELS_ON_KEY = f"""
    SELECT score_id, case_id, model_name, if(isnan(score), NULL, score) AS score, label_id,
           report.label AS reported_label
    FROM (SELECT DISTINCT * FROM scored_rows) LEFT JOIN ({LATEST_REPORTS}) report USING (case_id)"""

LATE_LABEL_EVALUATION = f"""
    WITH relabelled AS (
        SELECT model_name, score, logged.label AS own,
               if(label_id IS NULL, logged.label, report.label) AS final, final = 1 AS positive
        FROM (SELECT DISTINCT * FROM scored_rows WHERE isfinite(score)) logged
        LEFT JOIN ({LATEST_REPORTS}) report USING (case_id))
    SELECT model_name, n_scores, n_labeled, n_changed, accuracy, roc_auc
    FROM (SELECT model_name, count(*) AS n_scores, count(final) AS n_labeled,
                 count(*) FILTER (final IS DISTINCT FROM own) AS n_changed
          FROM relabelled GROUP BY model_name)
    LEFT JOIN ({_metrics_sql("FROM relabelled WHERE final IS NOT NULL", "model_name")})
    USING (model_name)"""

PAIRED_MODEL_COMPARISON = f"""
    WITH latest AS (
        FROM ({VALID_SCORES})
        QUALIFY row_number() OVER (
            PARTITION BY model_name, case_id ORDER BY scored_at DESC, score_id DESC) = 1),
    shared AS (
        SELECT own.model_name, base.model_name AS baseline, base.positive,
               own.score, base.score AS baseline_score
        FROM latest own JOIN latest base USING (case_id)
        WHERE own.model_name != base.model_name AND base.model_name = (
            SELECT model_name FROM latest GROUP BY model_name
            ORDER BY count(*) DESC, model_name LIMIT 1)),
    swapped AS (SELECT * REPLACE (baseline_score AS score) FROM shared)
    SELECT model_name, baseline, own.n_rows AS n_cases, own.roc_auc AS model_auc,
           base.roc_auc AS baseline_auc
    FROM ({_metrics_sql("FROM shared", "model_name, baseline")}) own
    JOIN ({_metrics_sql("FROM swapped", "model_name")}) base USING (model_name)"""
