"""Evaluation of deployed models from their score log and late-arriving labels.

Unless noted otherwise, each job uses every logged row with a finite score and a non-null label,
does not deduplicate rows, and treats label 1 as positive and any other label as negative.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from tabwright.functions.columns import with_sql_columns
from tabwright.functions.dates import utc_week_start
from tabwright.functions.missing import is_finite, present
from tabwright.functions.scoring import threshold_label
from tabwright.operators import sweeps
from tabwright.operators.areas import estimate_roc_auc, rank_by_auc, trapezoid_area
from tabwright.operators.curves import ScoreRanking, overlay_roc
from tabwright.operators.joins import join_lookup, hot_keys
from tabwright.operators.metrics import (
    accuracy,
    class_counts,
    confusion_counts,
    filter_evaluable_rows,
    with_rates,
)
from tabwright.operators.table import latest_per_key
from tabwright.sources.tables import read_table
from tabwright.sources.workspace import materialize

MODEL = ("model_name",)
# Rows are sorted by this key; sorting is fastest with the high-cardinality column first.
CASE_AND_MODEL = ("case_id", *MODEL)
SCORE_ORDER = ("scored_at", "score_id")
REPORT_ORDER = ("recorded_at", "label_id")


def threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every score to 0/1 predictions using inclusive and strict thresholds at 0.5."""
    return read_table(spark, data_dir, "scored_rows").select(
        "score_id",
        threshold_label(col("score"), inclusive=True).alias("predicted_inclusive"),
        threshold_label(col("score"), inclusive=False).alias("predicted_strict"),
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, TPR and FPR at threshold 0.5."""
    return with_rates(
        confusion_counts(read_table(spark, data_dir, "scored_rows"), MODEL)
    )


def strict_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's fraction of predictions equal to the label; exactly 0.5 predicts 0."""
    scores = filter_evaluable_rows(read_table(spark, data_dir, "scored_rows"))
    predictions = scores.withColumn(
        "predicted", threshold_label(col("score"), inclusive=False)
    )
    return accuracy(predictions, MODEL)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping collinear intermediate points."""
    return _load_score_ranking(spark, data_dir).roc_curve()


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve."""
    return _load_score_ranking(spark, data_dir).pr_curve()


def roc_curve_for_plotting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to about 200 exact points, preserving its plotted shape."""
    return _load_score_ranking(spark, data_dir).outline()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    summary = _load_score_ranking(spark, data_dir).roc_summary()
    return summary.select(*MODEL, "n_positive", "n_negative", "roc_auc")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.004, in one pass without shuffling input rows."""
    return estimate_roc_auc(read_table(spark, data_dir, "scored_rows"), MODEL)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision as a step-wise sum, without interpolation."""
    summary = _load_score_ranking(spark, data_dir).summary()
    return summary.select(*MODEL, "n_rows", "n_positive", "average_precision")


def trapezoid_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trapezoidal ROC, PR and threshold-sweep AUCs for each model with both classes."""
    ranking = ScoreRanking.of(
        read_table(spark, data_dir, "scored_rows"), MODEL, stage=True
    )
    summary = ranking.summary().where(col("roc_auc").isNotNull())
    sweep_auc = trapezoid_area(ranking.sweep(), "fpr", "tpr", MODEL, point="step")
    return summary.join(sweep_auc, list(MODEL)).selectExpr(
        *MODEL, "roc_auc AS roc_area", "pr_area", "area AS sweep_area"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by ROC AUC and include their accuracy and average precision."""
    ranked = rank_by_auc(_load_score_ranking(spark, data_dir).summary())
    return ranked.select(
        *MODEL, "n_rows", "accuracy", "average_precision", "roc_auc", "auc_rank"
    )


def segment_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by segment and UTC week to show where and when performance degrades."""
    scores = read_table(spark, data_dir, "scored_rows")
    weekly_scores = scores.withColumn("week_start", utc_week_start(col("scored_at")))
    group_cols = (*MODEL, "segment", "week_start")
    summary = ScoreRanking.of(weekly_scores, group_cols).roc_summary()
    return summary.select(*group_cols, "n_rows", "n_positive", "accuracy", "roc_auc")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and rates at thresholds from 0.01 to 0.99."""
    return sweeps.threshold_sweep(read_table(spark, data_dir, "scored_rows"), MODEL)


def threshold_sweep_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold sweep with cumulative counts; each rate averages all thresholds so far."""
    return sweeps.accumulate_sweep_counts(threshold_sweep(spark, data_dir), MODEL)


def best_threshold_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes Youden's J (TPR - FPR) for each model."""
    best = with_rates(
        sweeps.best_threshold(threshold_sweep(spark, data_dir), MODEL), "precision"
    )
    return best.select(*MODEL, "step", "threshold", "tpr", "fpr", "precision")


def pooled_roc_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the exact and threshold-sweep ROC curves, pooled across models, for one chart."""
    ranking = ScoreRanking.of(read_table(spark, data_dir, "scored_rows"), stage=True)
    return overlay_roc(ranking.roc_curve(drop_intermediate=False), ranking.sweep())


def align_labels_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all scores and left join each to the latest label report for its case."""
    score_log = read_table(spark, data_dir, "scored_rows")
    scores = score_log.select(
        "score_id", "case_id", *MODEL, present(score_log, "score").alias("score")
    )
    joined = _with_latest_report(scores, read_table(spark, data_dir, "late_labels"))
    return joined.select(*scores.columns, "label_id", "reported_label")


def late_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate each model on distinct scores, using the latest label updates and retractions."""
    score_log = read_table(spark, data_dir, "scored_rows").where(
        is_finite(col("score"))
    )
    scores = score_log.select("score_id", "case_id", *MODEL, "score", "label")
    relabeled = with_sql_columns(
        _with_latest_report(scores, read_table(spark, data_dir, "late_labels")),
        {"final_label": "if(label_id IS NULL, label, reported_label)"},
        # Unlabeled rows are only counted, so null their scores to form one group per model.
        {
            "positive": "final_label = 1",
            "score": "if(final_label IS NULL, NULL, score)",
        },
    )
    score_counts = relabeled.groupBy(*MODEL, "score").agg(
        *class_counts(),
        count("*").alias("n_scores"),
        expr("count_if(label IS DISTINCT FROM final_label) AS n_changed"),
    )
    score_counts = materialize(score_counts, "relabelled-tallies")
    model_counts = score_counts.groupBy(*MODEL).agg(
        F.sum("n_scores").alias("n_scores"),
        expr("sum(positives + negatives) AS n_labeled"),
        F.sum("n_changed").alias("n_changed"),
    )
    summary = ScoreRanking.of_tallies(
        score_counts.where("score IS NOT NULL"), MODEL
    ).roc_summary()
    return model_counts.join(
        summary.select(*MODEL, "accuracy", "roc_auc"), list(MODEL), "left"
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's ROC AUC with the baseline's, using only the cases both scored.

    The baseline is the model that scored the most cases, and its rows supply the labels. Only the
    latest score per case and model is used.
    """
    score_log = filter_evaluable_rows(read_table(spark, data_dir, "scored_rows")).drop(
        "segment"
    )
    latest_scores = latest_per_key(score_log, CASE_AND_MODEL, SCORE_ORDER).drop(
        *SCORE_ORDER
    )
    latest_scores = materialize(latest_scores, "latest-scores")
    most_used_model = (
        latest_scores.groupBy(*MODEL).count().orderBy(desc("count"), *MODEL).first()
    )
    baseline = lit(most_used_model and most_used_model.model_name).cast("string")

    # Each case has at most one row per model, so the join key cannot be skewed.
    baseline_scores = latest_scores.where(col("model_name") == baseline)
    paired_scores = (
        latest_scores.where(col("model_name") != baseline)
        .drop("label")
        .join(
            baseline_scores.selectExpr("case_id", "score AS baseline_score", "label"),
            "case_id",
        )
        .selectExpr(
            *MODEL,
            "label",
            "stack(2, true, score, false, baseline_score) AS (own, score)",
        )
    )
    summary = ScoreRanking.of(paired_scores, [*MODEL, "own"], stage=True).roc_summary()
    return summary.groupBy(*MODEL).agg(
        baseline.alias("baseline"),
        F.max("n_rows").alias("n_cases"),
        expr("max(if(own, roc_auc, NULL)) AS model_auc"),
        expr("max(if(own, NULL, roc_auc)) AS baseline_auc"),
    )


def _load_score_ranking(spark: SparkSession, data_dir: str) -> ScoreRanking:
    return ScoreRanking.of(read_table(spark, data_dir, "scored_rows"), MODEL)


def _with_latest_report(scores: DataFrame, reports: DataFrame) -> DataFrame:
    """Deduplicate scores and add each case's latest ``label_id`` and ``reported_label``."""
    latest_reports = latest_per_key(reports, ["case_id"], REPORT_ORDER)
    lookup = latest_reports.selectExpr("case_id", "label_id", "label AS reported_label")
    return join_lookup(
        scores, lookup, "case_id", hot=hot_keys(scores, "case_id"), distinct=True
    )
