"""Test metrics, ROC/PR curves, AUC and threshold sweeps against a worked example and brute force."""

from dataclasses import replace
from fractions import Fraction
from math import nan

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from tabwright.functions.exact import fraction_sort_key
from tabwright.functions.scoring import logistic_score, threshold_label
from tabwright.operators.areas import estimate_roc_auc, rank_by_auc, trapezoid_area
from tabwright.operators.curves import ScoreRanking
from tabwright.operators.metrics import accuracy, confusion_counts, with_rates
from tabwright.operators.sweeps import (
    best_threshold,
    accumulate_sweep_counts,
    threshold_sweep,
)
from tabwright.plans import profiles, score_log
from tabwright.plans.score_log_sql import ROC_AUC, VALID_SCORES
from tests import brute_force as plain
from tests.comparing import collect_sorted_rows, run_sql

SCORES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.5, 0.4, 0.3, 0.2, 0.1]
LABELS = [1, 1, 1, 0, 1, 0, 0, 0, 1, 0]


@pytest.fixture(scope="module")
def example(spark):
    invalid_rows = [(nan, 1), (None, 0), (0.3, None)]
    return spark.createDataFrame(
        [*zip(SCORES, LABELS), *invalid_rows], "score double, label int"
    )


def test_logistic_score_on_typical_and_extreme_inputs(spark):
    rows = [(7.0, 3.2, 4.7, 1.4), (6.3, 3.3, 6.0, 2.5)]
    rows += [(1e300, 0.0, 0.0, 0.0), (0.0, 0.0, 1e300, 0.0)]
    score = logistic_score(list("abcd"), [14.43, 0.39, 0.51, -2.93, -2.41])
    actual = [
        row[0]
        for row in spark.createDataFrame(rows, list("abcd")).select(score).collect()
    ]
    assert actual == pytest.approx([0.838485, 0.006464, 1, 0], abs=1e-6)


def test_confusion_counts_and_rates(example):
    assert with_rates(confusion_counts(example)).collect() == [
        (4, 2, 1, 3, 0.7, 4 / 6, 0.8, 0.4)
    ]
    assert (
        with_rates(confusion_counts(example, threshold=2), "precision")
        .first()
        .precision
        is None
    )


def test_accuracy_matches_confusion_counts(example):
    predicted = threshold_label(col("score"), inclusive=True)
    assert accuracy(example.withColumn("predicted", predicted).dropna()).collect() == [
        (10, 7, 0.7)
    ]


def test_subset_accuracy_requires_all_indicators_to_match(spark):
    rows = [([0, 1], [0, 1]), ([0, 0], [0, 1]), ([1, 1], [0, 1]), ([1, 0], [1, 0])]
    assert (
        accuracy(spark.createDataFrame(rows, ["predicted", "label"])).first().accuracy
        == 0.5
    )


def test_roc_curve_drops_only_redundant_points(example):
    ranking = ScoreRanking.of(example)
    thresholds = [row[1] for row in collect_sorted_rows(ranking.roc_curve())]
    assert thresholds == [1.9, 0.9, 0.7, 0.6, 0.5, 0.3, 0.2, 0.1]
    for drop_intermediate in (True, False):
        auc = (
            trapezoid_area(ranking.roc_curve(drop_intermediate), "fpr", "tpr")
            .first()
            .area
        )
        assert auc == pytest.approx(0.78)


def test_pr_curve_spans_full_to_zero_recall(example):
    curve = collect_sorted_rows(ScoreRanking.of(example).pr_curve())
    assert curve[0] == (0, 0.2, 5 / 9, 1.0)
    assert curve[-2:] == [(7, 0.9, 1.0, 0.2), (8, None, 1.0, 0.0)]


def test_auc_and_average_precision(example):
    summary = ScoreRanking.of(example).summary().first()
    assert summary.roc_auc == 0.78
    assert summary.average_precision == pytest.approx(38 / 45)
    assert summary.pr_area == pytest.approx(0.847222, abs=1e-6)


@pytest.mark.parametrize("edges", [[], [0.85], [0.45, 0.75], sorted(set(SCORES))])
def test_curves_and_summaries_are_independent_of_range_boundaries(example, edges):
    baseline = ScoreRanking.of(example)
    rebucketed = replace(baseline, edges=edges)
    assert collect_sorted_rows(rebucketed.roc_curve()) == collect_sorted_rows(
        baseline.roc_curve()
    )
    assert collect_sorted_rows(rebucketed.pr_curve()) == collect_sorted_rows(
        baseline.pr_curve()
    )
    roc_summary_df = rebucketed.roc_summary()
    assert (
        roc_summary_df.collect()
        == baseline.summary().select(roc_summary_df.columns).collect()
    )


@pytest.mark.parametrize("edges", [[], [0.45, 0.75]])
def test_materialized_ranking_preserves_curves_and_summary(example, edges):
    baseline = ScoreRanking.of(example)
    materialized = replace(baseline, edges=edges).sorted_once()
    for method in (
        ScoreRanking.roc_curve,
        ScoreRanking.pr_curve,
        ScoreRanking.roc_summary,
    ):
        assert collect_sorted_rows(method(materialized)) == collect_sorted_rows(
            method(baseline)
        )
    assert materialized.summary().first().average_precision == pytest.approx(38 / 45)


def test_threshold_sweep_and_best_threshold(example):
    sweep = threshold_sweep(example)
    assert collect_sorted_rows(sweep) == collect_sorted_rows(
        ScoreRanking.of(example).sweep()
    )
    assert collect_sorted_rows(sweep)[-1][-2:] == (0.0, 0.0)
    assert collect_sorted_rows(accumulate_sweep_counts(sweep))[-1][-2:] == (
        310 / 495,
        190 / 495,
    )
    assert best_threshold(sweep).first().threshold == 0.61


def test_sweep_accepts_any_ascending_thresholds(example):
    thresholds = [-1.0, 0.5, 0.55, 7.0]
    actual = (
        threshold_sweep(example, thresholds=thresholds).toPandas().sort_values("step")
    )
    assert_allclose(actual[["fpr", "tpr"]], plain.rates(SCORES, LABELS, thresholds))
    with pytest.raises(ValueError, match="ascend"):
        threshold_sweep(example, thresholds=[0.5, 0.1])


def test_trapezoid_area_integrates_across_partitions(spark):
    curve = spark.range(250_001).selectExpr(
        "id AS point", "id / 250000 AS x", "id / 125000 AS y"
    )
    assert trapezoid_area(curve, "x", "y").first().area == pytest.approx(1.0, abs=1e-9)


def test_auc_is_exact_when_pair_counts_overflow_64_bits(spark):
    large_count = 4 * 10**11
    counts_df = spark.createDataFrame(
        [
            (name, score, *counts)
            for name, extra in {"a": 0, "b": 1, "c": 0}.items()
            for score, counts in {
                0.9: (large_count + extra, 1),
                0.1: (1, large_count),
            }.items()
        ],
        "model string, score double, positives long, negatives long",
    )
    ranked_df = rank_by_auc(ScoreRanking(counts_df, ("model",), [0.5]).roc_summary())
    assert collect_sorted_rows(ranked_df.select("model", "auc_rank")) == [
        ("a", 2),
        ("b", 1),
        ("c", 2),
    ]


def test_fractions_are_ordered_beyond_double_precision(spark):
    large_int = 10**25
    pairs = [
        (large_int - 1, large_int),
        (large_int - 2, large_int - 1),
        (1, 3),
        (2, 6),
        (0, 5),
        (7, 7),
    ]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], ["a", "b"])
    keys = [
        row[0] for row in df.select(fraction_sort_key(col("a"), col("b"))).collect()
    ]
    values = [Fraction(*pair) for pair in pairs]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(values).index(v) for v in values
    ]


def test_auc_estimate_handles_tied_and_clustered_scores(spark):
    df = spark.range(200_000).selectExpr(
        "int(rand(1) < 0.2) AS label",
        "id % 2 AS model",
        "if(model = 0, round(randn(2) + label), 0.5 + (randn(3) + label) * 1e-12) AS score",
    )
    expected = collect_sorted_rows(
        ScoreRanking.of(df, ["model"]).roc_summary().select("model", "roc_auc")
    )
    actual = collect_sorted_rows(
        estimate_roc_auc(df, ["model"]).select("model", "auc_estimate")
    )
    assert_allclose(actual, expected, atol=0.004)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_auc_estimate_is_close_to_exact_auc_for_each_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates_df = score_log.roc_auc_approx(spark, data_dir)
    actual = estimates_df.toPandas().set_index("model_name").sort_index()
    expected = (
        run_sql(ROC_AUC, data_dir).to_pandas().set_index("model_name").sort_index()
    )
    assert actual.index.equals(expected.index)
    assert_allclose(actual, expected, atol=0.004)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_downsampled_roc_curves_approximate_exact_curves(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    curves_df = score_log.roc_curve_for_plotting(spark, data_dir)
    actual = dict(iter(curves_df.toPandas().groupby("model_name")))
    scores_by_model = run_sql(VALID_SCORES, data_dir).to_pandas().groupby("model_name")
    assert set(actual) == {
        name for name, rows in scores_by_model if rows.positive.nunique() == 2
    }
    for name, curve in actual.items():
        rows, curve = scores_by_model.get_group(name), curve.sort_values("point")
        vertices = curve[["fpr", "tpr"]].to_numpy()
        assert curve.point.tolist() == list(range(len(curve))) and len(curve) <= 256
        assert (np.diff(curve.threshold) < 0).all()
        assert vertices[[0, -1]].tolist() == [[0, 0], [1, 1]]
        assert_allclose(vertices, plain.rates(rows.score, rows.label, curve.threshold))

        offsets = (
            plain.rates(rows.score, rows.label, rows.score).to_numpy()[:, None]
            - vertices[:-1]
        )
        segments = np.diff(vertices, axis=0)
        projections = np.clip(
            (offsets * segments).sum(axis=2) / (segments**2).sum(axis=1), 0, 1
        )
        assert (
            np.linalg.norm(offsets - projections[..., None] * segments, axis=2)
            .min(axis=1)
            .max()
            <= 0.01
        )


def test_cardinality_estimates_are_within_five_percent(spark, medium_dir):
    tables = {
        t: pd.read_parquet(f"{medium_dir}/{t}.parquet") for t in ("census", "athletes")
    }
    actual = profiles.encoding_width_estimate(spark, medium_dir).collect()
    assert len(actual) == 25
    for row in actual:
        values = tables[row.table_name][row.column_name]
        assert row.n_present == values.count()
        assert row.width_estimate == pytest.approx(values.nunique(), rel=0.05)
