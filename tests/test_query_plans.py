"""Test that physical query plans scale to large tables."""

import re

import pytest
from pyspark.sql.functions import count, raise_error, spark_partition_id

from tabwright.catalog import get_all_jobs
from tabwright.operators.curves import ScoreRanking
from tabwright.plans import census, digits, flowers, score_log, survey
from tabwright.session import fallback_settings
from tabwright.sources.tables import spread

SCORE_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if job.__module__ == score_log.__name__
}
# These jobs end with an unpartitioned window over just one row per model or threshold.
WITH_SMALL_GLOBAL_WINDOW = {"model_leaderboard", "pooled_roc_overlay"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SCORE_JOBS)
def test_score_jobs_use_distributed_jvm_only_plans(spark, small_dir, plan_of, name):
    plan = plan_of(SCORE_JOBS[name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    assert ("SinglePartition" in plan) == (name in WITH_SMALL_GLOBAL_WINDOW)


@pytest.mark.parametrize(
    "job",
    [
        census.census_stable_split,
        census.census_lda_predictions,
        digits.digit_kfold_assign,
        digits.digit_tree_predictions,
        flowers.flower_fixed_scores,
        survey.survey_standard_scale,
        survey.survey_holdout_scores,
    ],
)
def test_split_encode_and_score_jobs_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, job
):
    assert not re.search("Exchange|Python|Arrow", plan_of(job(spark, small_dir)))


def test_roc_auc_uses_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(score_log.roc_auc(spark, small_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<model_name:string,score:double,label:int>"
    ]
    assert re.search(r"PushedFilters: .*IsNotNull\(label\)", plan)


def test_label_join_shuffles_and_sorts_scores_once(spark, small_dir, plan_of):
    with fallback_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(score_log.align_labels_on_key(spark, small_dir))
    operators = re.findall(r"\) (Exchange|Sort|HashAggregate)\nInput .*score_id", plan)
    assert operators == ["Exchange", "Sort"]
    assert "Broadcast" not in plan


def test_curves_from_materialized_ranking_are_not_sorted_again(spark, plan_of):
    scores_df = spark.range(1000).selectExpr("sin(id) AS score", "int(id % 2) AS label")
    ranking = ScoreRanking.of(scores_df).sorted_once()
    assert not re.search(
        "Sort|Exchange", plan_of(ranking.roc_curve().union(ranking.pr_curve()))
    )
    assert "Window" not in plan_of(ranking.summary())


def test_pr_curve_skips_roc_corner_detection(spark, small_dir, plan_of):
    assert "lead(" not in plan_of(score_log.pr_curve_points(spark, small_dir))


def test_spread_repartitions_only_small_inputs_without_triggering_job(spark):
    failing_df = spark.range(10**12).groupBy(raise_error("was run").cast("int")).count()
    assert spread(failing_df) is failing_df
    small_df = spread(spark.range(100, numPartitions=1))
    assert small_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_roc_curve_partitions_are_balanced_with_skewed_model_key(spark):
    scores_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS model",
        "sin(id) AS score",
        "int(id % 2) AS label",
    )
    curve_df = ScoreRanking.of(scores_df, ["model"]).roc_curve(drop_intermediate=False)
    counts_df = curve_df.groupBy(spark_partition_id()).agg(count("tpr").alias("points"))
    partition_sizes = counts_df.toPandas().points
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert partition_sizes.max() < 1.5 * partition_sizes.mean()
