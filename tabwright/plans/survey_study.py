"""A single job that ingests the marriage survey CSV files once and runs every study."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.models.evaluation import held_out_scores
from tabwright.models.linear import LogisticModel, stacked_scores
from tabwright.models.logistic import LogisticRegression
from tabwright.models.selection import fit_classifiers
from tabwright.models.training import TrainingSet
from tabwright.operators.curves import ScoreRanking
from tabwright.operators.splits import Holdout, find_holdouts
from tabwright.operators.sweeps import best_threshold
from tabwright.operators.table import union_with_tag
from tabwright.plans.csv_files import ingest_csv_table
from tabwright.plans.survey import (
    COMPARISON_SEED,
    FEATURE_SETS,
    PENALTIES,
    METRIC_COLUMNS,
    REPORT_SEED,
    SEEDS,
    TEST_SIZE,
    fit_family_category_models,
    profile_records,
    filter_valid_respondents,
)
from tabwright.session import run_concurrently
from tabwright.sources.tables import create_local_table
from tabwright.sources.workspace import Outputs

_KEY = ("study", "subject")


class _Study(NamedTuple):
    """Named models and the test set used to compare them."""

    test_rows: DataFrame
    models: Mapping[str, LogisticModel]

    def scores(self) -> DataFrame:
        return stacked_scores(self.test_rows, self.models, "subject")

    def coefficients(self) -> DataFrame:
        spark = self.test_rows.sparkSession
        return union_with_tag(
            {name: m.coefficients(spark) for name, m in self.models.items()}, "subject"
        )


def survey_full_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw CSV lines once and run every study on them.

    Returns one ``value`` per ``study``, ``subject`` and ``metric``. The studies cover column
    statistics (``profile``), test accuracy per seed (``holdout``), and test metrics and the best
    threshold per model (``report``, ``feature_set``, ``penalty`` and ``dummy_penalty``).

    Writes ``records`` and ``profile``, plus ``coefficients``, ``quality``, ``roc_curves``,
    ``pr_curves`` and ``sweeps`` for all of those models.
    """
    outputs = Outputs(spark, "survey_full_study", output_dir)
    records = ingest_csv_table(spark, data_dir, "survey_csv", outputs).records
    studies, holdout_metrics = _fit_studies(records)
    scores = union_with_tag(
        {name: study.scores() for name, study in studies.items()}, "study"
    )
    weights = union_with_tag(
        {name: study.coefficients() for name, study in studies.items()}, "study"
    )
    ranking = ScoreRanking.of(scores, _KEY, stage=True).sorted_once()
    output_tables = outputs.write_all(
        profile=profile_records(records),
        coefficients=weights.coalesce(1),
        quality=ranking.summary().select(*_KEY, "n_rows", *METRIC_COLUMNS),
        roc_curves=ranking.roc_curve(),
        pr_curves=ranking.pr_curve(),
        sweeps=ranking.sweep(),
    )
    profile = output_tables["profile"].selectExpr(
        "'profile' AS study", "column_name AS subject", "n_rows", "n_present"
    )
    best_thresholds = best_threshold(output_tables["sweeps"], _KEY).selectExpr(
        *_KEY, "threshold AS best_threshold"
    )
    return (
        _unpivot_metrics(profile)
        .union(_unpivot_metrics(holdout_metrics))
        .union(_unpivot_metrics(output_tables["quality"]))
        .union(_unpivot_metrics(best_thresholds))
    )


def _fit_studies(records: DataFrame) -> tuple[dict[str, _Study], DataFrame]:
    """Fit all models concurrently and return the studies and the test accuracy for each seed."""
    respondents = filter_valid_respondents(records)
    holdouts = dict(zip(SEEDS, find_holdouts(respondents, "line_id", TEST_SIZE, SEEDS)))
    comparison_holdout = holdouts[COMPARISON_SEED]
    train_df = comparison_holdout.train(respondents)
    test_df = comparison_holdout.test(respondents)
    (seed_models, holdout_metrics), family_model, penalty_models, one_hot_result = (
        run_concurrently(
            records.sparkSession,
            lambda: _fit_holdouts(respondents, holdouts),
            lambda: LogisticRegression().fit(train_df, FEATURE_SETS["age_children"]),
            lambda: fit_classifiers(train_df, PENALTIES, FEATURE_SETS["all"]),
            lambda: fit_family_category_models(records, "line_id"),
        )
    )
    feature_set_models = {
        "all": seed_models[COMPARISON_SEED],
        "age_children": family_model,
    }
    studies = {
        "report": _Study(
            holdouts[REPORT_SEED].test(respondents), {"all": seed_models[REPORT_SEED]}
        ),
        "feature_set": _Study(test_df, feature_set_models),
        "penalty": _Study(test_df, penalty_models),
        "dummy_penalty": _Study(*one_hot_result),
    }
    return studies, holdout_metrics


def _fit_holdouts(
    respondents: DataFrame, holdouts: Mapping[int, Holdout]
) -> tuple[dict[int, LogisticModel], DataFrame]:
    train_filters = [~holdout.is_test for holdout in holdouts.values()]
    with TrainingSet(respondents, FEATURE_SETS["all"], train_filters) as training_set:
        models = LogisticRegression().fit_subsets(training_set)
        (scores,) = held_out_scores(training_set, [models])
    metrics_df = create_local_table(
        respondents.sparkSession,
        [("holdout", f"seed_{seed}", *score) for seed, score in zip(holdouts, scores)],
        "study string, subject string, n_train bigint, n_test bigint, accuracy double",
    )
    return dict(zip(holdouts, models)), metrics_df


def _unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    metric_cols = [
        col(name).cast("double") for name in metrics_df.columns if name not in _KEY
    ]
    return metrics_df.select(*_KEY, *metric_cols).unpivot(_KEY, None, "metric", "value")
