"""Test job execution: the CLI, the README example, empty inputs and the checkpoint directory."""

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tabwright.__main__ import main
from tabwright.catalog import get_all_jobs, get_reference_sql
from tabwright.session import fallback_settings
from tabwright.sources.workspace import (
    Outputs,
    get_checkpoint_dir,
    materialize,
    staging,
)
from tests.comparing import collect_sorted_rows

ROOT = Path(__file__).parents[1]
JOBS_WITHOUT_SQL = {
    name: job for name, job in get_all_jobs().items() if not get_reference_sql(job)
}


def test_cli_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(get_all_jobs())


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "."], ["roc_auc", ".", "--output-dir", "."]]
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])


def test_job_runs_in_fresh_process(small_dir, tmp_path):
    command = [
        "run",
        "pooled_roc_overlay",
        small_dir,
        "--result",
        str(tmp_path / "result"),
    ]
    subprocess.run(
        [sys.executable, "-m", "tabwright", *command], cwd=ROOT, check=True, timeout=300
    )
    assert set(pd.read_parquet(tmp_path / "result").series) == {"exact", "sweep"}


def test_csv_job_reads_imported_files(spark, small_dir, tmp_path):
    lines = pd.read_parquet(f"{small_dir}/athletes_csv.parquet").sort_values("line_no")
    for index, (_, file_lines) in enumerate(lines.groupby("file_name")):
        (tmp_path / f"{index}.csv").write_text(
            "\n".join(file_lines.raw_line), encoding="utf-8"
        )
    command = ["import", f"{tmp_path}/*.csv", f"{tmp_path}/athletes_csv.parquet"]
    subprocess.run(
        [sys.executable, "-m", "tabwright", *command], cwd=ROOT, check=True, timeout=300
    )
    actual, expected = (
        get_all_jobs()["athlete_csv_load"](spark, path)
        for path in (tmp_path, small_dir)
    )
    assert collect_sorted_rows(actual.drop("line_id")) == collect_sorted_rows(
        expected.drop("line_id")
    )


def test_readme_example_runs(spark, medium_dir, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    namespace = {"spark": spark, "data_dir": medium_dir, "output_dir": tmp_path}
    exec(example, namespace)
    assert namespace["quality"].first().roc_auc > 0.75


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_handles_empty_tables_without_leaking_cached_rdds(spark, empty_dir, name):
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    JOBS_WITHOUT_SQL[name](spark, empty_dir).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


@pytest.mark.parametrize(
    ("name", "n_rows", "rates"),
    [
        ("pooled_roc_overlay", 99, ["fpr", "tpr"]),
        ("survey_threshold_study", 99, ["fpr", "tpr"]),
        ("survey_feature_set_comparison", 2, ["roc_auc", "curve_area"]),
        ("census_scaled_cross_validation", 10, ["accuracy", "roc_auc"]),
        ("census_model_refresh", 2, ["roc_auc"]),
        ("athlete_sparse_model_comparison", 3, ["accuracy"]),
    ],
)
def test_empty_input_preserves_row_count_with_null_metrics(
    spark, empty_dir, name, n_rows, rates
):
    assert (
        collect_sorted_rows(get_all_jobs()[name](spark, empty_dir).select(rates))
        == [(None,) * len(rates)] * n_rows
    )


def test_staging_is_separate_from_results_and_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(1), "example")
    with staging(spark, "example") as stage:
        (file,) = stage(spark.range(1).coalesce(1)).inputFiles()
    assert (
        "/tabwright/scratch/" in file
        and "/tabwright/results/" in Outputs(spark, "job").folder
    )
    assert (
        not Path(file.removeprefix("file:")).exists() and materialized_df.count() == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1), "example").inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_fallback_settings_preserve_session_config_and_revert_on_exit(spark):
    with fallback_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "example.setting": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("example.setting") == "on"
    assert spark.conf.get("example.setting", None) is None
