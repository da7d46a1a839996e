"""Test that incremental jobs produce the same tables regardless of file arrival or restarts."""

import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.types import StructType

from tabwright.catalog import get_all_jobs, get_reference_sql
from tabwright.sources import tables
from tabwright.sources.tables import create_local_table
from tabwright.streaming import flowers, intake, pairing, score_log
from tabwright.streaming.stored import AppendTable, IncrementalTable, UpsertTable
from tests import brute_force as plain
from tests.awkward_tables import TABLES
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.test_flower_jobs import get_binary_dataset

STREAMING_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if name.startswith("stream_") and get_reference_sql(job)
}


def write_input_batch(
    source_dir: str, input_dir: Path, part: int, parts: int = 3, in_order: bool = False
) -> None:
    """Write one part file per table to the streaming input directories."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if in_order:
            table = table.sort_by(table.column_names[0])
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        row_indices = np.array_split(np.arange(len(table)), parts)[part]
        pq.write_table(table.take(row_indices), table_dir / f"part-{part}.parquet")


def simulate_crash_before_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    for marker in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "progress" / "commits" / marker).unlink()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_batches_match_reference_sql_after_crash(
    spark, awkward_dir, tmp_path, name
):
    job = STREAMING_JOBS[name]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for part in range(3):
        write_input_batch(awkward_dir, input_dir, part)
        assert_matches_sql(
            job(spark, str(input_dir), str(output_dir)),
            get_reference_sql(job),
            str(input_dir),
        )
        if part == 1:
            simulate_crash_before_commit(output_dir, 1)
    assert_matches_sql(
        job(spark, str(input_dir), str(output_dir)), get_reference_sql(job), awkward_dir
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_latest_score_upsert_is_incremental_and_idempotent(
    spark, awkward_dir, tmp_path, in_order
):
    job = score_log.latest_score_upsert
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for part in range(3):
        write_input_batch(awkward_dir, input_dir, part, in_order=in_order)
        assert_matches_sql(
            job(spark, str(input_dir), str(output_dir)),
            get_reference_sql(job),
            str(input_dir),
        )
    paths_before = sorted((output_dir / "predictions").rglob("*"))
    assert_matches_sql(
        job(spark, str(input_dir), str(output_dir)), get_reference_sql(job), awkward_dir
    )
    assert sorted((output_dir / "predictions").rglob("*")) == paths_before


def test_malformed_csv_lines_and_flower_records_are_quarantined(
    spark, awkward_dir, tmp_path
):
    loaded = intake.stream_survey_csv_ingest(spark, awkward_dir, str(tmp_path / "csv"))
    rejected = pd.read_parquet(tmp_path / "csv" / "records" / "outcome=rejected")
    lines = pd.read_parquet(f"{awkward_dir}/survey_csv.parquet")
    lines = lines.query("line_no > 1 and raw_line != ''")
    assert loaded.count() + len(rejected) == len(lines)
    assert set(rejected.reason) == {"bad_quotes", "bad_width", "bad_type"}

    scored = flowers.stream_flower_scoring(
        spark, awkward_dir, str(tmp_path / "flowers")
    )
    malformed = pd.read_parquet(
        tmp_path / "flowers" / "predictions" / "outcome=rejected"
    )
    assert scored.count() + len(malformed) == len(
        pd.read_parquet(f"{awkward_dir}/flowers.parquet")
    )


def test_online_descent_resumes_from_saved_weights(spark, medium_dir, tmp_path):
    input_dir, output_dir, weights, expected = (
        tmp_path / "inbox",
        tmp_path / "output",
        np.zeros(5),
        [],
    )
    for part in range(3):
        write_input_batch(medium_dir, input_dir, part)
        history_df = flowers.stream_online_descent(
            spark, str(input_dir), str(output_dir)
        )
        if part == 1:
            simulate_crash_before_commit(output_dir, 1)
        x, y = get_binary_dataset(
            pd.read_parquet(input_dir / "flowers.parquet" / f"part-{part}.parquet")
        )
        error, *new_weights = plain.descent(x, y, 0.2, 20, 10, weights)[-1]
        accuracies = [
            ((plain.scores(x, w) > 0.5) == y).mean() for w in (weights, new_weights)
        ]
        expected.append((part, len(y), *accuracies, error, *new_weights))
        weights = new_weights
    assert_allclose(collect_sorted_rows(history_df), expected, rtol=1e-9)
    assert expected[-1][2] > 0.85


def test_online_descent_processes_backlog_in_order_with_few_commits(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(flowers, "DELIVERIES_PER_RUN", 4, raising=False)
    table = pq.read_table(f"{medium_dir}/flowers.parquet")
    input_dir = tmp_path / "flowers.parquet"
    input_dir.mkdir()
    weights, expected = np.zeros(5), []
    for part, n_rows in enumerate([503, 0, 211, 640, 97, 0]):
        path = input_dir / f"part {9 - part}%.parquet"
        pq.write_table(table.slice(650 * part, n_rows), path)
        os.utime(path, (1e9 + part, 1e9 + part))
        x, y, accuracies, error = [], [], [np.nan, np.nan], 0.0
        if n_rows:
            x, y = get_binary_dataset(pd.read_parquet(path))
            error, *new_weights = plain.descent(x, y, 0.2, 20, 10, weights)[-1]
            accuracies = [
                ((plain.scores(x, w) > 0.5) == y).mean() for w in (weights, new_weights)
            ]
            weights = new_weights
        expected.append((part, len(y), *accuracies, error, *weights))
    history_df = flowers.stream_online_descent(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert_allclose(
        np.array(history_df.sort("delivery").collect(), float), expected, rtol=1e-9
    )
    assert len(list((tmp_path / "output" / "progress" / "commits").glob("[0-9]*"))) == 2


def test_online_descent_is_independent_of_cluster_size(
    spark, small_dir, tmp_path, monkeypatch
):
    for part in range(2):
        write_input_batch(small_dir, tmp_path, part, parts=2)
    baseline = collect_sorted_rows(flowers.stream_online_descent(spark, str(tmp_path)))
    monkeypatch.setattr(tables, "DELIVERY_BYTES_PER_CORE", 1)
    assert len(baseline) == 2
    assert_allclose(
        collect_sorted_rows(flowers.stream_online_descent(spark, str(tmp_path))),
        baseline,
    )


@pytest.mark.parametrize(
    ("job", "history", "slices"),
    [
        (score_log.stream_daily_confusion, "seen", ["2025-03-21"]),
        (score_log.stream_threshold_sweep, "seen", ["2025-03-21"]),
        (
            pairing.stream_score_label_join,
            "arrivals",
            ["reports_2881", "reports_2882", "reports_2883", "scores_2881"],
        ),
    ],
)
def test_small_batch_reads_pruned_history_partitions_once_without_python_udfs(
    spark, small_dir, tmp_path, monkeypatch, capsys, job, history, slices
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_input_batch(small_dir, input_dir, 0, parts=1)
    job(spark, str(input_dir), str(output_dir))
    late_df = spark.sql("""SELECT -1L AS score_id, 7L AS case_id, 'late' AS model_name,
        'web' AS segment, TIMESTAMP '2025-03-21 12:00:00Z' AS scored_at,
        0.9D AS score, 1 AS label""")
    pq.write_table(
        late_df.toArrow(), input_dir / "scored_rows.parquet" / "part-1.parquet"
    )

    original_apply = IncrementalTable.apply
    original_read = AppendTable.read
    scanned_dirs = []

    def explain_and_apply(table, df, batch_id):
        df.explain()
        return original_apply(table, df, batch_id)

    def read_and_record_dirs(table, *args):
        df = original_read(table, *args)
        scanned_dirs.extend({Path(file).parent for file in df.inputFiles()})
        return df

    monkeypatch.setattr(IncrementalTable, "apply", explain_and_apply)
    monkeypatch.setattr(AppendTable, "read", read_and_record_dirs)
    assert_matches_sql(
        job(spark, str(input_dir), str(output_dir)),
        get_reference_sql(job),
        str(input_dir),
    )
    partitions = [
        path.name for path in scanned_dirs if path.match(f"{history}/0000000000_*/*")
    ]
    assert sorted(partitions) == [f"slice={name}" for name in slices]
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and not re.search("Python|Arrow|Pandas", plans)
    assert not (output_dir / "progress" / "state").exists()


def test_append_ignores_partial_writes_and_replayed_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL("id long"))
    assert table.apply(spark.range(2), 0)
    (marker,) = tmp_path.glob("*/_SUCCESS")
    marker.unlink()
    assert table.read().count() == 0
    assert table.apply(spark.range(2), 0)
    assert not table.apply(spark.range(2), 0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_compaction_preserves_upserts(spark, tmp_path):
    schema = StructType.fromDDL("key int, version int, value string")
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], ["version"], compact_after=2
    )
    updates = [
        (1, 5, "first"),
        (2, 1, "other"),
        (1, 4, "late"),
        (2, 2, None),
        (3, 1, "new"),
    ]
    for batch_id, row in enumerate(updates):
        table.apply(create_local_table(spark, [row], schema), batch_id)
    assert collect_sorted_rows(table.read()) == [
        (1, 5, "first"),
        (2, 2, None),
        (3, 1, "new"),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
