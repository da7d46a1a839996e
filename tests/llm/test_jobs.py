"""Tests for the corpus jobs and pipeline, using the sample tables."""

import re
import zlib
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from tabwright.llm import jobs, jobs_sql
from tabwright.sources.tables import create_local_table, read_table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def test_nearest_embeddings_match_sql(spark, medium_dir):
    result = jobs.nearest_embeddings(spark, medium_dir)
    assert_matches_sql(result, jobs_sql.NEAREST_EMBEDDINGS, medium_dir)


def test_similar_documents_match_sql(spark, medium_dir):
    result = jobs.similar_documents(spark, medium_dir)
    assert_matches_sql(result, jobs_sql.SIMILAR_DOCUMENTS, medium_dir)


def test_page_verdicts_match_sql(spark, medium_dir):
    result = jobs.page_verdicts(spark, medium_dir).drop("blocked_alias")
    assert_matches_sql(result, jobs_sql.RULE_VERDICTS, medium_dir)


def test_unigram_baseline_matches_sql_and_language_model_outperforms_it(
    spark, medium_dir
):
    result = jobs.document_likelihoods(spark, medium_dir)
    held_out_ids = [
        n
        for n in table(medium_dir, "documents").doc_id
        if zlib.crc32(b"%d" % n) % 5 == 1
    ]
    held_out_sql = f"CREATE TABLE held_out_ids AS SELECT unnest({held_out_ids});"
    assert_matches_sql(
        result.drop("score"), held_out_sql + jobs_sql.UNIGRAM_LIKELIHOODS, medium_dir
    )
    totals = result.where("held_out").toPandas().sum()
    assert totals.score > totals.base_score + 0.15 * totals.n_tokens


def test_identifies_languages_of_held_out_documents(spark, medium_dir):
    result = jobs.document_languages(spark, medium_dir).where("held_out").toPandas()
    result = result.merge(table(medium_dir, "documents"))
    assert len(result) > 200 and (result.lang_pred == result.lang).mean() > 0.98


def test_detects_held_out_toxic_documents(spark, medium_dir):
    result = jobs.document_toxicity(spark, medium_dir).where("held_out").toPandas()
    flagged_rate = (
        result.merge(table(medium_dir, "labels")).groupby("toxic").predicted.mean()
    )
    assert flagged_rate[0] < 0.02 and flagged_rate[1] > 0.8


def test_detects_all_verbatim_benchmark_items(spark, medium_dir):
    result = jobs.benchmark_contamination(spark, medium_dir).toPandas()
    result = result.merge(table(medium_dir, "documents"))
    items = table(medium_dir, "benchmark")
    is_verbatim = result.text.map(lambda text: any(item in text for item in items.text))
    assert is_verbatim.any() and result.contaminated[is_verbatim].all()
    assert result.contaminated[~is_verbatim].mean() < 0.005


def test_corpus_guide_example_runs(spark, small_dir, byte_tokenizer):
    guide = (Path(__file__).parents[2] / "docs" / "corpus.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", guide, re.DOTALL)
    namespace = {
        t: read_table(spark, small_dir, t) for t in ("documents", "labels", "benchmark")
    }
    exec(example, {"tokenizer_file": byte_tokenizer}, namespace)
    lengths = namespace["sequences"].toPandas().ids.map(len) / 4
    assert lengths.max() == 2048 and lengths.mean() > 2000


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, tmp_path, is_empty
):
    documents = read_table(spark, small_dir, "documents")
    rows = [
        (10_000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_df = create_local_table(
        spark, [*rows, (None, None, None, None, None)], documents.schema
    )
    documents = with_conflicting_columns(
        documents.union(edge_case_df).union(documents.where("doc_id < 9"))
    )
    documents.where(str(not is_empty)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        table(small_dir, name).to_parquet(tmp_path / f"{name}.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toPandas()
    stage_input = table(tmp_path, "documents")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pd.read_parquet(tmp_path / "out" / name)
        assert list(stage_output.columns) == documents.columns
        assert len(stage_output.merge(stage_input.drop_duplicates())) == len(
            stage_output
        )
        assert is_empty or 0.8 * len(stage_input) < len(stage_output) < len(stage_input)
        stage_input = stage_output
    assert sorted(pieces.doc_id[pieces.piece == 0]) == sorted(stage_output.doc_id)
    assert stage_output.text.is_unique
    items = table(small_dir, "benchmark").text
    assert not any(item in text for item in items for text in stage_output.text)


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, small_dir
):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = create_local_table(spark, rows, "doc_id long, text string, lang string")
    filtered_df = corpus_pipeline.drop_unidentified(spark, docs, small_dir)
    assert collect_sorted_rows(filtered_df) == [
        row for row in rows if any(map(str.isalpha, row[1] or ""))
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.where(condition)

    even_id_stage = make_filter_stage("doc_id % 2 = 0")
    low_id_stage = make_filter_stage("doc_id < 50")
    failing_stage = make_filter_stage("isnull(raise_error('interrupted'))")
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", even_id_stage), ("early", failing_stage)]
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(
            spark, small_dir, first_dir, resume_from=str(tmp_path / "never started")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", failing_stage), ("early", low_id_stage)]
    )
    resumed = corpus_pipeline.run(spark, small_dir, second_dir, resume_from=first_dir)
    expected = read_table(spark, small_dir, "documents").where(
        "doc_id % 2 = 0 AND doc_id < 50"
    )
    assert collect_sorted_rows(resumed) == collect_sorted_rows(expected) != []
