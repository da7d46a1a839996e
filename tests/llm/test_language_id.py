"""Tests for language identification, using synthetic languages that differ in a few letters."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm.language_id import Ftrl, LanguageId, NgramVectorizer
from tabwright.llm.sampling import Sample
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "aeinorstk", "bb": "aeinorstç", "cc": "aeinorstß"}


def create_labelled_df(spark, seed, n_rows):
    rng = random.Random(seed)
    languages = rng.choices(list(ALPHABETS), k=n_rows)
    rows = [
        (" ".join(generate_words(rng, rng.choice([1, 3, 40]), ALPHABETS[lang])), lang)
        for lang in languages
    ]
    return with_conflicting_columns(
        create_local_table(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageId().fit(create_labelled_df(spark, 0, 3000))


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    result = model.transform(create_labelled_df(spark, 1, 3000)).toPandas()
    is_correct = result.lang == result.lang_pred
    assert is_correct[result.text.str.len() > 100].mean() > 0.99
    assert is_correct.mean() == pytest.approx(result.score.mean(), abs=0.05)


def test_transform_handles_edge_case_texts(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS)
    result = collect_sorted_rows(
        model.transform(docs.union(docs)).select("doc_id", "lang_pred", "score")
    )
    assert result[::2] == result[1::2]
    assert [row[1:] for row in result[:8]] == [("und", 0.0)] * 8
    assert all(lang in ALPHABETS and 0.33 < score <= 1 for _, lang, score in result[8:])


def test_fit_is_independent_of_partitioning(spark, model):
    refit_model = LanguageId().fit(create_labelled_df(spark, 0, 3000).repartition(3))
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.temperature == model.temperature
    )


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = create_local_table(
        spark, [("some text", None), (None, None)], "text string, lang string"
    )
    model = LanguageId().fit(docs)
    assert (
        collect_sorted_rows(model.transform(docs).select("lang_pred", "score"))
        == [("und", 0.0)] * 2
    )
    assert model.transform(docs.limit(0)).isEmpty()


def test_ngram_counts_match_brute_force():
    _, counts, offsets = NgramVectorizer(3).counts(pa.array(["Abab, é", "", "ba"]))
    for row, text in enumerate([" abab  é ", "  ", " ba "]):
        ngrams = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts[offsets[row] : offsets[row + 1]]) == sorted(
            ngrams.values()
        )


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(l1=2.0)
    z, n = np.zeros((2, 20, 2))
    for _ in range(100):
        x = rng.normal(0, 0.3, (8, 20))
        z, n = optimizer.update(z, n, x, (x[:, 0] > 0).astype(int))
    weights = optimizer.weights(z, n)
    assert weights[0, 1] > 1 and (weights == 0).mean() > 0.4


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    rows = [(f"text {n}", "common") for n in range(5000)] + [("copy", "rare")] * 50
    sample = Sample.draw(
        create_local_table(spark, rows, "text string, label string"), 200, lambda df: df
    )
    (_, weight, n_common), rare_row = collect_sorted_rows(
        sample.rows.groupBy("label", "weight").count()
    )
    assert 150 < n_common < 250 and weight == 25 and rare_row == ("rare", 1, 1)
