"""Tests for toxic span detection and toxicity scoring, using synthetic texts and insults."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from tabwright.llm.crf import SPANS_TYPE, forward_backward
from tabwright.llm.toxicity import Toxicity
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

INSULTS = ["Zyxgrub", "zyxgrubbish", "zyxgrubé", "vompf", "QUABBLE"]


def create_annotated_df(spark, seed, n_rows):
    rng, rows = random.Random(seed), []
    for _ in range(n_rows):
        text = "É, " + " ".join(generate_words(rng, rng.randint(5, 80)))
        spans = []
        for insult in rng.choices(INSULTS, k=rng.choice([0, 0, 0, 0, 1, 3])):
            spans.append({"start": len(text) + 1, "end": len(text) + 1 + len(insult)})
            text += f" {insult}! " + " ".join(generate_words(rng, 4))
        rows.append((text, int(bool(spans)), spans))
    rows += [(None, 0, []), ("unlabelled", None, None)]
    return with_conflicting_columns(
        create_local_table(spark, rows, f"text string, toxic int, spans {SPANS_TYPE}")
    )


@pytest.fixture(scope="module")
def model(spark):
    return Toxicity().fit(create_annotated_df(spark, 0, 600))


def assert_finds_held_out_insults(spark, model):
    for row in model.transform(
        create_annotated_df(spark, 1, 300).dropna(subset="toxic")
    ).collect():
        assert row.toxic_spans == row.spans and (row.score >= 0.7) == row.toxic


def test_learns_toxic_spans_from_document_labels(spark, model):
    assert_finds_held_out_insults(spark, model)


def test_separate_and_inline_labels_produce_same_model(spark):
    docs = create_annotated_df(spark, 0, 600).withColumn("doc_id", xxhash64("text"))
    labels = docs.select("doc_id", col("toxic").cast("string"))
    invalid_labels = labels.withColumn(
        "toxic", explode(lit(["0.5", "NaN", "2", "maybe", None]))
    )
    estimator = Toxicity(rows_per_label=200)
    actual = estimator.fit_labels(
        docs.drop("toxic"), labels.union(labels).union(invalid_labels)
    )
    expected = estimator.fit(docs)
    assert np.array_equal(actual.tagger.weights, expected.tagger.weights)
    assert np.array_equal(actual.curve, expected.curve)


def test_learns_toxic_spans_from_span_annotations(spark):
    assert_finds_held_out_insults(
        spark, Toxicity().fit_spans(create_annotated_df(spark, 0, 600))
    )


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " vompf"])
    *clean_rows, (_, _, spans) = collect_sorted_rows(
        model.transform(docs).select("doc_id", "score", "toxic_spans")
    )
    assert all(0 <= score < 0.7 and not row_spans for _, score, row_spans in clean_rows)
    assert spans == [
        {"start": len(EDGE_CASE_TEXTS[-1]) + 1, "end": len(EDGE_CASE_TEXTS[-1]) + 6}
    ]


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs = create_annotated_df(spark, 0, 20)
    model = Toxicity().fit(docs.limit(0))
    assert model.transform(docs).where("score > 0.1 OR size(toxic_spans) > 0").isEmpty()


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 5.0])
def test_forward_backward_marginals_match_brute_force(coupling):
    chains = [np.random.default_rng(n).normal(-2, 2, n) for n in (1, 9, 2, 6)]
    has_next = np.concatenate(
        [np.arange(len(chain)) < len(chain) - 1 for chain in chains]
    )
    unary_marginals, pairwise_marginals = [], []
    for chain in chains:
        tags = np.array(list(product([0, 1], repeat=len(chain))))
        pair_tags = tags[:, 1:] * tags[:, :-1]
        potentials = np.exp(tags @ chain + coupling * pair_tags.sum(axis=1))
        unary_marginals += [*potentials @ tags / potentials.sum()]
        pairwise_marginals += [*potentials @ pair_tags / potentials.sum(), 0]
    actual = forward_backward(np.concatenate(chains), coupling, has_next)
    assert actual[0] == pytest.approx(unary_marginals) and actual[1] == pytest.approx(
        pairwise_marginals
    )
