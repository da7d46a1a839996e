"""Tests for the recurrent language model, using synthetic text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tabwright.llm import arrays
from tabwright.llm.gru import END, Network
from tabwright.llm.lm_scoring import RecurrentLm
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, split_words


@pytest.fixture
def network():
    base_network = Network.from_frequencies(
        np.arange(12, 0, -1.0) ** 4, width=3, seed=0
    )
    return base_network.with_vector(
        np.random.default_rng(0).normal(0, 0.7, len(base_network.vector))
    )


def stepwise_log_likelihood(net, tokens):
    def log_softmax(weights, bias):
        logits = weights @ state + bias[:, 0]
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(net.width), 0.0
    for prev_token, token in zip([END, *tokens], tokens):
        input_proj = np.split(
            net.input @ net.embedding[prev_token] + net.input_bias[:, 0], 3
        )
        hidden_proj = np.split(net.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[n] - hidden_proj[n])) for n in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_tokens = np.flatnonzero(net.class_of == net.class_of[token])
        total += log_softmax(net.classes, net.class_bias)[net.class_of[token]]
        total += log_softmax(net.tokens[class_tokens], net.token_bias[class_tokens])[
            token - class_tokens[0]
        ]
    return total


def test_hidden_state_persists_through_each_document(network):
    rng = np.random.default_rng(1)
    docs = [[*rng.integers(1, 12, n), END] for n in [0, 63, 300, 64, 1, *[2] * 600]]
    actual = network.log_likelihoods(
        np.concatenate(docs), arrays.lengths_to_offsets([*map(len, docs)])
    )
    assert actual == pytest.approx(
        [stepwise_log_likelihood(network, doc) for doc in docs]
    )


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = *rng.integers(12, size=(2, 7, 4)), rng.normal(size=(3, 4))

    def compute_loss(delta):
        return network.with_vector(network.vector + delta).gradient(*window)[0]

    numerical_gradient = [
        (compute_loss(h) - compute_loss(-h)) / 2e-6
        for h in 1e-6 * np.eye(len(network.vector))
    ]
    assert network.gradient(*window)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_unigram_counts_include_long_tail_words(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *(" ".join(generate_words(rng, 50)) for _ in range(40))]
    tokens = [[*split_words(text), None] for text in texts]
    counts = Counter(token for text in tokens[::2] for token in text)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs = documents(spark, texts)
    model = RecurrentLm(vocabulary_size=20, head_size=50).fit(
        docs.where("doc_id % 2 = 0")
    )
    result = collect_sorted_rows(model.score(docs.union(docs)))
    assert model.train_tokens == counts.total() and model.masses.sum() == pytest.approx(
        smoothed_total
    )
    assert len(result) == 2 * len(texts)
    for doc_id, n_tokens, n_known, base_score, score in result:
        train_counts = [counts[token] for token in tokens[doc_id]]
        assert (n_tokens, n_known) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        assert base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in train_counts)
        )
        assert -math.inf < score < 0


def test_shard_averaged_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(4)
    cyclic_sequences = [
        [f"w{(start + n) % 20}" for n in range(60)] for start in range(400)
    ]
    train_df = documents(spark, map(" ".join, cyclic_sequences))
    estimator = RecurrentLm(tokens_per_shard=2500, updates_per_shard=64)
    model = estimator.fit(train_df)
    test_words = cyclic_sequences[3][5:50]
    test_df = documents(
        spark, [" ".join(test_words), " ".join(rng.sample(test_words, len(test_words)))]
    )
    ordered, shuffled = model.score(test_df).orderBy("doc_id").collect()
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )
    refit_model = estimator.fit(train_df.repartition(3))
    assert np.array_equal(refit_model.network.vector, model.network.vector)


def test_model_fit_on_empty_corpus_scores_documents(spark):
    docs = documents(spark, ["some words", None])
    model = RecurrentLm().fit(docs.limit(0))
    assert [row[:4] for row in collect_sorted_rows(model.score(docs))] == [
        (0, 3, 0, 0.0),
        (1, 1, 0, 0.0),
    ]
    assert model.score(docs.limit(0)).isEmpty()
