"""Test that the kernel classifier fits large datasets in few passes without losing fit quality."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from tabwright.models import kernel
from tabwright.models.blocks import Block
from tabwright.models.features import Features
from tabwright.models.kernel import KernelModel, RbfSvm

FEATURES = Features(["a", "b"], discrete=True)


def objective(model: KernelModel, df) -> float:
    slack_df = model.transform(df).selectExpr("1 - (2 * label - 1) * margin AS s")
    ((loss,),) = slack_df.selectExpr(
        "sum(if(s > 0.3, s, pow(greatest(s + 0.3, 0), 2) / 1.2))"
    ).take(1)
    sq_distances = ((model.landmarks[:, None] - model.landmarks) ** 2).sum(axis=2)
    return (
        loss
        + model.weights[1:]
        @ np.exp(-model.gamma * sq_distances)
        @ model.weights[1:]
        / 2
    )


def test_warm_start_reads_fewer_rows_without_degrading_fit(spark, monkeypatch):
    train_df = spark.range(240_000).selectExpr(
        "if(id % 3 = 0, 1, sin(id)) AS a",
        "if(id % 3 = 0, 0.1, cos(3 * id * id)) AS b",
        "int(a * b + sin(7 * id * id) / 3 > 0) AS label",
    )
    svm = RbfSvm(n_landmarks=32)
    n_read = spark.sparkContext.accumulator(0)
    original_hinges = kernel._hinges

    def hinges_spy(*args):
        n_read.add(len(args[-1]))
        return original_hinges(*args)

    monkeypatch.setattr(kernel, "_hinges", hinges_spy)
    warm_model = svm.fit(train_df, FEATURES)
    n_read_warm = n_read.value
    monkeypatch.setattr(kernel, "_MIN_SAMPLE_PER_LANDMARK", 10**9, raising=False)
    cold_model = svm.fit(train_df, FEATURES)
    n_read_cold = n_read.value - n_read_warm
    assert 160_000 <= n_read_warm < 0.7 * n_read_cold
    assert_array_equal(warm_model.landmarks, cold_model.landmarks)
    assert objective(warm_model, train_df) <= (1 + kernel._TOLERANCE) * objective(
        cold_model, train_df
    )


def test_margins_are_computed_per_model_when_kernel_is_shared():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 2))
    landmarks = rng.normal(size=(8, 2))
    block = Block(np.column_stack([np.ones(600), points]), np.zeros((600, 0), int), 3)
    models = [
        KernelModel(FEATURES, g, landmarks, rng.normal(size=9)) for g in (0.5, 2.0, 0.5)
    ]
    sq_distances = ((points[:, None] - landmarks) ** 2).sum(axis=2)
    for model, margins in zip(
        models, KernelModel.margins_of(models, block), strict=True
    ):
        expected = (
            model.weights[0] + np.exp(-model.gamma * sq_distances) @ model.weights[1:]
        )
        assert margins == pytest.approx(expected, abs=1e-12)
