"""Test digit model jobs against brute-force decision tree and LDA implementations."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tabwright.models.pipeline import FittedPipeline
from tabwright.plans import digits
from tests import brute_force as plain


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_sound(pixels) -> bool:
    return pixels is not None and len(pixels) == 64 and np.isfinite(pixels).all()


@cache
def images(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pdf = pd.read_parquet(f"{data_dir}/digits.parquet").sort_values("row_id")
    rows = pdf[pdf.pixels.map(is_sound) & pdf.target.between(0, 9)]
    return rows.row_id.to_numpy(), np.stack(rows.pixels), rows.target.to_numpy(int)


@cache
def fold_scores(data_dir: str) -> dict[int, list[float]]:
    row_ids, x, y = images(data_dir)
    test_masks = [plain.folds(row_ids) == fold for fold in range(5)]
    trees = [plain.tree(x[~test], y[~test], 19, 10) for test in test_masks]
    return {
        depth: [
            plain.majority_accuracy(t, x[test], y[test], depth)
            for t, test in zip(trees, test_masks)
        ]
        for depth in range(1, 20)
    }


def test_tree_nodes(spark, data_dir):
    _, x, y = images(data_dir)
    actual = digits.digit_tree_nodes(spark, data_dir).collect()
    nodes = {r.node: (r.pixel, r.threshold, r.class_counts) for r in actual}
    assert nodes == plain.tree(x, y, 5, 10)
    assert all(r.depth == r.node.bit_length() - 1 for r in actual)
    assert all(r.n_rows == sum(r.class_counts) for r in actual)


def test_tree_predictions(spark, data_dir):
    row_ids, x, y = images(data_dir)
    test = plain.is_test(row_ids, 0)
    counts = plain.leaf_counts(plain.tree(x[~test], y[~test], 5, 10), x[test], 5)
    class_probs = counts / counts.sum(axis=1, keepdims=True)
    actual = (
        digits.digit_tree_predictions(spark, data_dir).toPandas().sort_values("row_id")
    )
    assert actual.row_id.tolist() == row_ids[test].tolist()
    assert actual.top_class.tolist() == counts.argmax(axis=1).tolist()
    assert_allclose(actual.top_share, class_probs.max(axis=1))
    assert (np.stack(actual.indicators) == (class_probs > 0.5)).all()
    assert (
        actual.all_match.tolist()
        == (class_probs[np.arange(test.sum()), y[test]] > 0.5).tolist()
    )


def test_holdout_accuracy_for_indicator_and_top_class_rules(spark, data_dir):
    row_ids, x, y = images(data_dir)
    test = plain.is_test(row_ids, 0)
    tree = plain.tree(x[~test], y[~test], 5, 10)
    actual = digits.digit_tree_holdout_accuracy(spark, data_dir).collect()
    assert {row.n_rows for row in actual} == {test.sum()}
    assert {row.rule: row.accuracy for row in actual} == {
        "indicators": plain.majority_accuracy(tree, x[test], y[test], 5),
        "top_class": (
            plain.leaf_counts(tree, x[test], 5).argmax(axis=1) == y[test]
        ).mean(),
    }


def test_tree_cross_validation(spark, data_dir):
    fold_sizes = np.bincount(plain.folds(images(data_dir)[0]))
    actual = digits.digit_tree_cross_validation(spark, data_dir).toPandas()
    assert actual.fold.tolist() == list(range(5))
    assert actual.n_test.tolist() == fold_sizes.tolist()
    assert actual.n_train.tolist() == (fold_sizes.sum() - fold_sizes).tolist()
    assert_allclose(actual.accuracy, fold_scores(data_dir)[5])


def test_grid_search_saves_tree_refitted_at_best_depth(spark, data_dir, tmp_path):
    actual = digits.digit_tree_grid_search(spark, data_dir, str(tmp_path)).toPandas()
    expected = np.array(list(fold_scores(data_dir).values()))
    assert actual.max_depth.tolist() == list(range(1, 20))
    assert_allclose(np.stack(actual.fold_scores), expected)
    assert_allclose(actual.mean_score, expected.mean(axis=1))
    assert_allclose(actual.std_score, expected.std(axis=1))
    assert (
        actual.score_rank == actual.mean_score.rank(method="min", ascending=False)
    ).all()
    (best_depth,) = actual.max_depth[actual.is_best]
    assert best_depth == actual.max_depth[actual.score_rank == 1].min()

    _, x, y = images(data_dir)
    pipeline = FittedPipeline.load(str(tmp_path / "model"))
    nodes = pipeline.model.node_table().collect()
    refitted = {r.node: (r.feature, r.threshold, r.class_counts) for r in nodes}
    assert refitted == plain.tree(x, y, best_depth, 10)
    assert len(pd.read_parquet(tmp_path / "model" / "nodes")) == len(refitted)
    scored = (
        pipeline.transform(spark.read.parquet(f"{data_dir}/digits.parquet"))
        .toArrow()
        .to_pandas()
    )
    assert (scored.top_class.notna() == scored.pixels.map(is_sound)).all()


def test_lda_cross_validation(spark, data_dir):
    row_ids, x, y = images(data_dir)
    for row in digits.digit_lda_cross_validation(spark, data_dir).collect():
        test = plain.folds(row_ids) == row.fold
        classes, margins = plain.lda_margins(x[~test], y[~test], x[test])
        is_correct = classes[margins.argmax(axis=1)] == y[test]
        assert row[1:] == pytest.approx(((~test).sum(), test.sum(), is_correct.mean()))


def test_train_and_test_tables_contain_each_valid_image_once(
    spark, awkward_dir, tmp_path
):
    row_ids, x, y = images(awkward_dir)
    test = plain.is_test(row_ids, 0)
    digits.digit_train_test_tables(spark, awkward_dir, str(tmp_path))
    for split, mask in {"train": ~test, "test": test}.items():
        actual = pd.read_parquet(tmp_path / split).sort_values("row_id")
        assert actual.row_id.tolist() == row_ids[mask].tolist()
        assert (np.stack(actual.pixels) == x[mask]).all()
        assert (np.stack(actual.indicators) == np.eye(10)[y[mask]]).all()
