"""Test flower model jobs against brute-force reference fits."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tabwright.plans import flowers
from tests import brute_force as plain


def get_binary_dataset(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    is_valid = pdf.features.map(
        lambda f: f is not None and len(f) == 4 and np.isfinite(f).all()
    )
    rows = pdf[is_valid & pdf.target.isin([1, 2])].sort_values("row_id")
    return np.stack(rows.features), (rows.target == 1).to_numpy(int)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_scorer_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    x, y = get_binary_dataset(pd.read_parquet(f"{data_dir}/flowers.parquet"))
    expected = {
        "fitted": plain.logistic(x, y),
        "given": [14.43, 0.39, 0.51, -2.93, -2.41],
        "descent": plain.descent(x, y, 0.2, 1000)[-1, 1:],
    }
    comparison_df = flowers.flower_scorer_comparison(spark, data_dir)
    actual = {row.scorer: row[1:] for row in comparison_df.collect()}
    assert set(actual) == set(expected)
    for name, weights in expected.items():
        is_correct = (plain.scores(x, weights) > 0.5) == y
        assert_allclose(actual[name], [*weights, len(y), is_correct.mean()], atol=1e-8)
