"""Tests that per-task memory usage during tree training is independent of table size."""

import tracemalloc

import numpy as np
import pyarrow as pa
from numpy.testing import assert_array_equal

from tabwright.models import growing
from tabwright.models.features import Features
from tabwright.models.ranked import RankedBlock


def test_subtree_training_peak_memory_is_below_input_size():
    ranks = np.random.default_rng(0).integers(0, 17, (400_000, 64), np.uint8)
    labels = (ranks[:, 40] > 8).astype(np.int32)
    block = RankedBlock(
        np.arange(17.0), ranks, labels, np.ones((len(labels), 1), np.uint8)
    )
    tracemalloc.start()
    try:
        nodes = block.grow(0, 1, 5, 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (nodes.feature[0], nodes.threshold[0]) == (40, 8.5)
    assert_array_equal(nodes.counts[1:], np.diag(np.bincount(labels)))
    assert peak_bytes < ranks.nbytes


def test_tasks_receive_one_large_block_per_arrow_batch(spark, monkeypatch):
    batch_sizes, original = [], growing._value_edges

    def spy_value_edges(blocks, limit):
        def count_rows(batches):
            return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

        batch_sizes.extend(
            row.n
            for row in blocks.coalesce(1).mapInArrow(count_rows, "n long").collect()
        )
        return original(blocks, limit)

    monkeypatch.setattr(growing, "_value_edges", spy_value_edges)
    monkeypatch.setattr("tabwright.models.training.spread", lambda df: df)
    input_df = spark.range(300_000, numPartitions=1)
    input_df = input_df.selectExpr(
        "id % 2 AS label", "array_repeat(label, 64) AS pixels"
    )
    growing.DecisionTree(1).fit(
        input_df, Features(list(map(str, range(64))), matrix="pixels")
    )
    assert batch_sizes == [1, 1, 1]
