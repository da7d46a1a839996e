"""Tests for benchmark decontamination, using synthetic benchmark items and documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.cgk import find_closest_passage
from tabwright.llm.decontamination import Decontamination, ItemIndex
from tabwright.session import fallback_settings
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

ITEM_SCHEMA = "item_id long, text string"


def edit_distance(a, b, anywhere=False):
    row = [0] * (len(b) + 1) if anywhere else list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return min(row) if anywhere else row[-1]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{pos}"], [f"new{pos}", words[pos]]]
        )
    return words


def search(items, texts):
    table = pa.table(
        {"item_id": range(len(items)), "text": [" ".join(item) for item in items]}
    )
    batch = pa.record_batch(
        {"key": range(len(texts)), "text": [" ".join(t) for t in texts]}
    )
    matches = pa.table(ItemIndex(Decontamination(), table).search(batch)).to_pylist()
    return {(row["key"], row["item_id"]): row["edits"] for row in matches}


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=8), st.lists(st.integers(0, 3), max_size=14)
)
def test_closest_passage_minimizes_edit_distance(item, text):
    edits, start, end = find_closest_passage(np.array(item), np.array(text))
    assert (
        edits
        == edit_distance(item, text, anywhere=True)
        == edit_distance(item, text[start:end])
    )


@pytest.mark.parametrize(
    "edit_rate, least_recall", [(0, 1), (0.1, 0.995), (0.2, 0.97), (0.3, 0)]
)
def test_recall_and_precision_against_brute_force(edit_rate, least_recall):
    rng = random.Random(2)
    items = [generate_words(rng, n) for n in [*range(5, 70), 150, 400]]
    item_ids = list(range(len(items))) * 6
    copies = [
        apply_random_edits(rng, items[n], int(edit_rate * len(items[n])))
        for n in item_ids
    ]
    texts = [
        generate_words(rng, rng.choice([0, 30]))
        + c
        + generate_words(rng, rng.choice([0, 30]))
        for c in copies
    ]
    distances = {
        (d, n): edit_distance(items[n], texts[d], True) for d, n in enumerate(item_ids)
    }
    expected = {
        pair: n for pair, n in distances.items() if 5 * n <= len(items[pair[1]])
    }
    actual = search(items, texts)
    assert actual.items() <= expected.items()
    assert len(actual) >= least_recall * len(expected)


@pytest.mark.parametrize("page_bytes", [60, 1 << 20])
def test_matches_report_offsets_ignoring_case_and_punctuation(spark, page_bytes):
    question = "which of the seven moons is the coldest one at dawn"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (None, "Two words"),
        (5, "漢字"),
    ]
    leaked_text = "Quiz — WHICH of the seven moons, is the warmest one at dawn?!"
    texts = [
        *EDGE_CASE_TEXTS,
        leaked_text,
        EDGE_CASE_TEXTS[-1] + " " + question,
        question[:28],
    ]
    operator = Decontamination(page_bytes=page_bytes)
    matches = collect_sorted_rows(
        operator.matches(
            documents(spark, texts), create_local_table(spark, items, ITEM_SCHEMA)
        )
    )
    assert [
        (item_id, edits, texts[doc_id][start:end])
        for doc_id, item_id, edits, start, end in matches
    ] == [
        (None, 0, "two Words"),
        (5, 0, "漢字"),
        (1, 1, leaked_text[7:-2]),
        (1, 0, question),
    ]


def test_remove_preserves_clean_rows(spark):
    docs = documents(spark, ["a secret answer", None, "harmless"])
    docs = docs.union(docs)
    benchmark = create_local_table(spark, [(1, "secret answer")], ITEM_SCHEMA)
    assert collect_sorted_rows(
        Decontamination().remove(docs, benchmark)
    ) == collect_sorted_rows(docs.where("doc_id > 0"))
    assert collect_sorted_rows(
        Decontamination().remove(docs, benchmark.limit(0))
    ) == collect_sorted_rows(docs)
    assert Decontamination().remove(docs.limit(0), benchmark).isEmpty()


@pytest.mark.parametrize("key", ["doc_id", "item_id", "page.id"])
def test_rows_with_null_or_duplicate_keys_are_checked_independently(spark, key):
    contaminated_rows = [
        (None, "a secret answer"),
        (1, "a secret answer"),
        (1, "a secret answer"),
    ]
    clean_rows = [(None, "harmless"), (None, None), (1, "harmless"), (2, "")]
    docs = create_local_table(
        spark, contaminated_rows + clean_rows, "id long, text string"
    ).toDF(key, "text")
    benchmark = create_local_table(spark, [(7, "secret answer")], ITEM_SCHEMA)

    clean_df = Decontamination().remove(docs, benchmark, key)
    assert clean_df.columns == docs.columns and Counter(
        map(tuple, clean_df.collect())
    ) == Counter(clean_rows)
    verdicts = Decontamination().verdicts(docs, benchmark, key).collect()
    expected = [
        (row[0], row in contaminated_rows) for row in contaminated_rows + clean_rows
    ]
    assert Counter((row[key], row.contaminated) for row in verdicts) == Counter(
        expected
    )
    assert all(
        row.matches == ([(2, 15, 0, 7)] if row.contaminated else None)
        for row in verdicts
    )
    assert Decontamination().verdicts(docs.limit(0), benchmark, key).isEmpty()


def test_heavily_duplicated_row_triggers_skew_join(spark):
    docs = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id % 90) AS doc_id",
        "if(id % 3 = 0, 'a secret answer', 'harmless') AS text",
    )
    benchmark = create_local_table(spark, [(7, "secret answer")], ITEM_SCHEMA)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with fallback_settings(spark, skew_join_conf):
        verdicts = Decontamination().verdicts(docs, benchmark)
        flag_counts = Counter(row.contaminated for row in verdicts.collect())
    assert flag_counts == {True: 20_000, False: 40_000}
    assert "skew=true" in verdicts._jdf.queryExecution().executedPlan().toString()
