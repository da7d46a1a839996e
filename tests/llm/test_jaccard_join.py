"""Tests for the Jaccard self-join against a brute-force comparison of synthetic texts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import shared_segments
from tabwright.llm.jaccard_join import JaccardJoin
from tabwright.llm.parity_sketch import Similarity
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width, percent):
    shingle_sets = [get_shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(x), roots[n], sum(n in edge for edge in edges))
        for n, x in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    variants = [generate_words(rng, 90)]
    for _ in range(150):
        variant = list(rng.choice(variants))
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = generate_words(rng, rng.randint(0, 2))
        variants.append(variant)
    base_words = generate_words(rng, 400)
    boilerplate = generate_words(rng, 55)
    prefixes = [base_words[:n] for n in [*range(1, 30), *range(30, 400, 23)]]
    with_boilerplate = [
        boilerplate + generate_words(rng, rng.randint(0, 60)) for _ in range(80)
    ]
    synthetic_texts = [
        " ".join(words)
        for words in variants + prefixes + with_boilerplate + [variants[7]] * 120
    ]
    rng.shuffle(synthetic_texts)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " the end",
        *synthetic_texts,
    ]


@pytest.mark.parametrize("width, percent, sets_per_block", [(4, 85, 16), (2, 50, 256)])
def test_link_counts_match_brute_force(spark, texts, width, percent, sets_per_block):
    join = JaccardJoin(width, percent / 100, sets_per_block)
    actual = join.groups(documents(spark, texts), count_links=True)
    assert collect_sorted_rows(actual) == brute_force_clusters(texts, width, percent)


def test_skipping_connected_pairs_preserves_clusters(spark, texts):
    actual = JaccardJoin(sets_per_block=3).groups(documents(spark, texts))
    assert collect_sorted_rows(actual) == [
        row[:3] for row in brute_force_clusters(texts, 5, 80)
    ]


def test_near_duplicates_are_not_recompared_for_each_shared_edit(spark, monkeypatch):
    rng = random.Random(2)
    variants = []
    assignment_counts = []
    base_words = generate_words(rng, 200)
    original_compare = JaccardJoin._compare
    for _ in range(250):
        edit_positions = set(rng.sample(range(len(base_words)), 2))
        variants.append(
            " ".join(
                str(rng.random()) if n in edit_positions else w
                for n, w in enumerate(base_words)
            )
        )

    def compare_spy(join, assignments, sets):
        assignment_counts.append(assignments.count())
        return original_compare(join, assignments, sets)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    actual = JaccardJoin(4, 0.85).groups(documents(spark, variants), count_links=True)
    assert collect_sorted_rows(actual) == brute_force_clusters(variants, 4, 85)
    assert sum(assignment_counts) < 2 * len(variants)


def test_rarest_shared_segments_are_consistent_across_shards(spark, monkeypatch):
    monkeypatch.setattr(shared_segments, "_KEYS_PER_SHARD", 50)
    rng = random.Random(3)
    common_key, *other_keys = (rng.getrandbits(64) for _ in range(500))
    keys_by_id = {n: [common_key, *rng.sample(other_keys, 9)] for n in range(-50, 50)}
    counts = Counter(key for keys in keys_by_id.values() for key in keys)
    expected = set()
    for n, keys in keys_by_id.items():
        shared = sorted((-counts[key], key) for key in keys if counts[key] > 1)
        expected |= {
            (n, 0, min(m for m in keys_by_id if key in keys_by_id[m]))
            for _, key in shared[n % 4 :]
        }
    rows = [
        (n, n, 0, n % 4, np.array(keys, np.uint64).tobytes())
        for n, keys in keys_by_id.items()
    ]
    df = create_local_table(
        spark, rows, "sketch long, id long, version long, spare long, keys binary"
    )
    assert collect_sorted_rows(
        shared_segments.select_rarest_anchors(df, counts.total())
    ) == sorted(expected)


def test_sets_at_threshold_share_more_keys_than_can_be_pruned():
    similarity = Similarity(1, Fraction(4, 5))
    for n in range(1, 120):
        words = [f"{n}-{pos}" for pos in range(5 * n)]
        sketches = similarity.sketches(pa.array([" ".join(words), " ".join(words[n:])]))
        subset_band = sketches["own_band"][1].as_py()
        superset_bands = [
            sketches[band][0].as_py() for band in ("own_band", "lower_band")
        ]
        assert any(
            len({*band["keys"]} & {*subset_band["keys"]})
            > max(band["spare"], subset_band["spare"])
            for band in superset_bands
        )


def test_deduplicate_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "c"),
        (5, None),
        (6, None),
        (7, "d"),
    ]
    docs = create_local_table(spark, [*rows, (7, "e")], "doc_id int, text string")
    assert [
        doc_id for doc_id, _ in collect_sorted_rows(JaccardJoin().deduplicate(docs))
    ] == [2, 5, 6, 7]


def test_deduplicate_keeps_compared_text_for_duplicate_keys(spark):
    versions = [
        (n, f"{prefix} text {n}") for n in range(20) for prefix in ("first", "second")
    ]
    copies = [(100 + n, text) for n, (_, text) in enumerate(versions)]
    docs = create_local_table(spark, versions + copies, "doc_id int, text string")
    deduplicated_df = JaccardJoin().deduplicate(with_conflicting_columns(docs))
    assert collect_sorted_rows(deduplicated_df.select("text")) == sorted(
        (text,) for _, text in versions
    )


def test_deduplicate_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).isEmpty()
