"""Tests for connected components."""

import random

import pytest

from tabwright.llm.components import connected_components
from tabwright.sources.tables import create_local_table
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_path_and_star_graphs_match_brute_force(spark, edges_per_task):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 260)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], neighbor) for neighbor in nodes[61:160]),
    ]
    edges += [tuple(rng.choices(nodes[160:], k=2)) for _ in range(60)] + edges[:10]
    rng.shuffle(edges)
    edges_df = create_local_table(
        spark, [*edges, (None, 3), (None, None)], "x long, y long"
    )
    expected = {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }
    assert sorted(connected_components(edges_df, edges_per_task).collect()) == sorted(
        expected.items()
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(
        create_local_table(spark, [], "a string, b string")
    ).isEmpty()
