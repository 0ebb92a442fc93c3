from __future__ import annotations

from itertools import pairwise
from random import Random

from plaudit.llm.components import connected_components
from plaudit.sources.reports import create_small_df
from tests.llm.corpora import compute_component_ids


def test_chains_hubs_and_random_edges_match_union_find(spark):
    rng = Random(1)
    edges = [
        *pairwise(range(70)),
        *pairwise(rng.sample(range(100, 140), 40)),
        *((400, leaf) for leaf in range(200, 600)),
        *((rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)),
    ]
    edges_df = create_small_df(
        spark, [*edges, *edges[:5], (7, None), (None, None), (80, 80)], "a long, b long"
    )
    expected = [
        (node, root)
        for node, root in enumerate(compute_component_ids(700, edges))
        if node != root
    ]
    assert sorted(map(tuple, connected_components(edges_df).collect())) == expected


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(create_small_df(spark, [], "a string, b string")).collect()
        == []
    )
