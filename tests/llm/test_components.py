"""Tests for connected components against a brute-force graph search."""

import random
from itertools import pairwise

from sunledger.llm.components import connected_components
from tests.llm import brute_force
from tests.support import make_df, collect_sorted


def test_path_star_and_random_graphs_match_brute_force(harsh_spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *((299, leaf) for leaf in range(200, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)),
    ]
    expected = brute_force.components(range(500), edges)
    edges_df = make_df(
        harsh_spark, "a long, b long", [*edges, *edges, (7, 7), (900, None)]
    )
    assert collect_sorted(connected_components(edges_df)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_rows(spark):
    assert connected_components(make_df(spark, "a long, b long", [])).count() == 0
