"""Test iterative graph algorithms on worst-case topologies."""

import random

import numpy as np

from roadwatch.operators.graphs import connected_components, page_rank, find_tree_roots
from tests.support import assert_rows, frame


def test_connected_components_of_long_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-50, 100), 150)
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])]
    edges += [(1, 99, leaf) for leaf in range(10, 40)] * 2
    edges += [(1, 1, 2), (1, 2, 3), (1, 3, 1)]
    components = connected_components(
        frame(spark, edges, "graph INT, a INT, b INT"), ["graph"]
    )
    expected = [(0, node, -50) for node in chain]
    expected += [(1, node, 10) for node in (99, *range(10, 40))]
    expected += [(1, node, 1) for node in (1, 2, 3)]
    assert_rows(components, expected)


def test_finds_roots_of_deep_path_and_branching_tree(spark):
    parents = [(node, node + 1) for node in range(33)] + [
        (100, 102),
        (101, 102),
        (102, 103),
    ]
    expected = [(node, 33, 33 - node) for node in range(33)]
    expected += [(100, 103, 2), (101, 103, 2), (102, 103, 1)]
    assert_rows(
        find_tree_roots(frame(spark, parents, "node INT, parent INT")), expected
    )


def test_page_rank_with_dangling_node_and_source_node(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 1, 1), (2, 3, 1)]
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [0, 0, 1, 0], [0, 0.5, 0, 0.5], [0.25] * 4]
    )
    scores = np.full(4, 0.25)
    for _ in range(3):
        scores = 0.2 / 4 + 0.8 * scores @ transition_matrix
    ranked = page_rank(
        frame(spark, edges, "source INT, target INT, weight INT"), 3, 0.8
    )
    assert_rows(ranked, zip(range(4), [0, 4, 3, 1], scores.tolist()))
