"""Test graph operators against pure Python implementations, including hub splitting."""

from collections import defaultdict
from random import Random

import pytest

from tests.support import assert_same_rows
from tierlake.operators import graphs
from tierlake.plans.lineage import materialize

HUB = 2**62
_random = Random(0)
EDGES = {
    *((HUB, spoke) for spoke in range(20)),
    *((spoke, HUB) for spoke in range(10, 30)),
    *(tuple(_random.sample(range(40), 2)) for _ in range(40)),
    (0, 100),
    *((node, node + 1) for node in range(100, 108)),
    (-3, -2),
    (-1, -2),
}
NODES = {node for edge in EDGES for node in edge}


@pytest.fixture(scope="module")
def edges(spark):
    return materialize(spark.createDataFrame(sorted(EDGES), "src bigint, dst bigint"))


def shortest_distances(origin: int, edge_set: set[tuple]) -> dict[int, int]:
    distances, frontier = {origin: 0}, {origin}
    while (
        frontier := {dst for src, dst in edge_set if src in frontier} - distances.keys()
    ):
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def test_two_hop_pairs_counts_each_path_through_split_hub_once(edges):
    vias_by_pair = defaultdict(list)
    for src, via in EDGES:
        for dst in NODES - {src}:
            if (via, dst) in EDGES:
                vias_by_pair[src, dst].append(via)
    expected = [
        (*pair, len(vias), min(vias), pair in EDGES)
        for pair, vias in vias_by_pair.items()
    ]
    assert_same_rows(graphs.two_hop_pairs(edges, square_side=3), expected)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_shortest_hop_counts_follows_directed_edges_to_end_of_chain(spark, edges):
    origin = spark.createDataFrame([(HUB,)], "node bigint")
    assert_same_rows(
        graphs.shortest_hop_counts(edges, origin),
        shortest_distances(HUB, EDGES).items(),
    )


def test_connected_components_ignores_edge_direction(edges):
    undirected_edges = EDGES | {(dst, src) for src, dst in EDGES}
    components = {node: shortest_distances(node, undirected_edges) for node in NODES}
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]
    assert_same_rows(graphs.connected_components(edges), expected)


def test_pagerank_handles_dangling_nodes_and_split_hubs(edges):
    targets = {
        node: [dst for src, dst in EDGES if src == node] or NODES for node in NODES
    }
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(7):
        contributions = dict.fromkeys(NODES, 0.0)
        for node, successors in targets.items():
            for target in successors:
                contributions[target] += scores[node] / len(successors)
        scores = {
            node: 0.15 / len(NODES) + 0.85 * total
            for node, total in contributions.items()
        }
    assert_same_rows(graphs.pagerank(edges, 7, piece_edges=4), scores.items())
