import random

import pytest

from tests.support.rows import assert_same_rows, make_df
from tests.support.sessions import settings
from trastienda.operators.graphs import (
    find_min_cost_reachable,
    connected_components,
    cycles,
)

EDGES_SCHEMA = "source int, target int"


def random_edges(num_nodes, num_edges):
    rng = random.Random(num_nodes)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def make_path_edges(start, length):
    return [(node, node + 1) for node in range(start, start + length)]


def distances(edges):
    """Return the shortest path length from each node to every node reachable from it, using BFS."""
    adjacency = {node: set() for edge in edges for node in edge}
    for source, target in edges:
        adjacency[source].add(target)
    result = {}
    for start in adjacency:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for target in adjacency[node] - hops.keys():
                hops[target] = hops[node] + 1
                queue.append(target)
        result[start] = hops
    return result


def test_connected_components_on_random_graph_long_path_and_star(spark):
    edges = (
        random_edges(120, 70)
        + make_path_edges(1000, 150)
        + [(2000, leaf) for leaf in range(2001, 2100)]
    )
    undirected_edges = [
        (a, b) for edge in edges for a, b in (edge, edge[::-1]) if a != b
    ]
    expected = [
        (node, min(reachable), len(reachable))
        for node, reachable in distances(undirected_edges).items()
    ]
    assert_same_rows(
        connected_components(make_df(spark, EDGES_SCHEMA, edges)), expected
    )


def test_min_cost_reachable_handles_cycles_ties_and_long_path(spark):
    edges = random_edges(60, 110) + make_path_edges(1000, 300)
    offers = [(3, "x", 0), (17, "x", 0), (40, "x", 2), (17, "y", 0), (1300, "x", 0)]
    expected = [
        (node, topic, *min(candidates))
        for node, hops in distances(edges).items()
        for topic in "xy"
        if (
            candidates := [
                (hops[dst] + cost, dst)
                for dst, t, cost in offers
                if t == topic and dst in hops
            ]
        )
    ]
    result_df = find_min_cost_reachable(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node int, topic string, cost int", offers),
    )
    assert_same_rows(result_df, expected)


def test_cycles_handles_self_loops_bridges_and_long_cycle(spark):
    chained_two_cycles = make_path_edges(500, 9) + [
        (node + 1, node) for node in range(500, 510, 2)
    ]
    edges = (
        random_edges(40, 48)
        + chained_two_cycles
        + make_path_edges(1000, 70)
        + [(1070, 1000), (900, 900)]
    )
    reachable_from = distances(edges)
    expected = [
        (node, min(component), len(component))
        for node, reachable in reachable_from.items()
        if len(
            component := [other for other in reachable if node in reachable_from[other]]
        )
        > 1
        or (node, node) in edges
    ]
    assert_same_rows(cycles(make_df(spark, EDGES_SCHEMA, edges)), expected)


@pytest.mark.parametrize("operator", [connected_components, cycles])
def test_empty_graph_returns_no_rows(spark, operator):
    assert operator(make_df(spark, EDGES_SCHEMA, [])).count() == 0


@pytest.fixture
def broadcasts_fail(spark):
    """Make broadcasts exceed the size limit at runtime; Spark still plans them for small tables."""
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        yield


def test_cycles_does_not_broadcast(spark, broadcasts_fail):
    tree_edges = [(node, node // 2) for node in range(2, 32)]
    result_df = cycles(
        make_df(spark, EDGES_SCHEMA, [(0, 1), (1, 0), (0, 40), *tree_edges])
    )
    assert_same_rows(result_df, [(0, 0, 2), (1, 0, 2)])


def test_connected_components_does_not_broadcast(spark, broadcasts_fail):
    result_df = connected_components(
        make_df(spark, EDGES_SCHEMA, make_path_edges(0, 5))
    )
    assert_same_rows(result_df, [(node, 0, 6) for node in range(6)])


def test_min_cost_reachable_does_not_broadcast(spark, broadcasts_fail):
    offers_df = make_df(spark, "node int, topic string, cost int", [(3, "x", 0)])
    result_df = find_min_cost_reachable(
        make_df(spark, EDGES_SCHEMA, make_path_edges(0, 3)), offers_df
    )
    assert_same_rows(result_df, [(node, "x", 3 - node, 3) for node in range(4)])
