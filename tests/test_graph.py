"""Tests for connected components and shortest paths against a reference breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest

from spillwatt.operators import graph
from spillwatt.sources.frames import create_small_dataframe
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def edges() -> list[tuple[str, str]]:
    """A long chain with a hub, a random subgraph, a self-loop and a duplicate edge; IDs are shuffled."""
    rng = random.Random(3)
    pairs = [(n, n + 1) for n in range(150)] + [(40, n) for n in range(151, 260)]
    pairs += [(rng.randrange(260, 380), rng.randrange(260, 380)) for _ in range(90)]
    node_ids = rng.sample([f"n{n}" for n in range(400)], 400)
    return [(node_ids[a], node_ids[b]) for a, b in [*pairs, (399, 399), (1, 0)]]


def search(edges, sources) -> dict[str, tuple[int, str]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


def create_edges_df(spark, edges):
    return create_small_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a string, b string"
    )


def create_nodes_df(spark, nodes):
    return create_small_dataframe(
        spark, [{"node": node} for node in nodes], "node string"
    )


def test_connected_components_match_bfs(spark, edges):
    nodes = [f"n{n}" for n in range(400)]
    components_df = graph.with_component(
        create_nodes_df(spark, nodes), "node", create_edges_df(spark, edges)
    )
    components = defaultdict(set)
    for node, component in to_sorted_tuples(components_df):
        components[component].add(node)
    assert set(map(frozenset, components.values())) == {
        frozenset(search(edges, [n])) for n in nodes
    }


@pytest.mark.parametrize("block_edges", [graph.EDGES_PER_BLOCK, 60])
def test_nearest_sources_match_bfs(spark, edges, block_edges):
    sources = [edges[0][0], edges[80][0], edges[300][0], edges[310][1], "alone"]
    distances_df = graph.find_nearest_sources(
        create_edges_df(spark, edges), create_nodes_df(spark, sources), block_edges
    )
    assert to_sorted_tuples(distances_df) == sorted(
        (node, *nearest) for node, nearest in search(edges, sources).items()
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    node_ids = random.Random(0).sample([f"n{n}" for n in range(3000)], 3000)
    spread_spy = Mock(wraps=graph._spread)
    monkeypatch.setattr(graph, "_spread", spread_spy)
    chain_df = create_edges_df(spark, pairwise(node_ids))
    source_df = create_nodes_df(spark, node_ids[:1])
    distances_df = graph.find_nearest_sources(chain_df, source_df, block_edges=1000)
    assert to_sorted_tuples(distances_df, "steps", "node") == list(enumerate(node_ids))
    assert spread_spy.call_count <= 12


def test_full_node_and_edge_tables_are_not_broadcast(spark, edges, written_plans):
    sources = [edges[0][0]]
    distances_df = graph.find_nearest_sources(
        create_edges_df(spark, edges), create_nodes_df(spark, sources)
    )
    assert to_sorted_tuples(distances_df) == sorted(
        (node, *nearest) for node, nearest in search(edges, sources).items()
    )
    joins = [
        line for plan in written_plans for line in plan.splitlines() if "Join" in line
    ]
    # Only the few clusters that exceed the block size are broadcast.
    assert all(
        "depth" in line and "BuildRight" in line
        for line in joins
        if "Broadcast" in line
    )
