"""Executor-side processing of one graph block. Spark partitions the graph into bounded blocks."""

import heapq
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(table: pa.Table, *columns: str):
    return zip(*(table[column].to_pylist() for column in columns), strict=True)


def _build_adjacency_list(edges: pa.Table) -> dict[str, list[str]]:
    neighbours = defaultdict(list)
    for a, b in _rows(edges, "a", "b"):
        neighbours[a].append(b)
        neighbours[b].append(a)
    return neighbours


def spread(key: tuple[pa.Scalar], edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra to find each reachable node's minimum (``steps``, ``origin``)."""
    block_id = key[0].as_py()
    neighbours = _build_adjacency_list(edges)
    visited = {}
    queue = sorted(_rows(seeds, "steps", "origin", "node"))
    while queue:
        steps, origin, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = {
                "node": node,
                "steps": steps,
                "origin": origin,
                "via": block_id,
            }
            for neighbour in neighbours[node]:
                if neighbour not in visited:
                    heapq.heappush(queue, (steps + 1, origin, neighbour))
    fields = {
        "node": pa.string(),
        "steps": pa.int32(),
        "origin": pa.string(),
        "via": pa.int32(),
    }
    return pa.Table.from_pylist(list(visited.values()), pa.schema(fields))
