"""Brute-force reference implementations for verifying the distributed graph algorithms."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def compute_shortest_path_costs(
    edges: Sequence[tuple], origin: Hashable, max_cost: float = math.inf
) -> dict:
    """Return the shortest-path cost to each node within ``max_cost``, given (src, dst, cost) edges."""
    costs, changed = {origin: 0}, True
    while changed:
        changed = False
        for src, dst, cost in edges:
            if src in costs and max_cost >= costs[src] + cost < costs.get(
                dst, math.inf
            ):
                costs[dst], changed = costs[src] + cost, True
    return costs


def find_strongly_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> set[frozenset[int]]:
    ids = sorted(nodes)
    reachable = np.eye(len(ids), dtype=bool)
    for src, dst in edges:
        reachable[ids.index(src), ids.index(dst)] = True
    for via in range(len(ids)):
        reachable |= np.outer(reachable[:, via], reachable[via])
    return {frozenset(np.array(ids)[row].tolist()) for row in reachable & reachable.T}


def solve_exact_pagerank(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, float]:
    """Solve PageRank as a linear system, redistributing the rank of dangling nodes to all nodes."""
    index = {
        node: i
        for i, node in enumerate(
            {*nodes, *(endpoint for edge in edges for endpoint in edge)}
        )
    }
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in edges:
        adjacency[index[dst], index[src]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(index), 0.15),
    )
    return dict(zip(index, ranks))


def assert_valid_route(
    route: Sequence[int],
    edges: Sequence[tuple],
    endpoints: tuple[int, int],
    cost: float,
) -> None:
    """Assert that the route connects ``endpoints`` via existing edges, repeats no node, and has the given cost."""
    assert (route[0], route[-1]) == endpoints
    assert len(set(route)) == len(route)
    hop_costs = (
        min(edge[2] for edge in edges if edge[:2] == hop)
        for hop in zip(route, route[1:])
    )
    assert math.isclose(sum(hop_costs), cost, abs_tol=1e-9)
