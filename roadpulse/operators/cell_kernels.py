"""In-memory graph algorithms that a Spark task runs on one cell, a bounded-size partition of the edges."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd


def connected_roots(
    src: np.ndarray, dst: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell's nodes and their roots: each connected component's first node in the order set by ``seed``.

    Uses vectorized union-find: hook each root under a lower one, then compress paths by pointer jumping.
    """
    nodes, endpoints = _permute_nodes(src, dst, seed)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def strong_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell's nodes and the root of each node's strongly connected component.

    If a node's minimum ancestor in a random order is also its minimum descendant, it is in that ancestor's component.
    Nodes that differ on either are in different components, so edges between them are dropped for the next pass.
    """
    nodes, endpoints = _permute_nodes(src, dst, seed=0)
    root = np.arange(len(nodes))
    while endpoints.size:
        ancestor = _find_min_ancestors(*endpoints, len(nodes))
        descendant = _find_min_ancestors(*endpoints[::-1], len(nodes))
        is_resolved = ancestor == descendant
        np.minimum(root, ancestor, out=root, where=is_resolved)
        color = ancestor * len(nodes) + descendant
        endpoints = endpoints[
            :, (color[endpoints[0]] == color[endpoints[1]]) & ~is_resolved[endpoints[0]]
        ]
    return nodes, nodes[root]


def order_nodes_by_locality(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Order the nodes of an undirected graph without self-loops so that well-connected nodes stay together.

    Uses agglomerative clustering: each cluster repeatedly merges with the neighbour that has the highest total
    edge weight to it, relative to that neighbour's size.
    """
    nodes, endpoints = _permute_nodes(src, dst, seed=0)
    endpoints = np.hstack([endpoints, endpoints[::-1]])
    weights = np.tile(weights, 2)
    levels = [np.arange(len(nodes))]
    while (is_cut_edge := np.not_equal(*levels[-1][endpoints])).any():
        src_cluster, dst_cluster = levels[-1][endpoints[:, is_cut_edge]]
        pairs, edge_to_pair = np.unique(
            src_cluster * len(nodes) + dst_cluster, return_inverse=True
        )
        src_cluster, dst_cluster = np.divmod(pairs, len(nodes))
        affinity = (
            np.bincount(edge_to_pair, weights[is_cut_edge])
            / np.bincount(levels[-1])[dst_cluster]
        )
        best = np.lexsort((-affinity, src_cluster))[
            np.unique(src_cluster, return_index=True)[1]
        ]
        clusters, roots = connected_roots(src_cluster[best], dst_cluster[best], seed=0)
        cluster_to_root = np.arange(len(nodes))
        cluster_to_root[clusters] = roots
        levels.append(cluster_to_root[levels[-1]])
    return nodes[np.lexsort(levels)]


def find_pendant_subgraphs(
    endpoints: np.ndarray, is_border: np.ndarray, min_nodes: int
) -> tuple[np.ndarray, dict[int, list]]:
    """Find subgraphs that have no border node and attach to the rest of the graph at one articulation point.

    ``endpoints`` is a 2-row array of zero-based node indices. A subgraph is identified by its head, its first node
    in DFS order. Returns each edge's innermost subgraph (or -1), and a mapping from each subgraph to the
    (head, articulation point) pairs of itself and its enclosing subgraphs. Nested subgraphs must have at least
    ``min_nodes`` nodes, which keeps those lists short.
    """
    preorder, parent, is_pendant = _depth_first_search(endpoints, is_border)
    size = [1] * len(preorder)
    head = [-1] * len(preorder)
    exit_chains = {}
    for node in reversed(preorder):
        if parent[node] >= 0 and not (is_pendant[node] and size[node] >= min_nodes):
            size[parent[node]] += size[node]
    for node in preorder:
        head[node] = head[parent[node]] if parent[node] >= 0 else -1
        if is_pendant[node] and (head[node] < 0 or size[node] >= min_nodes):
            head[node], exit_chains[node] = node, [
                (node, parent[node]),
                *exit_chains.get(head[node], ()),
            ]
    deeper_endpoint = np.array(preorder)[np.argsort(preorder)[endpoints].max(axis=0)]
    return np.array(head)[deeper_endpoint], exit_chains


def _depth_first_search(
    endpoints: np.ndarray, is_border: np.ndarray
) -> tuple[list[int], list[int], list[bool]]:
    """Run an undirected DFS and return the preorder, each node's parent (or -1), and whether each node is pendant.

    A node is pendant if its subtree can only reach a border node or an earlier node through the node's parent.
    """
    num_nodes = len(is_border)
    sources, neighbors = np.divmod(
        np.unique(endpoints * num_nodes + endpoints[::-1]), num_nodes
    )
    offsets, neighbors = (
        np.searchsorted(sources, np.arange(num_nodes + 1)).tolist(),
        neighbors.tolist(),
    )
    neighbor_iters = [
        iter(neighbors[start:stop]) for start, stop in itertools.pairwise(offsets)
    ]
    discovery = {}
    parent = [-1] * num_nodes
    is_pendant = [False] * num_nodes
    low_link = np.where(is_border, -1, num_nodes).tolist()
    for root in np.argsort(~is_border, kind="stable").tolist():
        stack = [] if root in discovery else [root]
        while stack:
            node = stack[-1]
            discovery.setdefault(node, len(discovery))
            neighbor = next(neighbor_iters[node], None)
            if neighbor in discovery:
                low_link[node] = min(low_link[node], discovery[neighbor])
            elif neighbor is not None:
                parent[neighbor] = node
                stack.append(neighbor)
            elif stack.pop() != root:
                is_pendant[node] = low_link[node] >= discovery[parent[node]]
                low_link[parent[node]] = min(low_link[parent[node]], low_link[node])
    return list(discovery), parent, is_pendant


def _permute_nodes(
    src: np.ndarray, dst: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in pseudorandom order, and the edge endpoints as a 2-row array of indices into that order."""
    ids = np.concatenate([src, dst])
    _, first_seen, endpoints = np.unique(
        pd.util.hash_array(ids ^ seed), return_index=True, return_inverse=True
    )
    return ids[first_seen], endpoints.reshape(2, -1)


def _find_min_ancestors(src: np.ndarray, dst: np.ndarray, nodes: int) -> np.ndarray:
    """Return the lowest-indexed node that reaches each node. Pointer jumping covers long paths in few passes."""
    min_ancestor = np.arange(nodes)
    while (min_ancestor[src] < min_ancestor[dst]).any():
        np.minimum.at(min_ancestor, dst, min_ancestor[src])
        min_ancestor = min_ancestor[min_ancestor]
    return min_ancestor


class ShortestPathBatch:
    """Runs up to ``count`` shortest-path searches at once over edges sorted by ``src``. A NaN weight closes an edge.

    Searches and nodes are zero-indexed. After ``run``, ``costs[search, node]`` is the lowest cost found, and
    ``came_from[search, node]`` is the predecessor on that path, or -1 if no edge lowered the cost.
    """

    def __init__(
        self,
        src: np.ndarray,
        dst: np.ndarray,
        weights: np.ndarray,
        nodes: int,
        count: int,
    ):
        self._src = src
        self._dst = dst
        self._weights = weights
        self._first_edge = np.searchsorted(src, np.arange(nodes + 1))
        self.costs = np.full((count, nodes), np.inf)
        self.came_from = np.full((count, nodes), -1, np.int32)
        self._is_closed = np.zeros((count, len(src)), bool)
        self._touched = np.empty((2, 0), np.int64)

    def run(
        self,
        search: np.ndarray,
        node: np.ndarray,
        cost: np.ndarray,
        goals: np.ndarray,
        bounds: np.ndarray,
        closed: tuple[Sequence[int], Sequence[int]] = ([], []),
    ) -> np.ndarray:
        """Run each ``search`` from ``node`` at an initial ``cost``, pruning paths above its bound or its goal's cost.

        ``closed`` pairs searches with edges they must skip. Returns the search and node indices whose cost improved.
        Only the entries a run touches are reset for the next one, so short searches stay cheap in large cells.
        """
        self.costs[*self._touched], self.came_from[*self._touched] = np.inf, -1
        self.costs[search, node], self._is_closed[closed], frontiers = (
            cost,
            True,
            [(search, node)],
        )
        while len(frontiers[-1][1]):
            frontiers.append(
                self._relax(
                    *frontiers[-1],
                    np.minimum(bounds, self.costs[np.arange(len(goals)), goals]),
                )
            )
        self._is_closed[closed], self._touched = False, np.hstack(frontiers)
        return self._touched[:, len(node) :]

    def trace_back(
        self, search: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reconstruct the path to each ``node``: its start node and a row of subsequent nodes, left-padded with -1."""
        steps = []
        while (has_predecessor := self.came_from[search, node] >= 0).any():
            steps.append(np.where(has_predecessor, node, -1))
            node = np.where(has_predecessor, self.came_from[search, node], node)
        return node, np.array(steps[::-1], np.int64).reshape(len(steps), len(node)).T

    def _relax(
        self, search: np.ndarray, node: np.ndarray, cost_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Relax the outgoing edges of the given nodes and return the search and node indices whose cost improved."""
        out_degree = self._first_edge[node + 1] - self._first_edge[node]
        edge = np.arange(out_degree.sum()) + np.repeat(
            self._first_edge[node + 1] - out_degree.cumsum(), out_degree
        )
        search, new_cost = (
            np.repeat(search, out_degree),
            np.repeat(self.costs[search, node], out_degree) + self._weights[edge],
        )
        is_better = (new_cost < self.costs[search, self._dst[edge]]) & (
            new_cost <= cost_limits[search]
        )
        is_better &= ~self._is_closed[search, edge]
        search = search[is_better]
        edge = edge[is_better]
        new_cost = new_cost[is_better]
        src, dst = self._src[edge], self._dst[edge]
        np.minimum.at(self.costs, (search, dst), new_cost)
        is_best = new_cost == self.costs[search, dst]
        self.came_from[search[is_best], dst[is_best]] = src[is_best]
        is_best &= self.came_from[search, dst] == src
        return search[is_best], dst[is_best]
