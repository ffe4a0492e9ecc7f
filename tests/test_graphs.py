"""Compare graph operators with brute-force implementations on graphs partitioned into multiple cells."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from roadpulse.operators import cell_kernels, paths
from roadpulse.operators.cells import PartitionedGraph
from roadpulse.operators.components import (
    connected_components,
    strongly_connected_components,
)
from roadpulse.operators.pagerank import run_pagerank_until_convergence, pagerank
from roadpulse.operators.paths import shortest_paths
from roadpulse.settings import MAX_CELL_EDGES
from roadpulse.workspace import ScratchSpace
from tests.brute_force import (
    assert_valid_route,
    compute_shortest_path_costs,
    find_strongly_connected_components,
    solve_exact_pagerank,
)
from tests.helpers import make_df, make_session

NODES = range(-5, 145)
TRIPS_SCHEMA = "origin bigint, destination bigint"


def generate_town_edges(rng: Random) -> list[tuple[int, int]]:
    """Generate a grid with one-way and missing edges, a self-loop, a parallel edge and a disconnected node pair."""
    streets = [
        (node, node + step)
        for node in range(72)
        for step in (1, 8)
        if (node + step) % 8 or step == 8
    ]
    edges = [
        edge
        for a, b in streets
        for edge in rng.sample([(a, b), (b, a)], rng.choice([0, 1, 1, 2, 2]))
    ]
    return [*edges, (3, 3), edges[0], (-1, -2), (-2, -1)]


GRAPHS = {
    "town": generate_town_edges(Random(0)),
    "one-way ring": [(node, (node + 1) % 140) for node in range(140)] + [(7, -3)],
    "hub": [(0, node) for node in range(1, 100)]
    + [(node, 0) for node in range(70, 140)],
    "tangle": [tuple(Random(seed).choices(NODES, k=2)) for seed in range(190)],
}


def create_graph_dataframes(
    spark, edges: list[tuple[int, int]]
) -> tuple[DataFrame, DataFrame]:
    edge_rows = [(src, dst, None if src % 31 == 5 else src) for src, dst in edges]
    return make_df(spark, zip(NODES), "node bigint"), make_df(
        spark, edge_rows, "src bigint, dst bigint, place bigint"
    )


def to_node_groups(components_df: DataFrame) -> set[frozenset[int]]:
    groups = [
        row[1]
        for row in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sum(map(len, groups)) == len(NODES)
    return set(map(frozenset, groups))


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(splitting, name):
    edges = GRAPHS[name]
    expected = find_strongly_connected_components(
        NODES, edges + [edge[::-1] for edge in edges]
    )
    assert (
        to_node_groups(connected_components(*create_graph_dataframes(splitting, edges)))
        == expected
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_strongly_connected_components(splitting, name):
    assert to_node_groups(
        strongly_connected_components(*create_graph_dataframes(splitting, GRAPHS[name]))
    ) == find_strongly_connected_components(NODES, GRAPHS[name])


@pytest.mark.parametrize(
    ("session", "name"),
    [("spark", "tangle"), ("splitting", "hub"), ("as_if_large", "one-way ring")],
)
def test_pagerank_converges_to_exact_solution(request, session, name):
    ranks = run_pagerank_until_convergence(
        *create_graph_dataframes(request.getfixturevalue(session), GRAPHS[name])
    )
    expected = solve_exact_pagerank(NODES, GRAPHS[name])
    assert dict(ranks.select("node", "pagerank").collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_fixed_iteration_pagerank_with_hub(splitting):
    edges = GRAPHS["hub"] + GRAPHS["town"]
    num_iterations = 12
    out_degree, expected = Counter(src for src, _ in edges), dict.fromkeys(NODES, 1.0)
    for _ in range(num_iterations):
        contributions = [(dst, expected[src] / out_degree[src]) for src, dst in edges]
        expected = {
            node: 0.15 + 0.85 * sum(rank for dst, rank in contributions if dst == node)
            for node in NODES
        }
    ranks = pagerank(*create_graph_dataframes(splitting, edges), num_iterations)
    assert dict(ranks.select("node", "pagerank").collect()) == pytest.approx(expected)


@pytest.mark.parametrize("name", ["town", "hub", "one-way ring"])
def test_shortest_paths(splitting, name):
    rng = Random(1)
    max_cost = 100 if name == "one-way ring" else 12
    weighted_edges = [
        (*edge, rng.choice([0.0, 0.0, 1.0, 1.0, 2.5, 4.0])) for edge in GRAPHS[name]
    ]
    null_weight_edges = [(0, 71, None), (20, -4, None)]
    trips = {tuple(rng.choices(range(-3, 90), k=2)) for _ in range(300)} | {
        (5, 5),
        (999, 999),
        (5, 999),
        (20, -4),
    }
    actual = shortest_paths(
        make_df(
            splitting,
            weighted_edges + null_weight_edges,
            "src bigint, dst bigint, metres double",
        ),
        make_df(splitting, [*trips, *trips, (None, 1)], TRIPS_SCHEMA),
        ["metres"],
        max_cost,
    ).collect()
    costs = {
        trip: compute_shortest_path_costs(weighted_edges, trip[0], max_cost).get(
            trip[1]
        )
        for trip in trips
    }
    expected = [(*trip, cost) for trip, cost in costs.items() if cost is not None]
    assert 50 < len(expected) < len(trips)
    assert sorted((row.origin, row.destination, row.cost) for row in actual) == sorted(
        expected
    )
    for row in actual:
        assert_valid_route(
            row.path, weighted_edges, (row.origin, row.destination), row.cost
        )


def test_hub_targets_do_not_become_boundary_nodes(splitting):
    node_ids = Random(0).sample(range(1, 10**9), 200)
    edges = [*zip(node_ids, node_ids[1:]), *((0, node) for node in node_ids)]
    with ScratchSpace(splitting, "test") as scratch:
        graph = PartitionedGraph(
            scratch, make_df(splitting, edges, "src bigint, dst bigint")
        )
        cell_sizes = dict(graph.edges.groupBy("cell").count().collect())
        assert (len(cell_sizes), max(cell_sizes.values())) == (7, 60)
        assert graph.borders().count() < len(node_ids) / 6


def test_shortest_paths_on_large_graph_with_hub_converge_in_few_iterations(
    spark, monkeypatch
):
    rng = Random(0)
    grid_size = 40
    iterations = []
    original_merge = paths._merged
    node_ids = rng.sample(range(1, 10**12), grid_size * grid_size)
    streets = [
        (node_ids[n], node_ids[n + step])
        for n in range(len(node_ids) - grid_size)
        for step in (1, grid_size)
    ]
    edges = [
        (*edge, rng.uniform(1, 2))
        for street in streets
        for edge in (street, street[::-1])
    ]
    edges += [
        (*edge, 20.0)
        for node in rng.sample(node_ids, 1_000)
        for edge in ((0, node), (node, 0))
    ]
    trips = [
        (origin, rng.choice(node_ids))
        for origin in rng.sample(node_ids, 4)
        for _ in range(50)
    ]

    def merge_spy(*dfs: DataFrame) -> DataFrame:
        iterations.append(len(iterations))
        return original_merge(*dfs)

    monkeypatch.setattr(paths, "_merged", merge_spy)
    session = make_session(spark, {MAX_CELL_EDGES.key: "5000"})
    input_dfs = make_df(session, edges, "src bigint, dst bigint, km double"), make_df(
        session, trips, TRIPS_SCHEMA
    )
    actual = {
        (row.origin, row.destination): row.cost
        for row in shortest_paths(*input_dfs, ["km"], 99).collect()
    }
    costs = {
        origin: compute_shortest_path_costs(edges, origin)
        for origin in {trip[0] for trip in trips}
    }
    assert actual == pytest.approx({trip: costs[trip[0]][trip[1]] for trip in trips})
    assert 1 < len(iterations) < 12


small_graphs = st.lists(
    st.tuples(st.integers(0, 11), st.integers(0, 11), st.sampled_from([0.0, 1.0, 2.5])),
    min_size=1,
)
hypothesis_settings = settings(deadline=None, database=None)


def group_nodes_by_root(nodes: np.ndarray, roots: np.ndarray) -> set[frozenset[int]]:
    return {frozenset(nodes[roots == root].tolist()) for root in roots}


@hypothesis_settings
@given(small_graphs, st.integers(0, 5))
def test_components_within_cell(edges, seed):
    src, dst, _ = map(np.array, zip(*edges))
    directed_edges = list(zip(src, dst))
    nodes = {*src, *dst}
    assert group_nodes_by_root(
        *cell_kernels.strong_roots(src, dst)
    ) == find_strongly_connected_components(nodes, directed_edges)
    bidirectional_edges = directed_edges + list(zip(dst, src))
    assert group_nodes_by_root(
        *cell_kernels.connected_roots(src, dst, seed)
    ) == find_strongly_connected_components(nodes, bidirectional_edges)


@hypothesis_settings
@given(small_graphs, st.sampled_from([0.0, 2.5, 100.0]))
def test_shortest_paths_within_cell(edges, max_cost):
    searches = cell_kernels.ShortestPathBatch(
        *map(np.array, zip(*sorted(edges))), nodes=12, count=12
    )
    indices = np.arange(12)
    for origin in (1, 0):
        searches.run(
            indices,
            np.full(12, origin),
            np.zeros(12),
            goals=indices,
            bounds=np.full(12, max_cost),
        )
        expected = compute_shortest_path_costs(edges, origin, max_cost)
        assert {
            target: cost
            for target, cost in enumerate(searches.costs.diagonal())
            if cost < np.inf
        } == expected
        reachable = np.array(list(expected))
        for target, start, path in zip(
            reachable, *searches.trace_back(reachable, reachable)
        ):
            assert_valid_route(
                [start, *path[path >= 0]], edges, (origin, target), expected[target]
            )
