"""Tests for routing efficiency on synthetic road networks, checking that optimizations preserve results."""

from __future__ import annotations

import math
from random import Random

import pytest
from roadpulse.operators import paths
from roadpulse.settings import MAX_CELL_EDGES
from tests.helpers import make_df


def generate_town_roads(num_towns: int, grid_size: int) -> list[tuple[int, int, str]]:
    """Generate town grids with one street per row and column, connected at their first nodes by a motorway tree."""
    roads, nodes_per_town = [], grid_size * grid_size
    for node in range(num_towns * nodes_per_town):
        town, (row, column) = node // nodes_per_town, divmod(
            node % nodes_per_town, grid_size
        )
        roads += [(node - 1, node, f"row {town} {row}")] * (column > 0)
        roads += [(node - grid_size, node, f"column {town} {column}")] * (row > 0)
    return roads + [
        ((town - 1) // 2 * nodes_per_town, town * nodes_per_town, f"motorway {town}")
        for town in range(1, num_towns)
    ]


def roads_to_segments(
    roads: list[tuple[int, int, str]], one_way_fraction: float = 0.0
) -> list[tuple]:
    rng = Random(0)
    edges = [
        (*edge, name)
        for u, v, name in roads
        for edge in [(u, v), (v, u)][rng.random() < one_way_fraction :]
    ]
    return [
        (segment_id, u, v, [name], None, 50, rng.uniform(50, 150))
        for segment_id, (u, v, name) in enumerate(edges)
    ]


def generate_trips(count: int, num_nodes: int) -> list[tuple[int, int, int]]:
    return [
        (trip_id, *Random(trip_id).sample(range(num_nodes), 2))
        for trip_id in range(count)
    ]


@pytest.mark.parametrize("keep_paths", [True, False])
def test_python_worker_receives_no_null_arrays_in_labels_or_edges(
    splitting, monkeypatch, keep_paths
):
    null_count = splitting.sparkContext.accumulator(0)
    original_visit = paths._visit

    def visit_and_count_nulls(labels, edges):
        null_count.add(labels["path"].null_count + edges["groups"].null_count)
        return original_visit(labels, edges)

    monkeypatch.setattr(paths, "_visit", visit_and_count_nulls)
    edges_df = splitting.range(70).selectExpr("id AS src", "id + 1 AS dst", "1D AS km")
    trips_df = make_df(splitting, [(0, 70)], "origin bigint, destination bigint")
    (route,) = paths.shortest_paths(
        edges_df, trips_df, ["km"], 100, keep_paths
    ).collect()
    assert (route.cost, route.path) == (70, list(range(71)) if keep_paths else None)
    assert null_count.value == 0
