"""Test queries with approximate or non-unique results against brute-force references."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from roadpulse.analytics.indicators import estimate_jammed_avenue_counts
from roadpulse.plans import indicators, network, routing
from roadpulse.plans.inputs import READINGS_SQL, STREETS_SQL
from tests.brute_force import (
    assert_valid_route,
    compute_shortest_path_costs,
    solve_exact_pagerank,
)
from tests.comparison import to_sorted_rows, run_sql


@pytest.fixture(
    params=[("splitting", "odd_town"), ("spark", "medium_data")],
    ids=["odd rows", "sample data"],
)
def case(request):
    """Return a Spark session and a directory of input tables."""
    return tuple(map(request.getfixturevalue, request.param))


def test_approx_percentiles_are_within_rank_tolerance(case):
    speeds_sql = """
        SELECT avenue, list(current_speed ORDER BY current_speed) AS speeds
        FROM speed_history WHERE avenue IS NOT NULL AND current_speed IS NOT NULL GROUP BY avenue"""
    speeds_by_avenue = dict(to_sorted_rows(run_sql(case[1], speeds_sql)))
    actual = indicators.speed_percentiles_approx(*case).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (avenue, len(speeds)) for avenue, speeds in speeds_by_avenue.items()
    )
    for avenue, count, *estimates in actual:
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in speeds_by_avenue[avenue][min_rank - 1 : max_rank]


def test_approx_avenue_counts_are_within_tolerance(case):
    exact_counts_sql = f"""
        WITH {READINGS_SQL}, dated AS (SELECT *, event_time::DATE AS event_date FROM readings)
        SELECT event_date, count(*) AS readings, count(DISTINCT avenue) AS reporting,
               count(DISTINCT avenue) FILTER (congestion_index >= 50) AS jammed,
               (SELECT count(DISTINCT avenue) FROM dated o
                WHERE o.congestion_index >= 50 AND d.event_date - o.event_date BETWEEN 0 AND 6) AS jammed_7d
        FROM dated d GROUP BY event_date"""
    actual = sorted(indicators.jammed_avenue_counts_approx(*case).collect())
    for row, expected in zip(
        actual, sorted(to_sorted_rows(run_sql(case[1], exact_counts_sql))), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_avenue_counts_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    readings_df = spark.range(400_000).selectExpr(
        "string(id) AS avenue",
        "timestamp_seconds(id % 2 * 86400) AS event_time",
        "id % 100 AS congestion_index",
    )
    last_day = max(estimate_jammed_avenue_counts(readings_df).collect())
    assert last_day[1:] == pytest.approx((200_000, 200_000, 100_000, 200_000), rel=0.03)


def test_intersection_pagerank_matches_exact_solution(case):
    edges = to_sorted_rows(run_sql(case[1], "SELECT u, v FROM road_segments"))
    nodes = run_sql(case[1], "SELECT node_id FROM road_nodes")["node_id"].to_pylist()
    actual = network.intersection_pagerank(*case).collect()
    expected = solve_exact_pagerank(nodes, edges)
    out_degree = Counter(src for src, _ in edges)
    assert sorted(row[:2] for row in actual) == sorted(
        (node, out_degree[node]) for node in expected
    )
    assert {row.node_id: row.pagerank for row in actual} == pytest.approx(
        expected, rel=1e-3
    )


def test_fastest_routes_match_shortest_path_costs(case):
    travel_times_sql = f"SELECT u, v, travel_seconds FROM ({routing.SEGMENT_TRAVEL_TIMES_SQL}) NATURAL JOIN road_segments"
    edges = to_sorted_rows(run_sql(case[1], travel_times_sql))
    trips = sorted(to_sorted_rows(run_sql(case[1], "FROM trip_requests")))
    actual = sorted(routing.fastest_routes(*case).collect())
    assert sum(row.route is not None for row in actual) > len(trips) / 2
    for (request_id, origin, destination), row in zip(trips, actual, strict=True):
        expected_seconds = (
            None
            if origin is None
            else compute_shortest_path_costs(edges, origin, 1_200).get(destination)
        )
        assert row[:2] == (request_id, pytest.approx(expected_seconds))
        if expected_seconds is None:
            assert row.route is None
        else:
            assert_valid_route(
                row.route, edges, (origin, destination), expected_seconds
            )


@pytest.mark.parametrize(
    ("session", "data"), [("splitting", "odd_town"), ("spark", "small_data")]
)
def test_street_closure_impact_matches_brute_force(request, session, data):
    spark, data_dir = map(request.getfixturevalue, (session, data))
    street_segments_sql = f"WITH {STREETS_SQL} SELECT street_key, list(segment_id) FROM carried GROUP BY ALL"
    segments = to_sorted_rows(
        run_sql(data_dir, "SELECT segment_id, u, v, length_m FROM road_segments")
    )
    trips = to_sorted_rows(
        run_sql(data_dir, "FROM trip_requests WHERE origin_node != destination_node")
    )

    def compute_trip_distances(closed_ids: list[int]) -> list[float]:
        edges = [edge for segment_id, *edge in segments if segment_id not in closed_ids]
        return [
            compute_shortest_path_costs(edges, origin).get(destination, math.inf)
            for _, origin, destination in trips
        ]

    expected = []
    baseline = compute_trip_distances([])
    for street, closed_ids in sorted(
        to_sorted_rows(run_sql(data_dir, street_segments_sql))
    ):
        distance_deltas = [
            after - before
            for before, after in zip(baseline, compute_trip_distances(closed_ids))
            if before < math.inf
        ]
        detours = [delta for delta in distance_deltas if 0.001 < delta < math.inf]
        expected.append(
            (
                street,
                distance_deltas.count(math.inf),
                len(detours),
                pytest.approx(sum(detours)),
            )
        )
    assert [
        tuple(row)
        for row in sorted(routing.street_closure_impact(spark, data_dir).collect())
    ] == expected
    assert any(row[2] for row in expected)
