"""Hand-computed boundary cases at, and just beyond, the thresholds in the query definitions.

All roads have a free-flow speed of 50, so a speed of 25 gives a congestion index of exactly 50.
"""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds

from roadpulse.analytics.readings import parse_messages
from roadpulse.plans.catalog import QUERIES
from tests.helpers import START_TIME, timestamp_at, make_df, make_message, make_reading
from tests.towns import write_tables

JAM, FLOW, SECOND = 25.0, 25.5, 1 / 60


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a query runner that takes (avenue, minute, speed) readings, numbered from 0, and any other tables."""

    def run_query(
        name: str, readings: list[tuple] = (), **tables: list[tuple]
    ) -> DataFrame:
        history = [
            make_reading(reading_id, *row) for reading_id, row in enumerate(readings)
        ]
        return QUERIES[name](
            spark, write_tables(tmp_path, speed_history=history, **tables)
        )

    return run_query


def test_critical_slot_requires_majority_of_readings_jammed(run):
    half_jammed = [("Half", 0, JAM), ("Half", 15 - SECOND, FLOW)]
    separate_slots = [("Apart", 0, JAM), ("Apart", 15, FLOW)]
    majority_jammed = [("Most", 0, JAM), ("Most", 1, 0.0), ("Most", 2, FLOW)]
    across_midnight = [
        ("Longer", 0, JAM),
        ("Longer", 120 - SECOND, JAM),
        ("Longer", 120, JAM),
    ]
    actual = run(
        "critical_points",
        half_jammed + separate_slots + majority_jammed + across_midnight,
    ).collect()
    assert sorted((row.event_date.day, *row[1:]) for row in actual) == [
        (28, 1, "Longer", 2, 2, 2, 50),
        (28, 2, "Most", 1, 2, 3, 100),
        (28, 3, "Apart", 1, 1, 2, 50),
        (29, 1, "Longer", 1, 1, 1, 50),
    ]


def test_critical_points_returns_top_ten_with_ties_in_code_point_order(run):
    actual = (
        run("critical_points", [(name, 0, JAM) for name in "aJIHGFEDCBA"])
        .orderBy("position")
        .collect()
    )
    assert "".join(row.avenue for row in actual) == "ABCDEFGHIJ"


def test_jam_episode_spans_null_speeds_and_gaps_up_to_ten_minutes(run):
    minutes = [0, 5, 10, 20 + SECOND, 21, 21]
    speeds = [JAM, None, 10.0, JAM, FLOW, JAM]
    episodes_df = run("jam_episodes", [("A", *pair) for pair in zip(minutes, speeds)])
    actual_df = episodes_df.drop("avenue", "started_at", "ended_at")
    assert sorted(actual_df.collect()) == [
        (0, 2, 80, 10),
        (3, 1, 50, 25),
        (5, 1, 50, 25),
    ]


def test_jam_propagation_requires_positive_delay_up_to_fifteen_minutes(run):
    # Map each avenue to (minute of its last uncongested reading, minute of its jammed reading).
    times = {
        "From": (-10, 0),
        "AtOnce": (-1, 0),
        "Soon": (0, SECOND),
        "Last": (9, 15),
        "Late": (9, 15 + SECOND),
    }
    times["AfterGap"] = (0, 10 + SECOND)
    readings = [
        (name, *pair)
        for name, minutes in times.items()
        for pair in zip(minutes, (FLOW, JAM))
    ]
    actual = run(
        "jam_propagation", readings, avenue_links=[("From", name) for name in times]
    ).collect()
    delays = {row.dst: row.mean_delay_seconds for row in actual}
    assert delays == {
        "AtOnce": None,
        "Soon": 1,
        "Last": 900,
        "Late": None,
        "AfterGap": None,
    }


def test_speed_is_forward_filled_up_to_three_slots(run):
    grid_df = run(
        "regular_speed_grid",
        [("A", 0, 10.0), ("A", 5 - SECOND, 20.0), ("A", 5, 40.0), ("A", 30, 50.0)],
    )
    minute = (unix_seconds("slot_start") - START_TIME.timestamp()) / 60
    assert sorted(grid_df.select(minute, "readings", "speed", "carried").collect()) == [
        (0, 2, 15, False),
        (5, 1, 40, False),
        *((start, 0, 40, True) for start in (10, 15, 20)),
        (30, 1, 50, False),
        *((start, 0, 50, True) for start in (35, 40, 45)),
    ]


def get_ranked_routes(
    run, input_paths: list[str], speeds: dict[str, float]
) -> dict[str, list[str]]:
    """Return the ranked routes per source-destination pair. Paths are strings with one letter per avenue."""
    links = [link for path in input_paths for link in zip(path, path[1:])]
    routes_df = run(
        "alternative_routes",
        [(name, 0, speed) for name, speed in speeds.items()],
        avenue_links=links,
    )
    routes = {}
    for row in sorted(routes_df.collect()):
        routes.setdefault(row.src + row.dst, []).append("".join(row.route))
    return routes


def test_routes_tie_at_six_decimals_and_have_at_most_four_links(run):
    # A costs 0.0000002, which rounds to zero, and B costs 0.000002.
    speeds = {"A": 50 - 1e-7, "B": 50 - 1e-6, "C": 90.0}
    routes = get_ranked_routes(
        run, ["SAT", "SBT", "SCT", "SDET", "SFGHT", "TUS"], speeds
    )
    assert routes["ST"] == ["SAT", "SCT", "SDET"]
    assert routes["FU"] == ["FGHTU"] and "FS" not in routes and "SS" not in routes


def test_hub_and_spoke_routes_match_brute_force(run):
    spokes = "abcdefghi"
    input_paths = [f"{hub}{spoke}{hub}" for hub in "XY" for spoke in spokes] + [spokes]
    costs = dict(zip(spokes + "XY", [2e-7, 0, 0, 0, 0, 0, 0, 50, 75, 0, 25]))
    paths, expected = list(costs), {}
    for _ in range(4):
        extended_paths = (path + node for path in paths for node in costs.keys() - path)
        paths = [
            path
            for path in extended_paths
            if any(path[-2:] in input_path for input_path in input_paths)
        ]
        for path in paths:
            cost = round(sum(map(costs.get, path[1:])), 6)
            expected.setdefault(path[0] + path[-1], []).append((cost, len(path), path))
    actual = get_ranked_routes(
        run, input_paths, {name: 50 - cost / 2 for name, cost in costs.items()}
    )
    assert actual == {
        endpoints: [path for *_, path in sorted(candidates)[:3]]
        for endpoints, candidates in expected.items()
    }


def test_drops_duplicates_within_one_day_of_previous_occurrence(run):
    minutes_per_day = 24 * 60
    arrivals = [0, minutes_per_day, 2 * minutes_per_day, 3 * minutes_per_day + SECOND]
    duplicates = [
        make_message(message_id, "A", 0, arrival=arrival)
        for message_id, arrival in enumerate(arrivals)
    ]
    deduped_df = run(
        "resend_filter_stream",
        reading_messages=[*duplicates, make_message(9, "A", 0, speed=41, arrival=1)],
    )
    assert sorted(row.message_id for row in deduped_df.collect()) == [0, 3, 9]


def test_payload_with_injected_end_marker_is_malformed(spark):
    # The payload is crafted to mimic the framing that the parser adds.
    crafted_df = make_df(
        spark,
        [(1, timestamp_at(0), b'{"avenue":"a"},{"_end_of_text":0}] junk')],
        "reading_messages",
    )
    assert parse_messages(crafted_df).select("avenue", "well_formed").first() == (
        None,
        False,
    )
