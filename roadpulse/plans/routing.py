"""Query plans for travel times and routes at the latest measured speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import routing, streets
from roadpulse.plans.inputs import (
    LINKS_SQL,
    READINGS_SQL,
    STREETS_SQL,
    load_readings,
    street_key_sql,
)
from roadpulse.sources.dataset import load

_TRIP_TABLES = ("trip_requests", "road_segments", "speed_history")


def _latest_segment_readings_sql(condition: str) -> str:
    """Build the ``measured`` CTE: each segment with the latest reading on its streets that meets ``condition``."""
    return f"""{STREETS_SQL},
latest AS (
    SELECT *, {street_key_sql("avenue")} AS street_key FROM speed_history
    WHERE event_time IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY street_key ORDER BY event_time DESC, reading_id DESC) = 1),
measured AS (
    SELECT s.*, reading_id, current_speed, free_flow_speed, if(max_kmh > 0, max_kmh, 30) AS posted
    FROM road_segments s LEFT JOIN (FROM carried JOIN latest USING (street_key)) USING (segment_id)
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY event_time DESC, reading_id DESC) = 1)"""


def _distances_sql(name: str, edge_condition: str) -> str:
    return f"""{name}(origin, node, metres) USING KEY (origin, node) AS (
    SELECT DISTINCT origin_node, origin_node, 0::DOUBLE FROM trip_requests WHERE origin_node IS NOT NULL
    UNION ALL
    SELECT d.origin, v, min(d.metres + length_m)
    FROM {name} d JOIN measured ON u = d.node AND {edge_condition}
    LEFT JOIN recurring.{name} known ON known.origin = d.origin AND known.node = v
    WHERE d.metres + length_m <= 10000 AND d.metres + length_m < coalesce(known.metres, 10001)
    GROUP BY d.origin, v)"""


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current travel time and delay for each road segment."""
    travel_times = streets.with_travel_times(
        load(spark, data_dir, "road_segments"), load(spark, data_dir, "speed_history")
    )
    return travel_times.select(
        "segment_id", "reading_id", "speed_kmh", "travel_seconds", "delay_seconds"
    )


SEGMENT_TRAVEL_TIMES_SQL = f"""
WITH {_latest_segment_readings_sql("current_speed > 0")}
SELECT segment_id, reading_id, coalesce(current_speed, posted) AS speed_kmh,
       length_m * 3.6 / speed_kmh AS travel_seconds,
       if(speed_kmh < posted, travel_seconds - length_m * 3.6 / posted, 0) AS delay_seconds
FROM measured"""


def alternative_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three least congested routes of at most four hops between each pair of avenues."""
    return routing.least_congested(
        load_readings(spark, data_dir), load(spark, data_dir, "avenue_links")
    )


ALTERNATIVE_ROUTES_SQL = f"""
WITH RECURSIVE {READINGS_SQL}, {LINKS_SQL},
costs AS (SELECT avenue, arg_max(congestion_index, (event_time, reading_id)) AS c FROM readings GROUP BY ALL),
routes(src, dst, route, hops, congestion_cost) AS (
    SELECT DISTINCT src, src, [src], 0, 0::DOUBLE FROM links
    UNION ALL
    SELECT r.src, l.dst, list_append(route, l.dst), hops + 1, congestion_cost + greatest(coalesce(c, 0), 0)
    FROM routes r JOIN links l ON r.dst = l.src LEFT JOIN costs ON avenue = l.dst
    WHERE hops < 4 AND NOT list_contains(route, l.dst))
SELECT src, dst, (row_number() OVER w)::INT AS route_rank, route, hops, congestion_cost
FROM routes WHERE hops > 0
WINDOW w AS (PARTITION BY src, dst ORDER BY round(congestion_cost, 6), hops, route) QUALIFY route_rank <= 3"""


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest route for each trip request, up to a travel time of 20 minutes."""
    return routing.fastest(*(load(spark, data_dir, name) for name in _TRIP_TABLES))


def jam_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra distance needed to avoid all jammed streets for each trip of up to 10 km."""
    return routing.detours(*(load(spark, data_dir, name) for name in _TRIP_TABLES))


JAM_DETOURS_SQL = f"""
WITH RECURSIVE {_latest_segment_readings_sql("current_speed IS NOT NULL AND free_flow_speed > 0")},
{_distances_sql("direct", "true")},
{_distances_sql("clear", "coalesce(current_speed > free_flow_speed / 2, true)")}
SELECT request_id, d.metres AS direct_m, c.metres AS clear_m, c.metres - d.metres AS extra_m
FROM trip_requests
LEFT JOIN direct d ON d.origin = origin_node AND d.node = destination_node
LEFT JOIN clear c ON c.origin = origin_node AND c.node = destination_node"""


def street_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requested trips that each street's closure would block or lengthen, to help plan road works."""
    return routing.closure_impact(
        load(spark, data_dir, "trip_requests"), load(spark, data_dir, "road_segments")
    )
