"""Geospatial query plans: bounding box queries and snapping watch points to the road graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import areas
from roadpulse.plans.inputs import POSITION_SQL, READINGS_SQL, load_readings
from roadpulse.sources.dataset import load


def bounding_box_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's segment count and total length within each bounding box."""
    tables = (
        load(spark, data_dir, name)
        for name in ("watch_areas", "road_segments", "road_nodes")
    )
    return areas.get_roads_by_area(*tables)


BOUNDING_BOX_ROADS_SQL = """
WITH inside AS (
    SELECT area_id, node_id
    FROM watch_areas JOIN road_nodes ON lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon)
SELECT a.area_id, road_name, count(*) AS segments, sum(length_m) AS length_m
FROM (SELECT *, unnest(list_distinct(road_names)) AS road_name FROM road_segments)
JOIN inside a ON a.node_id = u JOIN inside b ON b.node_id = v AND b.area_id = a.area_id
WHERE road_name IS NOT NULL GROUP BY ALL"""


def bounding_box_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily congestion over all readings within each bounding box."""
    return areas.aggregate_congestion_by_area(
        load(spark, data_dir, "watch_areas"), load_readings(spark, data_dir)
    )


BOUNDING_BOX_CONGESTION_SQL = f"""
WITH {READINGS_SQL}
SELECT area_id, event_time::DATE AS event_date, count(*) AS readings, count(DISTINCT avenue) AS avenues,
       count(*) FILTER (congestion_index >= 50) AS jam_readings, avg(congestion_index) AS mean_congestion
FROM (SELECT *, {POSITION_SQL} FROM readings)
JOIN watch_areas ON lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon
GROUP BY ALL"""


def point_nearest_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each watch point to the nearest road graph intersection within 500 m."""
    return areas.snap_points_to_nodes(
        load(spark, data_dir, "watch_points"), load(spark, data_dir, "road_nodes")
    )


POINT_NEAREST_INTERSECTION_SQL = f"""
WITH points AS (
    SELECT * FROM (SELECT avenue, {POSITION_SQL} FROM watch_points) WHERE abs(lat) <= 90 AND abs(lon) <= 180),
distances AS (
    SELECT avenue, node_id, 2 * 6371000 * asin(sqrt(least(1, sin(radians(n.lat - p.lat) / 2) ** 2
        + cos(radians(p.lat)) * cos(radians(n.lat)) * sin(radians(n.lon - p.lon) / 2) ** 2))) AS distance_m
    FROM points p JOIN road_nodes n ON n.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01),
closest AS (
    SELECT * FROM distances WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY avenue ORDER BY round(distance_m, 6), node_id) = 1)
SELECT avenue, lat, lon, node_id, distance_m
FROM watch_points LEFT JOIN points USING (avenue) LEFT JOIN closest USING (avenue)"""
