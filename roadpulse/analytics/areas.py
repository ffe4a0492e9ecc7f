"""Spatial analytics: aggregate roads and readings by bounding box, and snap watch points to intersections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, when

from roadpulse.analytics.indicators import (
    congestion_aggregates,
    merged_congestion_aggregates,
)
from roadpulse.analytics.network import segments_to_edges
from roadpulse.functions import clock, geo
from roadpulse.functions.columns import evaluate_once, all_not_null
from roadpulse.operators.graphs import join_endpoint_attributes
from roadpulse.operators.lookup import LookupTable, lookup_join
from roadpulse.operators.spatial import (
    BOX_COLUMNS,
    box_contains,
    join_boxes,
    find_nearest_sites,
)

SNAP_RADIUS_M = 500


def get_roads_by_area(
    areas: DataFrame, segments: DataFrame, road_nodes: DataFrame
) -> DataFrame:
    """Return the count and total length of segments with both endpoints in an area, per area and road name."""
    node_coords = LookupTable(
        road_nodes.select(col("node_id").alias("node"), "lat", "lon"), "node"
    )
    road_name = explode(array_distinct("road_names")).alias("road_name")
    named_edges = (
        segments_to_edges(segments)
        .select("src", "dst", "length_m", road_name)
        .filter(all_not_null("road_name"))
    )
    edges_with_coords = join_endpoint_attributes(
        named_edges, node_coords, "inner"
    ).withColumnsRenamed({"src_lat": "lat", "src_lon": "lon"})
    return (
        join_boxes(edges_with_coords, areas)
        .filter(box_contains("dst_lat", "dst_lon"))
        .groupBy("area_id", "road_name")
        .agg(count("*").alias("segments"), F.sum("length_m").alias("length_m"))
    )


def aggregate_congestion_by_area(areas: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute daily congestion metrics from the readings inside each area."""
    grouped_by_point = readings.groupBy(
        "coords", "avenue", clock.utc_date("event_time").alias("event_date")
    )
    point_stats = evaluate_once(
        grouped_by_point.agg(*congestion_aggregates()), geo.parse_coords()
    )
    # Deduplicate bounding boxes so that a box shared by several users is aggregated only once.
    box_stats = (
        join_boxes(point_stats, areas.select(*BOX_COLUMNS).distinct())
        .groupBy(*BOX_COLUMNS, "event_date")
        .agg(*merged_congestion_aggregates())
    )
    return lookup_join(areas, box_stats, *BOX_COLUMNS).drop(*BOX_COLUMNS)


def snap_points_to_nodes(
    watch_points: DataFrame, road_nodes: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Return each watch point with its coordinates and the nearest intersection within ``radius_m``, if any."""
    valid_coords = {
        name: when(geo.is_valid_lat_lon(), col(name)) for name in ("lat", "lon")
    }
    points = evaluate_once(watch_points, geo.parse_coords()).withColumns(valid_coords)
    nearest_nodes = find_nearest_sites(
        points, road_nodes.select(col("node_id").alias("site"), "lat", "lon"), radius_m
    )
    snapped = lookup_join(points, nearest_nodes, "lat", "lon", how="left")
    return snapped.select(
        "avenue", "lat", "lon", col("site").alias("node_id"), "distance_m"
    )
