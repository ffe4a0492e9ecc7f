"""Graph analytics on the road network, with intersections as nodes and segments as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    sort_array,
)

from roadpulse.functions import geo
from roadpulse.operators.cells import HUB_DEGREE
from roadpulse.operators.components import (
    connected_components,
    strongly_connected_components,
)
from roadpulse.operators.graphs import compute_degrees, join_endpoint_attributes
from roadpulse.operators.lookup import LookupTable, lookup_join
from roadpulse.operators.pagerank import run_pagerank_until_convergence
from roadpulse.workspace import checkpoint


def segments_to_edges(segments: DataFrame) -> DataFrame:
    """Rename the segment endpoint columns to ``src`` and ``dst``."""
    return segments.withColumnsRenamed({"u": "src", "v": "dst"})


def get_all_nodes(road_nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the distinct ``node`` IDs from ``road_nodes`` and all segment endpoints."""
    endpoints = segments.select(explode(array("u", "v")).alias("node"))
    return endpoints.union(road_nodes.select("node_id")).distinct()


def with_spatial_sort_key(edges: DataFrame, road_nodes: DataFrame) -> DataFrame:
    """Add ``place``, a Z-order sort key that co-locates nearby edges. It only affects performance.

    Edges use their source node's key. Edges leaving a hub (a high out-degree node) use the destination's instead,
    so that only the hub is shared across spatial partitions, rather than all of its neighbors.
    """
    hubs = (
        edges.groupBy(col("src").alias("node"))
        .count()
        .filter(col("count") > HUB_DEGREE)
    )
    node_sort_keys = (
        road_nodes.select("node_id", geo.z_order())
        .toDF("node", "place")
        .join(hubs, "node", "left_anti")
    )
    keyed_edges = join_endpoint_attributes(edges, LookupTable(node_sort_keys, "node"))
    return keyed_edges.select(
        *edges.columns, coalesce("src_place", "dst_place").alias("place")
    )


def select_edges_by_road_name(
    segments: DataFrame, target_roads: DataFrame
) -> DataFrame:
    """Return one edge (``src``, ``dst``) per segment with an exact road name match in ``target_roads``."""
    named_edges = segments_to_edges(segments).select(
        "segment_id", "src", "dst", explode("road_names").alias("road_name")
    )
    matched_edges = lookup_join(
        named_edges, target_roads.distinct(), "road_name", how="left_semi"
    )
    return matched_edges.drop("road_name").distinct().select("src", "dst")


def vertices(edges: DataFrame, road_nodes: DataFrame) -> DataFrame:
    """Return the ``road_nodes`` that are an endpoint of any edge, with their coordinates and degrees."""
    node_coords = road_nodes.select(col("node_id").alias("node"), "lat", "lon")
    return node_coords.join(compute_degrees(edges), "node").withColumnRenamed(
        "node", "id"
    )


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return the ``neighbors`` of each ``src`` in ascending order; parallel edges produce duplicate entries."""
    return edges.groupBy("src").agg(sort_array(collect_list("dst")).alias("neighbors"))


def compute_node_centrality(road_nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the converged PageRank of every intersection, normalized to a mean of 1."""
    ranks = run_pagerank_until_convergence(
        road_nodes.select(col("node_id").alias("node")), segments_to_edges(segments)
    )
    return ranks.select(col("node").alias("node_id"), "out_degree", "pagerank")


def find_weak_components(road_nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each node to its weakly connected component (ignoring edge direction)."""
    edges = with_spatial_sort_key(
        segments_to_edges(segments).select("src", "dst"), road_nodes
    )
    return _label_components(
        connected_components(get_all_nodes(road_nodes, segments), edges)
    ).drop("component")


def find_strong_components(road_nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each node to its strongly connected component.

    ``is_trap`` flags sink components, which have incoming edges but no outgoing edges.
    """
    edges = segments_to_edges(segments).select("src", "dst")
    node_components = strongly_connected_components(
        get_all_nodes(road_nodes, segments), with_spatial_sort_key(edges, road_nodes)
    )
    component_lookup = LookupTable(node_components, "node")
    edges_with_src_component = component_lookup.join(edges.toDF("node", "dst")).select(
        col("component").alias("origin"), "dst"
    )
    component_edges = (
        component_lookup.join(edges_with_src_component.toDF("origin", "node"))
        .select("origin", "component")
        .toDF("src", "dst")
    )
    sink_flags = compute_degrees(
        component_edges.filter(col("src") != col("dst"))
    ).select(col("node").alias("component"), (col("out_degree") == 0).alias("is_trap"))
    flagged = lookup_join(
        _label_components(node_components), sink_flags, "component", how="left"
    )
    return flagged.fillna(False, ["is_trap"]).drop("component")


def _label_components(node_components: DataFrame) -> DataFrame:
    """Add ``component_id`` (the component's minimum node ID) and ``component_size``."""
    node_components = checkpoint(node_components.withColumnRenamed("node", "node_id"))
    component_stats = node_components.groupBy("component").agg(
        F.min("node_id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(node_components, component_stats, "component")
