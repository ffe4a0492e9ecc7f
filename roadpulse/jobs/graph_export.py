"""Export selected roads as a graph: vertex and edge tables, plus JSON adjacency lists."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import network
from roadpulse.sources.table import store


class RoadGraph(NamedTuple):
    vertices: DataFrame
    edges: DataFrame
    adjacency: DataFrame


def export_graph(
    segments: DataFrame, road_nodes: DataFrame, selected_roads: DataFrame, path: str
) -> None:
    """Write the graph under ``path``, overwriting any previous export."""
    edges = store(
        network.select_edges_by_road_name(segments, selected_roads), f"{path}/edges"
    )
    store(network.vertices(edges, road_nodes).select("id"), f"{path}/vertices")
    network.build_adjacency_lists(edges).write.mode("overwrite").json(
        f"{path}/adjacency"
    )


def load_graph(spark: SparkSession, path: str) -> RoadGraph:
    return RoadGraph(
        spark.read.schema("id bigint").parquet(f"{path}/vertices"),
        spark.read.schema("src bigint, dst bigint").parquet(f"{path}/edges"),
        spark.read.schema("src bigint, neighbors array<bigint>").json(
            f"{path}/adjacency"
        ),
    )
