"""Helpers shared by the graph operators. A graph is a DataFrame of directed edges (``src``, ``dst``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, posexplode

from roadpulse.operators.lookup import LookupTable


def compute_degrees(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Compute ``out_degree`` and ``in_degree`` for every ``node`` in ``edges`` or ``nodes``."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("side", "node"))
    if nodes is not None:
        endpoints = endpoints.unionByName(
            nodes.select("node"), allowMissingColumns=True
        )
    return endpoints.groupBy("node").agg(
        count_if(col("side") == 0).alias("out_degree"),
        count_if(col("side") == 1).alias("in_degree"),
    )


def join_endpoint_attributes(
    edges: DataFrame, node_lookup: LookupTable, how: str = "left"
) -> DataFrame:
    """Join the columns of ``node_lookup`` to both endpoints, as ``src_<column>`` and ``dst_<column>``."""
    attribute_cols = node_lookup.table.drop("node").columns
    for endpoint in ("src", "dst"):
        joined = node_lookup.join(edges.withColumn("node", col(endpoint)), how)
        edges = joined.withColumnsRenamed(
            {name: f"{endpoint}_{name}" for name in attribute_cols}
        ).drop("node")
    return edges
