"""Graph partitioning into bounded-size cells, for algorithms that process a whole cell per iteration."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from roadpulse import settings
from roadpulse.operators.batches import rebatch
from roadpulse.operators.cell_kernels import order_nodes_by_locality
from roadpulse.operators.graphs import join_endpoint_attributes
from roadpulse.operators.lookup import LookupTable, lookup_join
from roadpulse.operators.ranking import add_global_row_number
from roadpulse.workspace import ScratchSpace

# Nodes with more neighbours than this are hubs. Clustering ignores them, as sharing a hub does not imply locality.
HUB_DEGREE = 32


class PartitionedGraph:
    """Partitions edges (``src``, ``dst``) into cells of well-connected nodes, using only the graph topology.

    ``edges`` has the input columns plus ``cell`` and ``leads_out``, which is true if ``dst`` has outgoing edges in
    another cell. ``entrances`` maps each ``node`` to the cells that hold its outgoing edges. Input that already has
    a ``cell`` column is not repartitioned: each cell is treated as an independent graph, with ``leads_out`` false.
    """

    def __init__(self, scratch: ScratchSpace, edges: DataFrame):
        max_cell_edges = settings.MAX_CELL_EDGES.of(edges.sparkSession)
        edges, self.edge_count = scratch.store_and_count(edges)
        if "cell" in edges.columns:
            self.edges = edges.withColumn("leads_out", lit(False))
        elif self.edge_count <= max_cell_edges:
            self.edges = edges.withColumns({"cell": lit(0), "leads_out": lit(False)})
        else:
            keyed = join_endpoint_attributes(
                edges, LookupTable(compute_locality_keys(scratch, edges), "node")
            )
            numbered = add_global_row_number(
                keyed,
                [coalesce("src_place", "dst_place"), "src", "dst"],
                "number",
                start=0,
            )
            partitioned = numbered.select(
                *edges.columns, expr(f"int(number div {max_cell_edges}) AS cell")
            )
            dst_cells = (
                partitioned.groupBy("src")
                .agg(F.min("cell"), F.max("cell"))
                .toDF("dst", "first_cell", "last_cell")
            )
            leads_out = expr(
                "coalesce(first_cell != cell OR last_cell != cell, false) AS leads_out"
            )
            self.edges = scratch.store(
                lookup_join(partitioned, dst_cells, "dst", how="left").select(
                    *partitioned.columns, leads_out
                )
            )
        self.entrances = self.edges.select(col("src").alias("node"), "cell").distinct()

    def borders(self) -> DataFrame:
        """Return the ``entrances`` rows for border nodes, the destinations of ``leads_out`` edges."""
        border_nodes = (
            self.edges.filter("leads_out").select(col("dst").alias("node")).distinct()
        )
        return self.entrances.join(border_nodes, "node", "left_semi")


def compute_locality_keys(scratch: ScratchSpace, edges: DataFrame) -> DataFrame:
    """Compute a sort key, ``place``, for each non-hub ``node`` so that well-connected nodes sort together.

    The graph is coarsened by assigning each node to the lowest-hashed node in its neighbourhood, repeating on the
    clusters until their links fit in one task for ordering. The key lists a node's clusters from coarsest to finest.
    """
    max_cell_edges = settings.MAX_CELL_EDGES.of(edges.sparkSession)
    links = scratch.store(_links(edges.withColumn("links", lit(1)), "src", "dst"))
    hubs = (
        _symmetrize_links(links)
        .groupBy("node")
        .count()
        .filter(col("count") > HUB_DEGREE)
    )
    non_hub_links = join_endpoint_attributes(links, LookupTable(hubs, "node")).filter(
        "src_count IS NULL AND dst_count IS NULL"
    )
    (links, link_count), levels = (
        scratch.store_and_count(non_hub_links.select(links.columns)),
        [],
    )
    while link_count > max_cell_edges:
        candidates = _symmetrize_links(links).select(
            "node", explode(array("node", "other")).alias("other")
        )
        cluster_id = min_by("other", xxhash64("other", lit(len(levels)))).alias(
            "cluster"
        )
        levels.append(LookupTable(candidates.groupBy("node").agg(cluster_id), "node"))
        links, link_count = scratch.store_and_count(
            _links(
                join_endpoint_attributes(links, levels[-1]),
                "src_cluster",
                "dst_cluster",
            )
        )

    def rank_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for coarse_links in rebatch(batches, max_cell_edges):
            nodes = order_nodes_by_locality(
                *(column.to_numpy() for column in coarse_links.columns)
            )
            yield pa.record_batch({"node": nodes, "rank": range(len(nodes))})

    locality_keys = (
        links.coalesce(1)
        .mapInArrow(rank_nodes, "node long, rank long")
        .selectExpr("node", "array(rank) AS place")
    )
    for level in reversed(levels):
        joined = lookup_join(
            level.table, locality_keys.toDF("cluster", "place"), "cluster", how="left"
        )
        locality_keys = joined.selectExpr(
            "node", "coalesce(place, array(-1L)) || array(cluster) AS place"
        )
    return locality_keys


def _links(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Sum ``links`` for each unordered pair of endpoints, excluding self-loops."""
    endpoints = least(src_col, dst_col).alias("src"), greatest(src_col, dst_col).alias(
        "dst"
    )
    return (
        edges.filter(col(src_col) != col(dst_col))
        .groupBy(*endpoints)
        .agg(F.sum("links").alias("links"))
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
