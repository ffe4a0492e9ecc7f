"""Shortest paths with no cost limit, decomposed into legs so that a search need not traverse the whole graph.

A *pendant subgraph* (``pocket``), such as a dead end, an estate or a town, is connected to the rest of the graph by
a single articulation point (``gate``). A shortest path only enters one if it contains an endpoint of the path. A trip
therefore decomposes into legs between articulation points, each within one pendant subgraph or the remaining *core*,
regardless of closures. Common legs are shared between trips, and closing an edge only affects the leg that uses it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    explode,
    expr,
    size,
)

from roadpulse import settings
from roadpulse.operators.cell_kernels import find_pendant_subgraphs
from roadpulse.operators.cells import PartitionedGraph
from roadpulse.operators.graphs import join_endpoint_attributes
from roadpulse.operators.lookup import LookupTable, lookup_join
from roadpulse.operators.paths import Router
from roadpulse.workspace import ScratchSpace

_MIN_PENDANT_NODES = 64
# Repartition and rescan the core as long as each pass shrinks it to at most this fraction of its edges.
_MIN_PENDANT_FRACTION = 0.5
_PENDANT_SCHEMA = (
    "pocket bigint, gate bigint, pockets array<bigint>, gates array<bigint>"
)


class LegRouter:
    """Routes legs over ``edges`` and ``weights`` with one ``Router`` for pendant subgraphs and one for the core."""

    def __init__(self, scratch: ScratchSpace, edges: DataFrame, weights: Sequence[str]):
        self._scratch, self._levels = scratch, []
        core, is_shrinking = edges, True
        while is_shrinking:
            graph = PartitionedGraph(scratch, core)
            marked = scratch.store(
                _mark_pendant_subgraphs(graph.edges.drop("leads_out"))
            )
            self._levels.append(marked.filter("pocket IS NOT NULL"))
            core = marked.filter("pocket IS NULL").select(edges.columns)
            core_count = core.count()
            is_shrinking = 0 < core_count <= _MIN_PENDANT_FRACTION * graph.edge_count
        pendant_edges = reduce(DataFrame.union, self._levels).select(
            *edges.columns, col("pocket").alias("cell")
        )
        self._in_pockets = Router(scratch, pendant_edges, weights)
        self._in_core = Router(scratch, core, weights) if core_count else None

    def legs(self, trips: DataFrame) -> DataFrame:
        """Explode trips into legs, each with an ``origin``, ``destination`` and ``pocket`` (null for the core).

        Other trip columns are preserved. A trip has a path if all its legs do, and its cost is the sum of theirs.
        """
        other_cols = trips.drop("origin", "destination").columns
        trips = trips.withColumnsRenamed({"origin": "src", "destination": "dst"})
        endpoints = trips.select(explode(array("src", "dst")).alias("node")).distinct()
        # A trip exits the subgraphs that contain only its origin, then enters those that contain only its destination.
        up = "slice(src_{0}, 1, size(src_{0}) - shared)"
        down = "reverse(slice(dst_{0}, 1, size(dst_{0}) - shared))"
        common_ancestor = "array(get(src_pockets, size(src_pockets) - shared))"
        legs_sql = "transform(crossed, (pocket, i) -> struct(stops[i] AS origin, stops[i + 1] AS destination, pocket))"
        return (
            join_endpoint_attributes(
                trips, LookupTable(self._with_way_out(endpoints), "node")
            )
            .withColumn("shared", size(array_intersect("src_pockets", "dst_pockets")))
            .withColumn(
                "stops",
                expr(
                    f"array(src) || {up.format('gates')} || {down.format('gates')} || array(dst)"
                ),
            )
            .withColumn(
                "crossed",
                expr(
                    f"{up.format('pockets')} || {common_ancestor} || {down.format('pockets')}"
                ),
            )
            .selectExpr(*other_cols, f"inline({legs_sql})")
            .filter("origin != destination")
        )

    def search(self, legs: DataFrame, keep_paths: bool = True) -> DataFrame:
        """Run ``Router.search`` on ``legs`` with no cost limit."""
        pendant_paths = self._in_pockets.search(
            legs.withColumnRenamed("pocket", "cell"), math.inf, keep_paths
        )
        if self._in_core is None:
            return pendant_paths
        return pendant_paths.union(
            self._in_core.search(legs.filter("pocket IS NULL"), math.inf, keep_paths)
        )

    def _with_way_out(self, nodes: DataFrame) -> DataFrame:
        """Add the pendant subgraphs (``pockets``) that contain each ``node``, innermost first, and their ``gates``."""
        empty_array = array().cast("array<bigint>")
        nodes = nodes.withColumns({"pockets": empty_array, "gates": empty_array})
        for level in self._levels:
            nodes = self._scratch.store(
                nodes.withColumn(
                    "last", expr("coalesce(try_element_at(gates, -1), node)")
                )
            )
            members = level.selectExpr(
                "pocket", "gate", "explode(array(src, dst)) AS last"
            ).filter("last != gate")
            node_subgraphs = (
                members.select("last", "pocket")
                .distinct()
                .join(nodes.select("last").distinct(), "last")
            )
            exit_paths = level.filter("gates IS NOT NULL").selectExpr(
                "pocket", "struct(pockets, gates) AS onward"
            )
            joined = lookup_join(
                nodes,
                node_subgraphs.join(exit_paths, "pocket").drop("pocket"),
                "last",
                how="left",
            )
            concat_exprs = (
                f"{name} || coalesce(onward.{name}, array()) AS {name}"
                for name in ("pockets", "gates")
            )
            nodes = joined.selectExpr("node", *concat_exprs)
        return nodes


def _mark_pendant_subgraphs(edges: DataFrame) -> DataFrame:
    """Mark the pendant subgraphs contained in a single cell. One edge of each stores its exit path arrays."""
    cells = (
        edges.selectExpr("cell", "explode(array(src, dst)) AS node")
        .groupBy("node")
        .agg(collect_set("cell"))
    )
    borders = (
        cells.toDF("node", "cells")
        .filter("size(cells) > 1")
        .selectExpr("node", "explode(cells) AS cell")
    )
    num_partitions = settings.get_shuffle_partitions(edges.sparkSession)
    by_cell, borders = (
        df.repartition(num_partitions, "cell").groupBy("cell")
        for df in (edges, borders)
    )
    return by_cell.cogroup(borders).applyInArrow(
        _mark_pendants_in_cell,
        f"{edges.schema.toNullable().toDDL()}, {_PENDANT_SCHEMA}",
    )


def _mark_pendants_in_cell(edges: pa.Table, borders: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    edge_roots, exit_paths = find_pendant_subgraphs(
        endpoints.reshape(2, -1),
        np.isin(ids, borders["node"].to_numpy()),
        _MIN_PENDANT_NODES,
    )
    roots, first_edge, subgraph_idx = np.unique(
        edge_roots, return_index=True, return_inverse=True
    )
    paths = [
        ids[np.array(exit_paths[node])] if node >= 0 else None
        for node in roots.tolist()
    ]
    masked_subgraph_idx = pa.array(
        subgraph_idx, mask=first_edge[subgraph_idx] != np.arange(len(edges))
    )
    for col_idx, name in enumerate(["pocket", "gate"]):
        innermost = pa.array(
            [None if path is None else path[0, col_idx] for path in paths], pa.int64()
        )
        edges = edges.append_column(name, innermost.take(subgraph_idx))
    for col_idx, name in enumerate(["pockets", "gates"]):
        path_lists = pa.array(
            [None if path is None else path[:, col_idx] for path in paths],
            pa.list_(pa.int64()),
        )
        edges = edges.append_column(name, path_lists.take(masked_subgraph_idx))
    return edges
