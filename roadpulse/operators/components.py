"""Connected and strongly connected components by iterative graph contraction.

Edges are sorted by locality and partitioned into bounded-size cells. Each cell contracts its local
components, and the next pass processes the edges that remain between cells. Each pass removes most of a
road network's edges, so few passes are needed regardless of the graph's diameter.

Node IDs are 64-bit integers. Edges may have a ``place`` column, any sort key that keeps nearby edges together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from roadpulse import settings
from roadpulse.operators.batches import rebatch
from roadpulse.operators.cell_kernels import connected_roots, strong_roots
from roadpulse.operators.graphs import compute_degrees, join_endpoint_attributes
from roadpulse.operators.lookup import LookupTable, lookup_join
from roadpulse.workspace import LoopState, checkpoint, checkpoint_and_count

# Contraction has stalled if more than this fraction of the edges remains after a pass.
_STALL_RATIO = 0.75


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected ``component``, ignoring edge direction."""
    return _assign_component_labels(nodes, _compute_component_merges(edges))


def compute_endpoint_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) only for nodes that share an edge with another node."""
    mappings = [
        merge.toDF("node", "component")
        for merge in reversed(_compute_component_merges(edges))
    ]
    return (
        reduce(_remap_component_labels, mappings)
        if mappings
        else edges.select("src", "dst").toDF("node", "component").limit(0)
    )


def _compute_component_merges(edges: DataFrame) -> list[DataFrame]:
    merges = []
    edges, edge_count = checkpoint_and_count(edges.filter(col("src") != col("dst")))
    while edge_count:
        # Reseed root selection on each pass so that long chains do not shrink one node at a time.
        roots = _solve_per_cell(
            edges, edge_count, partial(connected_roots, seed=len(merges))
        )
        if _fits_one_cell(edges, edge_count):
            merges.append(roots)
            break
        # A node that appears in several cells connects its roots from those cells.
        min_roots = LookupTable(
            roots.groupBy("node").agg(F.min("root").alias("chosen")), "node"
        )
        root_edges = (
            min_roots.join(roots)
            .filter(col("root") != col("chosen"))
            .select("root", "chosen")
        )
        merges.append(min_roots.table)
        edges, edge_count = checkpoint_and_count(
            _symmetrize_edges(root_edges.toDF("src", "dst")).drop("backward").distinct()
        )
    return merges


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its strongly connected ``component``, shared by all mutually reachable nodes."""
    merges, prev_edge_count = [], math.inf
    edges, edge_count = checkpoint_and_count(edges.filter(col("src") != col("dst")))
    while edge_count:
        if _fits_one_cell(edges, edge_count):
            merges.append(_solve_per_cell(edges, edge_count, strong_roots))
            break
        if edge_count > _STALL_RATIO * prev_edge_count:
            roots, edges = _split_by_reachability(edges)
        else:
            roots = (
                _solve_per_cell(edges, edge_count, strong_roots)
                .groupBy("node")
                .agg(F.min("root").alias("root"))
            )
        root_lookup = LookupTable(roots, "node")
        merges.append(root_lookup.table)
        prev_edge_count = edge_count
        edges, edge_count = checkpoint_and_count(_contract_edges(edges, root_lookup))
    return _assign_component_labels(nodes, merges)


def _fits_one_cell(edges: DataFrame, count: int) -> bool:
    return count <= settings.MAX_CELL_EDGES.of(edges.sparkSession)


def _solve_per_cell(
    edges: DataFrame,
    count: int,
    kernel: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Partition the edges into cells and run ``kernel`` on each, returning (``node``, ``root``) rows."""
    spark = edges.sparkSession
    max_cell_edges = settings.MAX_CELL_EDGES.of(spark)

    def solve_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in rebatch(batches, max_cell_edges):
            result = kernel(cell["src"].to_numpy(), cell["dst"].to_numpy())
            yield pa.record_batch(list(result), names=["node", "root"])

    order_by = [name for name in ("place", "src", "dst") if name in edges.columns]
    num_partitions = min(
        math.ceil(count / max_cell_edges), settings.get_shuffle_partitions(spark)
    )
    partitioned = (
        edges.coalesce(1)
        if num_partitions == 1
        else edges.repartitionByRange(num_partitions, *order_by)
    )
    sorted_edges = partitioned.sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_edges.select("src", "dst").mapInArrow(
            solve_cells, "node bigint, root bigint"
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    backward = col("backward")
    return edges.withColumn("backward", explode(lit([False, True]))).select(
        when(backward, col("dst")).otherwise(col("src")).alias("src"),
        when(backward, col("src")).otherwise(col("dst")).alias("dst"),
        backward,
    )


def _contract_edges(edges: DataFrame, root_lookup: LookupTable) -> DataFrame:
    """Replace endpoints with their roots, then deduplicate the edges and drop self-loops."""
    endpoints = [
        coalesce(f"{endpoint}_root", endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    ]
    locality_key = (
        F.min("place") if "place" in edges.columns else lit(None).cast("long")
    )
    relabelled = (
        join_endpoint_attributes(edges, root_lookup)
        .groupBy(*endpoints)
        .agg(locality_key.alias("place"))
    )
    return relabelled.filter(col("src") != col("dst"))


def _split_by_reachability(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Use label propagation on cycles that span cells. Return a node-to-root mapping and the unresolved edges.

    Each node is labelled with its minimum ancestor and minimum descendant in hash order. Nodes in the same
    component share both labels. If a node's two labels are the same node, it belongs to that node's
    component, which is then fully resolved.
    """
    state = LoopState(edges.sparkSession, "reach")
    arcs = checkpoint(_symmetrize_edges(edges).toDF("node", "follower", "backward"))
    initial_label = struct(xxhash64("node").alias("rank"), "node").alias("first")
    labels = compute_degrees(edges).select(
        "node", explode(lit([False, True])).alias("backward"), initial_label
    )
    changed = True
    while changed:
        # Pointer jumping: also reading the label of a node's current label covers long paths in few iterations.
        shortcuts = labels.select(
            "first.node", col("node").alias("follower"), "backward"
        )
        messages = lookup_join(arcs.union(shortcuts), labels, "node", "backward")
        candidates = labels.withColumn("known", col("first")).unionByName(
            messages.select(col("follower").alias("node"), "backward", "first"),
            allowMissingColumns=True,
        )
        min_labels = candidates.groupBy("node", "backward").agg(
            F.min("first").alias("first"), F.min("known").alias("known")
        )
        labels, changed = state.save(min_labels, count_if(col("first") != col("known")))
        labels = labels.drop("known")
    label_aggs = [
        F.max(when(col("backward") == is_backward, col("first.node")))
        for is_backward in (False, True)
    ]
    colors = LookupTable(
        labels.groupBy("node").agg(array(*label_aggs).alias("color")), "node"
    )
    roots = colors.table.selectExpr(
        "node", "if(color[0] = color[1], color[0], node) AS root"
    )
    is_unresolved = "src_color = dst_color AND src_color[0] != src_color[1]"
    return roots, join_endpoint_attributes(edges, colors).filter(is_unresolved).select(
        edges.columns
    )


def _assign_component_labels(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Label ``nodes`` by composing the merges from last (smallest) to first, so ``nodes`` is joined only once.

    Each merge must include every node that had an edge in its pass, even those that map to themselves.
    """
    mappings = [merge.toDF("node", "component") for merge in reversed(merges)]
    return reduce(
        _remap_component_labels, [*mappings, nodes.withColumn("component", col("node"))]
    )


def _remap_component_labels(later: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap each ``component`` in ``labels`` using the ``later`` mapping, leaving unmatched labels unchanged."""
    joined = lookup_join(
        labels, later.toDF("component", "_final"), "component", how="left"
    )
    return joined.withColumn("component", coalesce("_final", "component")).select(
        labels.columns
    )
