"""PageRank by power iteration, for a fixed number of iterations or until convergence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from roadpulse import settings
from roadpulse.operators.graphs import compute_degrees
from roadpulse.operators.lookup import LookupTable
from roadpulse.workspace import checkpoint, checkpoint_and_aggregate

DAMPING = 0.85
_BASE_RANK = 0.15
_STEPS_PER_CHECKPOINT = 10


class _PowerIteration:
    """Power iteration over adjacency lists. A hub's list is split into ``shards`` of bounded length."""

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        num_shards = (
            floor(col("out_degree") / settings.MAX_CELL_EDGES.of(edges.sparkSession))
            + 1
        )
        self._by_node = LookupTable(
            compute_degrees(edges, nodes).withColumn("shards", num_shards), "node"
        )
        out_edges = self._by_node.join(edges.select(col("src").alias("node"), "dst"))
        shard = pmod(xxhash64("dst"), "shards").alias("shard")
        link = struct("dst", "share")
        edge_weights = out_edges.groupBy("node", shard, "dst").agg(
            (count("*") / F.max("out_degree")).alias("share")
        )
        adjacency_lists = edge_weights.groupBy("node", "shard").agg(
            collect_list(link).alias("links")
        )
        self._links = LookupTable(adjacency_lists, "node", "shard").hinted
        self.first_ranks = self._by_node.table.select(
            "node", "shards", lit(1.0).alias("pagerank")
        )

    def advance(self, ranks: DataFrame, iterations: int) -> DataFrame:
        """Iterate and return the latest and ``previous`` ranks. Rank from dangling nodes is not redistributed."""
        exploded_shards = expr("explode(sequence(0, shards - 1))")
        # A self-loop with a null share keeps every node in the result from one iteration to the next.
        exploded_links = expr(
            "inline(array(struct(node AS dst, double(NULL) AS share)) || coalesce(links, array()))"
        )
        carried_cols = {"shards": "shards", "previous": "pagerank"}
        carried_aggs = [
            expr(f"max(if(share IS NULL, {old}, NULL)) AS {new}")
            for new, old in carried_cols.items()
        ]
        new_rank = (
            _BASE_RANK + DAMPING * expr("coalesce(sum(pagerank * share), 0)")
        ).alias("pagerank")
        for _ in range(iterations):
            joined = ranks.withColumn("shard", exploded_shards).join(
                self._links, ["node", "shard"], "left"
            )
            ranks = (
                joined.select("*", exploded_links)
                .groupBy(col("dst").alias("node"))
                .agg(*carried_aggs, new_rank)
            )
        return ranks

    def with_degrees(self, ranks: DataFrame) -> DataFrame:
        return self._by_node.table.join(ranks.select("node", "pagerank"), "node").drop(
            "shards"
        )


def pagerank(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Return each node's degrees and PageRank after a fixed number of iterations.

    All ranks start at 1. Rank from dangling nodes is not redistributed.
    """
    solver = _PowerIteration(nodes, edges)
    ranks = solver.first_ranks
    for completed in range(0, iterations, _STEPS_PER_CHECKPOINT):
        ranks = checkpoint(
            solver.advance(ranks, min(_STEPS_PER_CHECKPOINT, iterations - completed))
        )
    return solver.with_degrees(ranks)


def run_pagerank_until_convergence(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Return each node's degrees and PageRank, accurate to the relative ``tolerance``.

    Rank from dangling nodes is redistributed uniformly. This scales all ranks by the same factor, so it is skipped
    while iterating and the result is normalized to a mean of 1. Once an iteration changes no rank by more than
    ``d``, the relative error of every rank is at most ``d / 0.15``.
    """
    solver = _PowerIteration(nodes, edges)
    threshold = _BASE_RANK * tolerance / 2
    metrics = struct(
        zeroifnull(F.max(F.abs(col("pagerank") - col("previous")))), avg("pagerank")
    )
    ranks, max_delta = solver.first_ranks, 1.0
    while max_delta > threshold:
        iterations = min(
            _STEPS_PER_CHECKPOINT, math.ceil(math.log(threshold / max_delta, DAMPING))
        )
        ranks, (max_delta, mean_rank) = checkpoint_and_aggregate(
            solver.advance(ranks, iterations), metrics
        )
    return solver.with_degrees(ranks).withColumn(
        "pagerank", col("pagerank") / lit(mean_rank)
    )
