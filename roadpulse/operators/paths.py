"""Exact shortest paths for many trips over a graph too large for a single task.

The edges are partitioned into cells of bounded size. Each search keeps a label, its best known cost, on the
boundary nodes between cells. In each superstep, the improved labels (the frontier) are shuffled to the cells
that hold their outgoing edges, propagated through those cells, and merged with the existing labels. The number
of supersteps therefore depends on the cell boundaries a path crosses rather than on its edge count. Only
frontier labels carry a path, and a search terminates once its frontier is empty.

Pass empty lists to Python, never null: Spark converts consecutive null lists to Arrow in quadratic time.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from roadpulse import settings
from roadpulse.operators.cell_kernels import ShortestPathBatch
from roadpulse.operators.cells import PartitionedGraph
from roadpulse.operators.lookup import LookupTable
from roadpulse.operators.ranking import first_n_per_group
from roadpulse.workspace import ScratchSpace, store

_SEARCH = ["origin", "destination", "weight", "closed"]
_IS_SPREADING = "is_new AND node != destination"
_LEAST_SEARCHES_PER_LANE, _LANES_PER_CORE = 128, 2
# Maximum batch size as searches times edges, which bounds a task's memory usage.
_SEARCH_ROOM = 8_000_000
_OFFER_SCHEMA = (
    "origin bigint, destination bigint, weight string, closed string, path array<bigint>, found_in bigint, "
    "node bigint, cost double, onward array<bigint>"
)


class Router:
    """Runs shortest-path searches on one graph, whose tables share the lifetime of ``scratch``.

    ``edges`` has ``src``, ``dst`` and the non-negative columns named in ``weights``; a null weight closes the edge.
    An optional ``groups`` array lists the edge's groups, such as streets, which can be closed as a whole.
    Edges may be pre-partitioned by a ``cell`` of bounded size. Each trip must then specify the ``cell`` it stays in.
    """

    def __init__(self, scratch: ScratchSpace, edges: DataFrame, weights: Sequence[str]):
        empty_groups = array().cast("array<string>")
        groups = (
            coalesce("groups", empty_groups)
            if "groups" in edges.columns
            else empty_groups
        )
        min_weights = (F.min(name).cast("double").alias(name) for name in weights)
        self._given_cell = ["cell"] if "cell" in edges.columns else []
        parallel_edges = edges.groupBy(
            *self._given_cell, "src", "dst", groups.alias("groups")
        )
        self._graph = PartitionedGraph(scratch, parallel_edges.agg(*min_weights))
        self._scratch = scratch
        self._weights = list(weights)

    def search(
        self, trips: DataFrame, max_cost: float, keep_paths: bool = True
    ) -> DataFrame:
        """Return the shortest ``path`` and its ``cost`` per distinct trip and ``weight``, up to ``max_cost``.

        ``trips`` has ``origin``, ``destination`` and an optional ``closed`` column naming an edge group to avoid.
        """
        labels = self._first_labels(trips, max_cost, keep_paths)
        frontier = (
            labels if self._given_cell else labels.join(self._graph.entrances, "node")
        )
        borders, supersteps = None, [labels]
        while True:
            candidates = self._offers(
                frontier.filter("node != destination AND cell != found_in"), keep_paths
            )
            merged = _merged(labels, candidates)
            labels, active_count = self._scratch.store_and_measure(
                merged, count_if(expr(_IS_SPREADING))
            )
            supersteps.append(labels.filter("is_new"))
            if not active_count:
                path = when(lit(keep_paths), col("path")).alias("path")
                completed = (
                    step.filter("node = destination").select(*_SEARCH, "cost", path)
                    for step in supersteps
                )
                return first_n_per_group(
                    reduce(DataFrame.union, completed), _SEARCH, ["cost"], 1
                )
            borders = borders or LookupTable(self._graph.borders(), "node")
            labels = _prune_labels(labels, max_cost)
            frontier = labels.filter("is_new").join(borders.hinted, "node")

    def _first_labels(
        self, trips: DataFrame, max_cost: float, keep_paths: bool
    ) -> DataFrame:
        closed = col("closed") if "closed" in trips.columns else lit("")
        searches = (
            trips.select(
                "origin", "destination", closed.alias("closed"), *self._given_cell
            )
            .dropna()
            .distinct()
        )
        return searches.withColumn("weight", explode(lit(self._weights))).withColumns(
            {
                "node": col("origin"),
                "cost": lit(0.0),
                "path": F.slice(array("origin"), 1, int(keep_paths)),
                "found_in": lit(-1),
                "bound": lit(float(max_cost)),
            }
        )

    def _offers(self, frontier: DataFrame, keep_paths: bool) -> DataFrame:
        """Propagate the ``frontier`` labels through their cells and return the candidate labels.

        Hot cells are salted: their searches are hashed into buckets (``lane``) with a bounded number of labels, and
        the cell's edges are replicated to each bucket. Beyond that, a cell only gets buckets in proportion to its
        share of the cores, so replication does not grow with the graph.
        """
        spark = frontier.sparkSession
        num_partitions = settings.get_shuffle_partitions(spark)
        max_labels = settings.MAX_CELL_EDGES.of(spark)
        search_count = approx_count_distinct(xxhash64(*_SEARCH), rsd=0.1).alias(
            "searches"
        )
        cell_load = frontier.groupBy("cell").agg(
            search_count, count("*").alias("labels")
        )
        cell_load, total_searches = self._scratch.store_and_measure(
            cell_load, F.sum("searches")
        )
        even_share = math.ceil(
            (total_searches or 0)
            / (_LANES_PER_CORE * spark.sparkContext.defaultParallelism)
        )
        searches_per_bucket = max(_LEAST_SEARCHES_PER_LANE, even_share)
        num_buckets = ceil(
            greatest(col("searches") / searches_per_bucket, col("labels") / max_labels)
        )
        buckets = cell_load.select("cell", num_buckets.alias("lanes"))
        salted = frontier.join(buckets, "cell").withColumn(
            "lane", pmod(xxhash64(*_SEARCH), "lanes")
        )
        replicas = self._graph.edges.join(buckets, "cell").withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        )
        salted_key = [col("cell"), col("lane")]
        # Both sides derive from ``buckets``, so re-alias their columns to avoid ambiguous references.
        sides = (df.toDF(*df.columns) for df in (salted, replicas))
        salted, replicas = (
            side.repartition(num_partitions, *salted_key).groupBy(*salted_key)
            for side in sides
        )
        candidates = salted.cogroup(replicas).applyInArrow(_visit, _OFFER_SCHEMA)
        return candidates.withColumn(
            "path", concat("path", "onward") if keep_paths else col("path")
        ).drop("onward")


def shortest_paths(
    edges: DataFrame,
    trips: DataFrame,
    weights: Sequence[str],
    max_cost: float,
    keep_paths: bool = True,
) -> DataFrame:
    """Compute and store the shortest paths for ``trips`` with a single-use ``Router``."""
    with ScratchSpace(edges.sparkSession, "paths") as scratch:
        return store(
            Router(scratch, edges, weights).search(trips, max_cost, keep_paths), "paths"
        )


def _merged(labels: DataFrame, offers: DataFrame) -> DataFrame:
    """Keep the lowest-cost label per search and node. Ties keep the existing label, which prevents cyclic paths."""
    existing = labels.select(*_SEARCH, "node", "cost", lit(False).alias("is_new"))
    combined = existing.unionByName(
        offers.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return first_n_per_group(
        combined, [*_SEARCH, "node"], ["cost", "is_new", "found_in"], 1
    )


def _prune_labels(labels: DataFrame, max_cost: float) -> DataFrame:
    """Keep the labels that could still improve on the best known path, and add their search's upper ``bound``."""
    bound = coalesce(
        F.min(expr("if(node = destination, cost, NULL)")), lit(float(max_cost))
    ).alias("bound")
    min_frontier_cost = F.min(expr("if(node != destination, cost, NULL)")).alias(
        "nearest"
    )
    searches = (
        labels.filter("is_new OR node = destination")
        .groupBy(*_SEARCH)
        .agg(bound, min_frontier_cost)
    )
    return labels.join(
        searches.filter("nearest <= bound").drop("nearest"), _SEARCH
    ).filter("cost <= bound")


def _visit(labels: pa.Table, edges: pa.Table) -> pa.Table:
    """Propagate labels through one cell, batching the searches to bound memory usage."""
    (edges,) = (
        edges.sort_by([("src", "ascending"), ("dst", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    (labels,) = (
        labels.sort_by([(name, "ascending") for name in (*_SEARCH, "node")])
        .combine_chunks()
        .to_batches()
    )
    ids = np.unique(np.concatenate([edges["src"], edges["dst"], labels["destination"]]))
    src = np.searchsorted(ids, edges["src"])
    dst = np.searchsorted(ids, edges["dst"])
    is_exit = np.bincount(dst[np.asarray(edges["leads_out"])], minlength=len(ids)) > 0
    edge_groups = pa.table(
        {
            "closed": edges["groups"].flatten(),
            "edge": pc.list_parent_indices(edges["groups"]),
        }
    )
    results = []
    for weight in labels["weight"].unique():
        subset = labels.filter(pc.equal(labels["weight"], weight))
        trip_keys = np.array(
            [
                subset["origin"],
                subset["destination"],
                subset["closed"].dictionary_encode().indices,
            ]
        )
        is_first = np.append(True, np.diff(trip_keys).any(axis=0))
        batch_size = min(is_first.sum(), max(1, _SEARCH_ROOM // len(edges)))
        solver = ShortestPathBatch(
            src, dst, np.asarray(edges[weight.as_py()]), len(ids), batch_size
        )
        for start, end in itertools.pairwise(
            [*np.flatnonzero(is_first)[::batch_size], len(subset)]
        ):
            results.append(
                _propagate_labels(
                    solver,
                    subset[start:end],
                    is_first[start:end],
                    ids,
                    is_exit,
                    edge_groups,
                )
            )
    return pa.Table.from_batches(results)


def _propagate_labels(
    solver: ShortestPathBatch,
    labels: pa.RecordBatch,
    is_first: np.ndarray,
    ids: np.ndarray,
    is_exit: np.ndarray,
    edge_groups: pa.Table,
) -> pa.RecordBatch:
    """Emit a candidate label for each destination reached and each exit node that costs less than the destination."""
    trips = labels.filter(is_first)
    label_to_search = is_first.cumsum() - 1
    entries = np.searchsorted(ids, labels["node"])
    targets = np.searchsorted(ids, trips["destination"])
    closures = pa.table({"closed": trips["closed"], "search": np.arange(len(trips))})
    closures = closures.join(
        edge_groups, "closed", join_type="inner", use_threads=False
    )
    closed_edges = closures["search"].to_numpy(), closures["edge"].to_numpy()
    entry_costs = labels["cost"].to_numpy()
    bounds = trips["bound"].to_numpy()
    search, end = solver.run(
        label_to_search, entries, entry_costs, targets, bounds, closed_edges
    )

    costs = solver.costs[search, end]
    is_candidate = (end == targets[search]) | (
        is_exit[end] & (costs < solver.costs[search, targets[search]])
    )
    search, end = np.divmod(
        np.unique((search * len(ids) + end)[is_candidate]), len(ids)
    )
    entry, paths = solver.trace_back(search, end)

    label_idx = np.searchsorted(
        label_to_search * len(ids) + entries, search * len(ids) + entry
    )
    parents = (
        labels.select([*_SEARCH, "path"])
        .append_column("cell", labels["cell"].cast(pa.int64()))
        .take(label_idx)
    )
    path_suffixes = pa.ListArray.from_arrays(
        np.append(0, (paths >= 0).sum(axis=1).cumsum()), ids[paths[paths >= 0]]
    )
    names = [*_SEARCH, "path", "found_in", "node", "cost", "onward"]
    return pa.record_batch(
        [*parents.columns, ids[end], solver.costs[search, end], path_suffixes],
        names=names,
    )
