"""Graph as-of join: enrich each event with the latest prior values of its node and that node's neighbours.

Joining events to neighbours would shuffle and sort every event once per neighbour, then shuffle the results
back. Instead, the graph is partitioned into bounded-size blocks, and each block's events into time-range splits
(see ``pieces``). Each task processes one split of one block. It receives the block's neighbour pairs, each
node's latest values at the start of the split, and the sorted events, which it processes in chunks. This spreads
a hot node across many tasks and shuffles each event once per block that needs it.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    lead,
    lit,
    sequence,
    when,
    xxhash64,
)

from roadpulse import settings
from roadpulse.functions.columns import array_literal
from roadpulse.operators.batches import rebatch
from roadpulse.operators.cells import compute_locality_keys
from roadpulse.operators.lookup import LookupTable, lookup_join
from roadpulse.operators.pieces import SPLIT_ID_COLUMN, RangeSplits
from roadpulse.operators.ranking import last_n_per_group, add_global_row_number
from roadpulse.workspace import ScratchSpace, checkpoint, checkpoint_and_count

# Maximum number of events a task processes at a time.
_CHUNK_ROWS = 50_000
# Cap on the preferred rows per split, so that blocks with many pairs still spread their events across tasks.
_AMPLE_ROWS = 1_000_000


@dataclass(frozen=True)
class AsOfSpec:
    """Defines the columns to compute for each event from the ``value`` column of prior events.

    ``lags`` names the output columns for the previous values of the event's own ``node``, which default to 0.
    For each distance in ``hops``, ``sum_<hops>hop`` and ``seen_<hops>hop`` hold the sum and count of the
    neighbours' latest values. ``highest`` is the maximum of those values, or negative infinity if there are none.
    """

    node: str
    value: str
    lags: Sequence[str]
    hops: Sequence[int]

    @property
    def answer_schema(self) -> str:
        hop_fields = (
            f"sum_{hops}hop double, seen_{hops}hop bigint" for hops in self.hops
        )
        return ", ".join(
            [*(f"{name} double" for name in self.lags), *hop_fields, "highest double"]
        )


class GraphAsOfJoin:
    """Evaluates an ``AsOfSpec`` over ``pairs``: rows of a node, its ``neighbor`` and their distance in ``hops``."""

    def __init__(self, pairs: DataFrame, question: AsOfSpec):
        self._question = question
        self._block_pairs = settings.BLOCK_PAIRS.of(pairs.sparkSession)
        pairs, self._pair_count = checkpoint_and_count(
            pairs.select(question.node, "neighbor", "hops")
        )
        self._blocks = max(1, math.ceil(self._pair_count / self._block_pairs))
        pairs = pairs.toDF(question.node, "_neighbor", "_hops")
        if self._blocks == 1:
            self._pairs = pairs.withColumn("_block", lit(0))
            return
        home_blocks = LookupTable(self._homes(pairs), question.node)
        self._pairs = checkpoint(
            home_blocks.join(pairs).withColumnRenamed("_home", "_block")
        )
        by_neighbor = self._pairs.groupBy(col("_neighbor").alias(question.node))
        replica_blocks = by_neighbor.agg(collect_set("_block").alias("_listeners"))
        self._blocks_of = LookupTable(
            replica_blocks.join(home_blocks.table, question.node, "full"), question.node
        )

    def answer(
        self,
        events: DataFrame,
        order_by: Sequence[str],
        earlier: DataFrame | None = None,
    ) -> DataFrame:
        """Add the as-of columns to each event. The ``order_by`` key must be unique across nodes.

        ``earlier`` events only supply history and are not returned. The events are read several times, and all
        their columns pass through Python.
        """
        spec = self._question
        chunk_rows = min(self._block_pairs, _CHUNK_ROWS)
        all_events = events.withColumn("_asks", lit(True))
        if earlier is not None:
            history = earlier.select(spec.node, *order_by, spec.value)
            all_events = all_events.unionByName(history, allowMissingColumns=True)
        block_events = self._filed_by_block(all_events)
        # Each split costs a task and a copy of its block's pairs, which only pays off if events far outnumber pairs.
        preferred_rows = min(4 * self._pair_count // self._blocks, _AMPLE_ROWS)
        splits = RangeSplits(
            block_events,
            ["_block"],
            order_by,
            preferred_rows=preferred_rows,
            per_task=2,
        )
        split_events = splits.numbered(block_events)
        pairs = self._pairs.withColumn(
            SPLIT_ID_COLUMN, explode(sequence(*self._first_and_last_piece(splits)))
        )
        task_input = split_events.unionByName(pairs, allowMissingColumns=True)
        if splits.cut_count:
            task_input = task_input.unionByName(
                self._opening_values(split_events, splits), allowMissingColumns=True
            )
        return (
            task_input.repartitionById(
                self._blocks + splits.cut_count, expr(f"_block + {SPLIT_ID_COLUMN}")
            )
            .drop("_block", SPLIT_ID_COLUMN)
            .sortWithinPartitions(*order_by)
            .mapInArrow(
                lambda batches: _answer_span(rebatch(batches, chunk_rows), spec),
                f"{events.schema.toNullable().toDDL()}, {spec.answer_schema}",
            )
        )

    def _homes(self, pairs: DataFrame) -> DataFrame:
        """Assign a home block to each node with pairs, co-locating adjacent nodes to limit event replication."""
        node_col = self._question.node
        edges = (
            pairs.filter("_hops = 1")
            .select(xxhash64(node_col), xxhash64("_neighbor"))
            .toDF("src", "dst")
        )
        with ScratchSpace(pairs.sparkSession, "blocks") as scratch:
            locality_keys = compute_locality_keys(scratch, edges).toDF(
                "_hash", "_place"
            )
            keyed = lookup_join(
                pairs.withColumn("_hash", xxhash64(node_col)),
                locality_keys,
                "_hash",
                how="left",
            )
            numbered = add_global_row_number(
                keyed, ["_place", node_col], "_number", start=0
            )
        return numbered.groupBy(node_col).agg(
            expr(f"int(min(_number) div {self._block_pairs}) AS _home")
        )

    def _filed_by_block(self, events: DataFrame) -> DataFrame:
        """Replicate each event to its node's home block and to every block that has the node as a neighbour.

        Only the home block's copy keeps ``_asks``, so the replicas produce no output rows.
        """
        if self._blocks == 1:
            return events.withColumn("_block", lit(0))
        home = expr(
            f"coalesce(_home, int(pmod(xxhash64({self._question.node}), {self._blocks})))"
        )
        return checkpoint(
            self._blocks_of.join(events, "left")
            .withColumn(
                "_block",
                explode(array_union(array(home), coalesce("_listeners", array()))),
            )
            .withColumn("_asks", when(col("_block") == home, col("_asks")))
            .select(*events.columns, "_block")
        )

    def _first_and_last_piece(self, splits: RangeSplits) -> tuple[Column, Column]:
        """Return the first and last split IDs of each row's block."""
        boundary_blocks = splits.cut_values("_block")
        offsets = array_literal(
            [
                bisect.bisect_left(boundary_blocks, block)
                for block in range(self._blocks + 1)
            ],
            "int",
        )
        return get(offsets, "_block"), get(offsets, col("_block") + 1)

    def _opening_values(
        self, split_events: DataFrame, splits: RangeSplits
    ) -> DataFrame:
        """Return each split's initial state: the latest prior events per node, up to the number of lags."""
        node_keys = ["_block", self._question.node]
        num_lags = len(self._question.lags)
        values = splits.of_cut_groups(split_events).select(
            *node_keys, SPLIT_ID_COLUMN, *splits.order, self._question.value
        )
        # Comparisons are fastest on the first sort key, so lead with a high-cardinality hash.
        latest_events = last_n_per_group(
            values,
            [xxhash64(*node_keys, SPLIT_ID_COLUMN), *node_keys, SPLIT_ID_COLUMN],
            splits.order,
            num_lags,
        )
        # Carry each event forward to the splits that need it as a lag value. If its node is also looked up as a
        # neighbour, copy it to every split up to and including that of the node's next event.
        neighbor_nodes = (
            self._pairs.select("_block", "_neighbor", lit(True))
            .toDF(*node_keys, "_asked_for")
            .distinct()
        )
        node_window = Window.partitionBy(*node_keys).orderBy(*splits.order)
        _, last_split = self._first_and_last_piece(splits)
        splits_until_next = sequence(
            SPLIT_ID_COLUMN,
            coalesce(lead(SPLIT_ID_COLUMN).over(node_window), last_split),
        )
        neighbor_splits = when(col("_asked_for"), splits_until_next).otherwise(array())
        lag_splits = collect_set(SPLIT_ID_COLUMN).over(
            node_window.rowsBetween(1, num_lags)
        )
        return (
            latest_events.join(neighbor_nodes, node_keys, "left")
            .withColumn("_takers", array_union(lag_splits, neighbor_splits))
            .withColumn(
                SPLIT_ID_COLUMN,
                expr(f"explode(array_remove(_takers, {SPLIT_ID_COLUMN}))"),
            )
            .select(values.columns)
        )


def _answer_span(
    chunks: Iterator[pa.Table], question: AsOfSpec
) -> Iterator[pa.RecordBatch]:
    """Run the as-of join on one partition. Pair rows have null sort keys, so they precede all events."""
    state = _NodeState(len(question.lags))
    pairs = [np.empty((3, 0), np.int32)]
    first_events = []
    for chunk in chunks:
        pair_rows = chunk.slice(0, len(chunk) - chunk["_neighbor"].null_count)
        endpoints = (
            state.numbers(pair_rows[name]) for name in (question.node, "_neighbor")
        )
        pairs.append(np.array([*endpoints, pair_rows["_hops"].to_numpy()], np.int32))
        if len(pair_rows) < len(chunk):
            first_events.append(chunk.slice(len(pair_rows)))
            break
    pairs = np.hstack(pairs)
    pairs = pairs.take(np.argsort(pairs[0], kind="stable"), axis=1)
    for events in itertools.chain(first_events, chunks):
        timelines = _NodeTimelines(
            state.numbers(events[question.node]),
            events[question.value].to_numpy(),
            state,
        )
        query_positions = np.flatnonzero(
            events["_asks"].is_valid().to_numpy()[timelines.event]
        )
        result = events.drop_columns(["_asks", "_neighbor", "_hops"]).take(
            timelines.event[query_positions]
        )
        for name, values in _compute_asof_columns(
            timelines, query_positions, pairs, question
        ).items():
            result = result.append_column(name, [values])
        yield from result.to_batches(max_chunksize=10_000)
        timelines.memorize()


class _NodeState:
    """State carried between chunks: each node's index, ``is_seen`` flag and ``recent`` values."""

    def __init__(self, num_lags: int):
        self._names = pa.nulls(0)
        self.recent = np.zeros((0, num_lags))
        self.is_seen = np.zeros(0, bool)

    def numbers(self, nodes: pa.ChunkedArray) -> np.ndarray:
        """Return each node's index, assigning the next available indices to new nodes."""
        encoded = nodes.combine_chunks().dictionary_encode()
        known_nodes = self._names.cast(nodes.type)
        codes = pc.index_in(known_nodes, encoded.dictionary).fill_null(-1).to_numpy()
        node_indices = np.full(len(encoded.dictionary), -1)
        node_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        if len(new_codes := np.flatnonzero(node_indices < 0)):
            node_indices[new_codes] = len(known_nodes) + np.arange(len(new_codes))
            self._names = pa.concat_arrays(
                [known_nodes, encoded.dictionary.take(new_codes)]
            )
            self.recent = np.pad(self.recent, [(0, len(new_codes)), (0, 0)])
            self.is_seen = np.pad(self.is_seen, (0, len(new_codes)))
        return node_indices[encoded.indices.to_numpy()]


class _NodeTimelines:
    """A chunk's events sorted by node, then time, with history from ``state``. A *position* indexes that order."""

    def __init__(self, nodes: np.ndarray, values: np.ndarray, state: _NodeState):
        self._keys = np.sort(nodes << 32 | np.arange(len(nodes)))
        self.node, self.event = np.divmod(self._keys, 1 << 32)
        self._value = values[self.event]
        self._memory = state
        self._first_place = np.searchsorted(self.node, self.node)

    def value_back(self, positions: np.ndarray, lag: int) -> np.ndarray:
        """Return the value of each position's node ``lag`` events earlier, or 0 if there is none."""
        state_lag = self._first_place[positions] - (positions - lag)
        state_values = self._memory.recent[
            self.node[positions], np.maximum(state_lag - 1, 0)
        ]
        return np.where(
            state_lag > 0, state_values, self._value.take(positions - lag, mode="clip")
        )

    def last_before(
        self, positions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each node has an event before the one at the given position, and if so its latest value."""
        matches = (
            np.searchsorted(
                self._keys, nodes.astype(np.int64) << 32 | self.event[positions]
            )
            - 1
        )
        is_in_chunk = (matches >= 0) & (self.node[matches] == nodes)
        values = np.where(
            is_in_chunk, self._value[matches], self._memory.recent[nodes, 0]
        )
        return is_in_chunk | self._memory.is_seen[nodes], values

    def memorize(self) -> None:
        """Update the node state with this chunk's latest values."""
        last_positions = np.flatnonzero(np.diff(self.node, append=-1))
        newest_first = [
            self.value_back(last_positions, lag)
            for lag in range(self._memory.recent.shape[1])
        ]
        self._memory.recent[self.node[last_positions]] = np.column_stack(newest_first)
        self._memory.is_seen[self.node[last_positions]] = True


def _compute_asof_columns(
    timelines: _NodeTimelines,
    positions: np.ndarray,
    pairs: np.ndarray,
    question: AsOfSpec,
) -> dict[str, np.ndarray]:
    """Compute the as-of columns for the events at ``positions``. ``pairs`` must be sorted by node."""
    columns = {
        name: timelines.value_back(positions, lag)
        for lag, name in enumerate(question.lags, start=1)
    }
    node, neighbor, hops = pairs
    event_nodes = timelines.node[positions].astype(node.dtype)

    sums = np.zeros((max(question.hops) + 1, len(positions)))
    counts = np.zeros_like(sums, np.int64)
    max_values = np.full(len(positions), -np.inf)
    # Look up one neighbour per event in each iteration, so memory use does not grow with node degree.
    pair_idx = np.searchsorted(node, event_nodes)
    pair_end = np.searchsorted(node, event_nodes, "right")
    active = np.flatnonzero(pair_idx < pair_end)
    while len(active):
        has_value, values = timelines.last_before(
            positions[active], neighbor[pair_idx[active]]
        )
        matched = active[has_value]
        values = values[has_value]
        sums[hops[pair_idx[matched]], matched] += values
        counts[hops[pair_idx[matched]], matched] += 1
        max_values[matched] = np.maximum(max_values[matched], values)
        pair_idx[active] += 1
        active = active[pair_idx[active] < pair_end[active]]
    for distance in question.hops:
        columns |= {
            f"sum_{distance}hop": sums[distance],
            f"seen_{distance}hop": counts[distance],
        }
    return {**columns, "highest": max_values}
