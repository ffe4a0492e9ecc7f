"""Skew-resistant window functions over ordered series: no task processes an entire oversized series.

Each operator evaluates a regular window per split (see ``pieces``) and gives each split only what it needs
from the others: a few overlapping rows or a single aggregate. If no series is oversized, it falls back to
a regular window.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from roadpulse import settings
from roadpulse.operators.pieces import SPLIT_ID_COLUMN, RangeSplits

_LOWEST_ID = f"{-(2**63)}L"
_HIGHEST_ID = f"{2**63 - 1}L"


@dataclass(frozen=True)
class RangeLookup:
    """An as-of lookup of the closest non-null ``value``, a SQL expression, at a time offset of ``near`` to ``far``.

    Both bounds are inclusive.
    """

    near: timedelta
    far: timedelta
    value: str


class KeyedSeries:
    """The rows of ``df``, grouped by non-null ``keys`` and sorted by ``order``, which must be unique per key.

    Every method returns the same series with added columns. ``lookback`` is only required to look back more
    than a few dozen rows. The input is read several times, so checkpoint it first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lookback: int = 0,
    ):
        self.rows = df
        self._keys = list(keys)
        self._order = list(order)
        self._pieces = RangeSplits(df, keys, order, max_lead=lookback)
        self._is_cut = self._pieces.cut_count > 0
        # Put a hash first: sorts compare the first key's prefix fastest, and many names share a prefix.
        split_keys = [xxhash64(*keys, SPLIT_ID_COLUMN), *keys, SPLIT_ID_COLUMN, "_task"]
        self._by_piece = Window.partitionBy(*(split_keys if self._is_cut else keys))

    def with_previous(
        self, depth: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> KeyedSeries:
        """Add window columns that look back at most ``depth`` rows, such as lags and moving averages."""
        if depth > self._pieces.max_lead:
            raise ValueError(
                f"Looking {depth} rows back needs a series with that lookback."
            )
        window_cols = build_columns(self._by_piece.orderBy(*self._order))
        if not self._is_cut:
            return self._with_rows(self.rows.withColumns(window_cols))
        split_ranges = self._pieces.numbered(
            self._pieces.numbered(self.rows, "_home"), "_until", lead=depth
        )
        overlapping = split_ranges.withColumn(
            SPLIT_ID_COLUMN, expr("explode(sequence(_home, _until))")
        )
        return self._evaluated(
            overlapping.withColumn("_own", expr(f"{SPLIT_ID_COLUMN} = _home")),
            window_cols,
        )

    def with_lags(self, **lags: tuple[str, int]) -> KeyedSeries:
        """Add a lag column for each ``name=(column, offset)``; null if there is no row at that offset."""
        depth = max(offset for _, offset in lags.values())
        return self.with_previous(
            depth,
            lambda window: {
                name: F.lag(*lag).over(window) for name, lag in lags.items()
            },
        )

    def with_earlier_max(self, name: str, value: Column | str) -> KeyedSeries:
        """Add the maximum ``value`` over all preceding rows; null if there is none."""
        local_cols = {
            name: F.max(value).over(
                _preceding_rows_window(self._by_piece.orderBy(*self._order))
            )
        }
        if not self._is_cut:
            return self._with_rows(self.rows.withColumns(local_cols))
        split_aggs = {
            "_max": F.max(F.max(value)).over(
                _preceding_rows_window(
                    Window.partitionBy(*self._keys).orderBy(SPLIT_ID_COLUMN)
                )
            )
        }
        return self._with_carried(
            local_cols, split_aggs, {name: greatest(name, "_max")}
        )

    def with_position(self) -> KeyedSeries:
        """Add each row's 1-based ``position`` in its series and the ``series_size``."""
        window = self._by_piece.orderBy(*self._order)
        local_cols = {
            "position": row_number().over(window).cast("long"),
            "series_size": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
        if not self._is_cut:
            return self._with_rows(self.rows.withColumns(local_cols))
        by_key = Window.partitionBy(*self._keys)
        total = F.sum(count("*"))
        split_aggs = {
            "_before": total.over(
                _preceding_rows_window(by_key.orderBy(SPLIT_ID_COLUMN))
            ),
            "_size": total.over(by_key),
        }
        final_cols = {
            "position": col("position") + zeroifnull("_before"),
            "series_size": coalesce("_size", "series_size"),
        }
        return self._with_carried(local_cols, split_aggs, final_cols)

    def with_latest_before(self, **lookups: RangeLookup) -> KeyedSeries:
        """Add a column per backward as-of lookup. The order must be (timestamp, ID); ties go to the highest ID."""
        return self._with_closest(lookups, direction=1)

    def with_earliest_after(self, **lookups: RangeLookup) -> KeyedSeries:
        """Add a column per forward as-of lookup. The order must be (timestamp, ID); ties go to the lowest ID."""
        return self._with_closest(lookups, direction=-1)

    def _with_closest(
        self, lookups: Mapping[str, RangeLookup], direction: int
    ) -> KeyedSeries:
        """Evaluate as-of lookups. A forward lookup runs as a backward lookup on negated timestamps."""
        time_col, id_col = self._order
        tiebreaker = id_col if direction > 0 else f"~{id_col}"
        candidates, closest, in_range = {}, {}, {}
        for name, lookup in lookups.items():
            candidate = f"struct(_clock, {tiebreaker} AS tie, {lookup.value} AS value)"
            candidates[name] = expr(f"if(({lookup.value}) IS NULL, NULL, {candidate})")
            # An unbounded frame is evaluated incrementally, regardless of how many rows fall in the lookup range.
            frame = self._by_piece.orderBy("_clock").rangeBetween(
                Window.unboundedPreceding, -_to_micros(lookup.near)
            )
            closest[name] = F.max(name).over(frame)
            in_range[name] = expr(
                f"if(_clock - {name}._clock <= {_to_micros(lookup.far)}, {name}.value, NULL)"
            )
        with_time_key = self.rows.withColumn(
            "_clock", expr(f"{direction} * unix_micros({time_col})")
        )
        series = self._with_rows(with_time_key.withColumns(candidates))
        if self._is_cut:
            local_df = self._pieces.numbered(series.rows).withColumn("_own", lit(True))
            overlap_df = series._offers_across_cuts(lookups, direction)
            matched = series._evaluated(
                local_df.unionByName(overlap_df, allowMissingColumns=True), closest
            ).rows
        else:
            matched = series.rows.withColumns(closest)
        return self._with_rows(matched.withColumns(in_range).drop("_clock"))

    def _offers_across_cuts(
        self, lookups: Mapping[str, RangeLookup], direction: int
    ) -> DataFrame:
        """Replicate the best candidates per timestamp to every split whose rows could match them."""
        bounds = min(lookup.near for lookup in lookups.values()), max(
            lookup.far for lookup in lookups.values()
        )
        offsets = sorted(direction * _to_micros(bound) for bound in bounds)
        earliest, latest = (
            f"timestamp_micros(unix_micros({self._order[0]}) + {offset}L)"
            for offset in offsets
        )
        df = self._pieces.numbered(self._cut_rows(), "_from", at=[earliest, _LOWEST_ID])
        df = self._pieces.numbered(df, "_until", at=[latest, _HIGHEST_ID])
        return (
            df.filter(f"_from != {SPLIT_ID_COLUMN} OR _until != {SPLIT_ID_COLUMN}")
            .groupBy(*self._keys, "_clock", "_from", "_until")
            .agg(*(F.max(name).alias(name) for name in lookups))
            .withColumn(SPLIT_ID_COLUMN, explode(sequence("_from", "_until")))
            .drop("_from", "_until")
        )

    def _evaluated(
        self, df_with_overlap: DataFrame, columns: Mapping[str, Column]
    ) -> KeyedSeries:
        """Evaluate window ``columns`` per split, then drop the overlap rows (those not marked ``_own``)."""
        windowed = self._dealt(df_with_overlap).withColumns(columns)
        return self._with_rows(
            windowed.filter("_own").select(
                *dict.fromkeys([*self.rows.columns, *columns])
            )
        )

    def _with_carried(
        self,
        local_cols: Mapping[str, Column],
        split_aggs: Mapping[str, Column],
        final_cols: Mapping[str, Column],
    ) -> KeyedSeries:
        """Evaluate ``local_cols`` per split and combine them with cross-split ``split_aggs`` using ``final_cols``."""
        join_keys = [*self._keys, SPLIT_ID_COLUMN]
        aggs = {
            **split_aggs,
            "_pieces": count("*").over(Window.partitionBy(*self._keys)),
        }
        per_split = (
            self._cut_rows()
            .groupBy(*join_keys)
            .agg(*(value.alias(name) for name, value in aggs.items()))
        )
        # Safe to broadcast: only series with multiple splits remain, so there are at most 2 * ``MAX_SPLITS`` rows.
        corrections = broadcast(per_split.filter("_pieces > 1"))
        df = (
            self._dealt(self._pieces.numbered(self.rows))
            .withColumns(local_cols)
            .join(corrections, join_keys, "left")
        )
        return self._with_rows(
            df.withColumns(final_cols).select(*self.rows.columns, *local_cols)
        )

    def _dealt(self, split_df: DataFrame) -> DataFrame:
        """Assign the splits of a series to partitions round-robin; hash partitioning would cause collisions."""
        num_partitions = settings.get_shuffle_partitions(split_df.sparkSession)
        partition_id = pmod(F.hash(lit(0), *self._keys), lit(num_partitions)) + col(
            SPLIT_ID_COLUMN
        )
        return split_df.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )

    def _cut_rows(self) -> DataFrame:
        return self._pieces.numbered(self._pieces.of_cut_groups(self.rows))

    def _with_rows(self, df: DataFrame) -> KeyedSeries:
        series = copy.copy(self)
        series.rows = df
        return series


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta.resolution
