"""Top-N rows per group, global row numbers, and exact timestamp quantiles."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    unix_micros,
)

from roadpulse.functions import clock
from roadpulse.functions.columns import array_literal
from roadpulse.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33
# Bucket widths in microseconds: an hour, a second, a millisecond, a microsecond.
_HISTOGRAM_WIDTHS = (3_600_000_000, 1_000_000, 1_000, 1)


def first_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in column ``rank`` if given.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    rank_col = rank or "_place"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= count).drop("_place")


def last_n_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[str], count: int = 1
) -> DataFrame:
    return first_n_per_group(df, keys, [desc(name) for name in order], count)


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Number all rows in ``order`` using a distributed sort and cumulative per-partition offsets."""
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset = get(array_literal(offsets, "bigint"), partition_id)
    return sorted_df.withColumn(
        name, offset + col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def get_max_timestamp_micros(df: DataFrame, column: str) -> int | None:
    """Return the column's maximum timestamp in epoch microseconds, or ``None`` if it has no non-null values."""
    return df.agg(unix_micros(F.max(column))).first()[0]


def compute_timestamp_quantile(
    df: DataFrame, column: str, quantile: Fraction
) -> Column:
    """Return, as a literal, the earliest timestamp with at least ``quantile`` of the non-null values at or before it.

    Successively finer histograms narrow the range, so the data is never sorted and only bucket stats are collected.
    """
    micros = unix_micros(column)
    candidates = df.filter(col(column).isNotNull())
    rank = None
    for width in _HISTOGRAM_WIDTHS:
        buckets = candidates.groupBy(micros - pmod(micros, lit(width)))
        histogram = sorted(
            buckets.agg(F.count("*"), F.min(micros), F.max(micros)).collect()
        )
        if not histogram:
            return lit(None).cast("timestamp")
        rank = rank or math.ceil(quantile * sum(count for _, count, _, _ in histogram))
        for _, count, min_ts, max_ts in histogram:
            if rank <= count:
                break
            rank -= count
        if min_ts == max_ts:
            break
        candidates = df.filter(
            col(column).between(
                clock.timestamp_literal(min_ts), clock.timestamp_literal(max_ts)
            )
        )
    return clock.timestamp_literal(min_ts)
