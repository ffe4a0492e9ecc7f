"""Range-split skewed groups so that tasks can sort each split independently.

A window partitioned only by its key sends all rows of a hot key to one task. This module uses a bounded sample
to find the keys that exceed a task's share of the rows, and picks split points along their sort order. The split
points only affect load balancing: no rows are dropped, and the results are the same for any choice of points.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, from_json, get, lit, struct, to_json
from pyspark.sql.types import ArrayType

from roadpulse import settings
from roadpulse.functions.columns import evaluate_once
from roadpulse.workspace import checkpoint_and_count

SPLIT_ID_COLUMN = "_piece"
SPLITS_PER_TASK = 4
MAX_SPLITS = 32_768

_SAMPLES_PER_SPLIT = 32
_MAX_SAMPLE_ROWS = _SAMPLES_PER_SPLIT * MAX_SPLITS
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def get_target_split_rows(spark: SparkSession, total_rows: float) -> int:
    """Return the target row count per split: a fraction of a task's share when rows are evenly distributed."""
    max_splits = min(
        SPLITS_PER_TASK * settings.get_shuffle_partitions(spark), MAX_SPLITS
    )
    return max(settings.MIN_SPLIT_ROWS.of(spark), math.ceil(total_rows / max_splits))


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores if the input has few partitions, such as one file or one topic partition."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() < cores else df


class RangeSplits:
    """Split points for ``df`` grouped by non-null ``keys`` and sorted by ``order``, which must be unique per group.

    The splits of a group have consecutive IDs. Each holds about ``preferred_rows`` rows, or a task's share
    divided by ``per_task`` if that is larger. ``max_lead`` is the largest ``lead`` that ``numbered`` must support.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_lead: int = 0,
        preferred_rows: int = 1,
        per_task: int = SPLITS_PER_TASK,
    ):
        self.keys, self.order = list(keys), list(order)
        sort_keys_df = df.select(*keys, *order)
        num_partitions = settings.get_shuffle_partitions(df.sparkSession)
        # Sampled rows per split. A lead is measured in sampled rows and should be small relative to a split.
        self.max_lead = stride = max(_SAMPLES_PER_SPLIT, 4 * max_lead)
        fraction = stride / max(
            settings.MIN_SPLIT_ROWS.of(df.sparkSession), preferred_rows
        )
        max_rows = min(stride * per_task * num_partitions, _MAX_SAMPLE_ROWS)
        self._schema = sort_keys_df.schema
        self._sample = _collect_sorted_sample(
            sort_keys_df, self.keys, fraction, at_least=2 * stride, at_most=max_rows
        )
        self._cuts = _find_split_indices(self._sample, stride, num_partitions)

    @property
    def cut_count(self) -> int:
        return len(self._cuts)

    def cut_values(self, key: str) -> list:
        """Return the value of column ``key`` at each split point, in order."""
        return [self._sample[idx][key] for idx in self._cuts]

    def of_cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter out rows of unsplit groups, using predicates that can be pushed down to the scan."""
        for key in self.keys:
            df = df.filter(col(key).isin(sorted(set(self.cut_values(key)))))
        return df

    def numbered(
        self,
        df: DataFrame,
        name: str = SPLIT_ID_COLUMN,
        at: Sequence[str] = (),
        lead: int = 0,
    ) -> DataFrame:
        """Add each row's split ID, or the ID of the split in its group that the SQL expressions ``at`` fall into.

        A split ID is the number of preceding split points across all groups. With a ``lead``, every split
        starts at least that many rows earlier, because each sampled row is also an input row.
        """
        predicate = "true"
        for field, value in reversed(
            list(zip(self._schema.names, [*self.keys, *(at or self.order)]))
        ):
            predicate = (
                f"if(_cut.{field} = {value}, {predicate}, _cut.{field} < {value})"
            )
        boundaries = [self._sample[idx - lead]["_position"] for idx in self._cuts]
        # Binary search over the boundaries: each step determines one bit of the split ID.
        df = df.withColumn(name, lit(0))
        next_split_id = expr(f"2 * {name} + if({predicate}, 1, 0)")
        for bit in reversed(range(len(boundaries).bit_length())):
            pivots_json = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
            pivots = from_json(
                lit(f"[{pivots_json}]"), ArrayType(self._schema), _LOSSLESS_JSON_OPTIONS
            )
            df = df.withColumn("_cut", get(pivots, name)).withColumn(
                name, next_split_id
            )
        return evaluate_once(df.drop("_cut"), {name: col(name)}) if boundaries else df


def _collect_sorted_sample(
    df: DataFrame, keys: list[str], fraction: float, at_least: int, at_most: int
) -> list[Row]:
    """Collect a sorted sample of keys and their JSON ``_position``; empty if ``fraction`` yields too few rows.

    The input is scanned once. The sample is then counted and downsampled to about ``at_most`` rows.
    """
    sample, sample_count = checkpoint_and_count(df.sample(min(1.0, fraction), seed=0))
    if sample_count < at_least:
        return []
    downsampled = (
        sample.sample(min(1.0, at_most / sample_count), seed=2**32)
        .orderBy(df.columns)
        .limit(2 * at_most)
    )
    return downsampled.select(
        *keys, to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("_position")
    ).collect()


def _find_split_indices(
    sample: list[Row], stride: int, num_partitions: int
) -> list[int]:
    """Return sample indices, at least ``stride`` apart, that split each group larger than a task's share."""
    split_indices = []
    for _, indices in itertools.groupby(
        range(len(sample)), key=lambda idx: sample[idx][:-1]
    ):
        group = list(indices)
        num_splits = (
            len(group) // stride if len(group) >= len(sample) / num_partitions else 1
        )
        split_indices += [
            group[len(group) * i // num_splits] for i in range(1, num_splits)
        ]
    return split_indices
