"""Tuning settings read from the Spark session config. They affect partitioning and batching, never results."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate minimum number of rows in each split of a group.
MIN_SPLIT_ROWS = Setting("spark.roadpulse.minPieceRows", 50_000)
# Maximum number of road graph edges that a task processes at a time.
MAX_CELL_EDGES = Setting("spark.roadpulse.cellEdges", 250_000)
# Number of neighboring avenue pairs held per task. Also caps the readings that a task processes at a time.
BLOCK_PAIRS = Setting("spark.roadpulse.blockPairs", 1_000_000)
# Number of micro-batches used to replay an archived feed to a stateful job.
REPLAY_BATCHES = Setting("spark.roadpulse.replayBatches", 2)
# Number of micro-batches between compactions of the updates appended to a serving table.
COMPACTION_INTERVAL = Setting("spark.roadpulse.foldEvery", 60)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
