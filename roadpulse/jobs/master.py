"""Master table: one reading per (avenue, event_time) key, kept current by upserting messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, struct, when

from roadpulse import settings
from roadpulse.analytics.readings import parse_messages
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.sources.dataset import SCHEMAS
from roadpulse.sources.feeds import MESSAGE_SCHEMA
from roadpulse.sources.table import Table
from roadpulse.workspace import checkpoint, checkpoint_and_count

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

# ``source_id`` and ``arrived_at`` come from the latest message; history rows use their ``reading_id`` and null.
SCHEMA = (
    "avenue string, event_time timestamp, coords string, current_speed double, free_flow_speed double, "
    "confidence double, merge_action string, source_id bigint, arrived_at timestamp, event_date date"
)
_KEY = ("avenue", "event_time")
_VALUES = ("coords", "current_speed", "free_flow_speed", "confidence")
# Minimum number of sampled rows for a key to be treated as skewed.
_CROWDED_SAMPLES = 16


def master_table(path: str) -> Table:
    """Return the master table at ``path``, partitioned by UTC date."""
    return Table(path, SCHEMA, ("event_date",), keeps_layout=True)


def load_history(history: DataFrame, path: str, quarantine_path: str) -> None:
    """Overwrite the master table from ``history``, writing rows with a null key to ``quarantine_path``."""
    Table(quarantine_path, SCHEMAS["speed_history"]).overwrite(
        history.filter(~all_not_null(*_KEY))
    )
    readings = history.withColumn("arrived_at", lit(None).cast("timestamp"))
    master_table(path).overwrite(
        _deduplicate_and_partition_by_day(
            _prepare_merge_rows(readings, "reading_id", KEPT)
        )
    )


def merge_messages(messages: DataFrame, path: str, quarantine_path: str) -> None:
    """Upsert messages into their date partitions, keeping the latest arrival per key regardless of merge order."""
    has_null_key = ~all_not_null(*_KEY)
    parsed = checkpoint(
        parse_messages(messages).withColumn(
            "payload", when(has_null_key, col("payload"))
        )
    )
    Table(quarantine_path, MESSAGE_SCHEMA).append_missing(
        parsed.filter(has_null_key), "message_id"
    )
    updates = _prepare_merge_rows(parsed, "message_id", INSERTED)
    master_table(path).merge(
        updates,
        lambda target, source: _deduplicate_and_partition_by_day(
            target.unionByName(source)
        ),
    )


def _prepare_merge_rows(df: DataFrame, id_column: str, action: str) -> DataFrame:
    return df.filter(all_not_null(*_KEY)).select(
        *(*_KEY, *_VALUES, "arrived_at"),
        col(id_column).alias("source_id"),
        lit(action).alias("merge_action"),
        clock.utc_date("event_time").alias("event_date"),
    )


def _deduplicate_and_partition_by_day(candidates: DataFrame) -> DataFrame:
    """Deduplicate using one range shuffle that both co-locates each key's rows and limits the dates per write task.

    Skewed keys are pre-aggregated. The sample used to detect them affects only load balancing, not the result.
    """
    fraction = min(
        1.0, _CROWDED_SAMPLES / settings.MIN_SPLIT_ROWS.of(candidates.sparkSession)
    )
    sample_counts = (
        candidates.select(*_KEY).sample(fraction, seed=0).groupBy(*_KEY).count()
    )
    hot_keys, hot_key_count = checkpoint_and_count(
        sample_counts.filter(col("count") >= _CROWDED_SAMPLES)
    )
    if hot_key_count:
        regular, skewed = (
            candidates.join(broadcast(hot_keys), list(_KEY), how)
            for how in ("left_anti", "left_semi")
        )
        candidates = regular.unionByName(_winners(skewed))
    return _winners(candidates.repartitionByRange("event_date", *_KEY))


def _winners(candidates: DataFrame) -> DataFrame:
    """Return the latest record per key. A null ``arrived_at`` sorts first, so messages override history rows."""
    in_history, in_messages = (
        bool_or(col("merge_action") != excluded) for excluded in (INSERTED, KEPT)
    )
    action = when(~in_messages, KEPT).when(~in_history, INSERTED).otherwise(UPDATED)
    latest = F.max(struct("arrived_at", "source_id", *_VALUES))
    grouped = candidates.groupBy("event_date", *_KEY).agg(
        latest.alias("winner"), action.alias("merge_action")
    )
    return grouped.select("*", "winner.*").drop("winner")
