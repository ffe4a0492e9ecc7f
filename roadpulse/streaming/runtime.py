"""Helpers for starting streaming jobs and persisting state between micro-batches.

Order-dependent jobs store their state as a few ordinary rows per avenue. They prepend these rows to each
batch and apply the same operators as the batch analytics. Unlike keyed state in Python, this allows
reads across avenues and avoids sending a skewed avenue to a single task.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.analytics.readings import CORE_FIELDS, REQUIRED_COLUMNS, parse_messages
from roadpulse.functions.columns import all_not_null
from roadpulse.functions.congestion import congestion_index
from roadpulse.operators.pieces import ensure_min_partitions
from roadpulse.sources.feeds import ARRIVAL_ORDER, MESSAGE_SCHEMA
from roadpulse.sources.files import Files
from roadpulse.sources.table import IdempotencyKey, Table, create_empty_df, store

# Sort order for ``MicroBatch.continued``: state rows precede all new rows, including late messages from a
# lagging topic partition.
DELIVERY_ORDER = ("is_new", *ARRIVAL_ORDER)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings; without an ``interval``, the job processes available data and stops.

    Invalid messages go unchanged to the dead-letter table at ``set_aside`` (by default under ``checkpoint``).
    """

    checkpoint: str
    interval: str | None = None
    set_aside: str | None = None

    @property
    def set_aside_table(self) -> Table:
        return Table(self.set_aside or f"{self.checkpoint}/set_aside", MESSAGE_SCHEMA)


class MicroBatch:
    """A single micro-batch. Pass its idempotency key, ``change``, to sinks to avoid duplicate writes on retry."""

    def __init__(
        self, df: DataFrame, batch_id: int, config: StreamConfig, cleanup: ExitStack
    ):
        self.rows, self.spark = df, df.sparkSession
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.change = IdempotencyKey(query_id, f"{batch_id:010d}")
        self._number = batch_id
        self._schedule = config
        self._cleanup = cleanup

    def messages(self) -> DataFrame:
        """Return the batch's messages with enough partitions to parse them on all cores."""
        return ensure_min_partitions(self.rows, "message_id")

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the batch ends."""
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def readings(
        self, fields: Sequence[str] = CORE_FIELDS, usable: Column | None = None
    ) -> DataFrame:
        """Return parsed messages that satisfy ``usable``, with their congestion index, and dead-letter the rest.

        By default, a message is valid if it has an avenue, a time and a speed.
        """
        is_valid = coalesce(
            all_not_null(*REQUIRED_COLUMNS) if usable is None else usable, lit(False)
        )
        validated = parse_messages(self.messages(), fields).withColumn(
            "usable", is_valid
        )
        validated = self.cache(
            validated.withColumn("payload", when(~col("usable"), col("payload")))
        )
        self._schedule.set_aside_table.append(
            validated.filter(~col("usable")), self.change
        )
        valid_readings = validated.filter("usable").drop(
            "payload", "usable", "well_formed"
        )
        return valid_readings.withColumn("congestion_index", congestion_index())

    def ordered_readings(
        self, fields: Sequence[str] = CORE_FIELDS, usable: Column | None = None
    ) -> DataFrame:
        """Return ``readings`` for an order-dependent job, logging a warning if the batch is out of order."""
        arrival_micros = unix_micros("arrived_at")
        high_watermark = self.recall_note("last_arrival", 0)
        ((min_arrival, max_arrival),) = self.rows.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).collect()
        if min_arrival is not None and min_arrival < high_watermark:
            message = "Batch %d at %s is out of order: it begins %.3f s before the end of an earlier one."
            _log.warning(
                message,
                self._number,
                self._schedule.checkpoint,
                (high_watermark - min_arrival) / 1e6,
            )
        self.note("last_arrival", max(high_watermark, max_arrival or 0))
        return self.readings(fields, usable)

    def recall_note(self, name: str, initial_value: Any) -> Any:
        """Load the previous batch's JSON state for ``name``, or return ``initial_value`` in the first batch."""
        path = self._memory(name, self._number - 1)
        return (
            json.loads(Files(self.spark, path).read_text(path))
            if self._number
            else initial_value
        )

    def note(self, name: str, value: Any) -> None:
        """Save a small value as JSON state for the next batch. Every batch must rewrite each named state."""
        path = self._memory(name, self._number)
        Files(self.spark, path).write_text(path, json.dumps(value))

    def recall(self, name: str, schema: str) -> DataFrame:
        """Load the previous batch's state rows for ``name``, or return an empty DataFrame in the first batch."""
        if self._number == 0:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self._memory(name, self._number - 1)
        )

    def remember(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as state for the next batch and read it back. Every batch must rewrite each named state."""
        return store(df, self._memory(name, self._number))

    def continued(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the state rows saved under ``name``, flagging the rows from ``df`` with ``is_new``."""
        state_df = self.recall(name, df.schema.toDDL())
        return df.withColumn("is_new", lit(True)).unionByName(
            state_df.withColumn("is_new", lit(False))
        )

    def _memory(self, name: str, batch_id: int) -> str:
        """Return the state path. Two alternating paths are enough because only the last batch is ever retried."""
        return f"{self._schedule.checkpoint}/memory/{name}/{batch_id % 2}"


def start_foreach_batch(
    stream: DataFrame, handler: Callable[[MicroBatch], None], config: StreamConfig
) -> StreamingQuery:
    """Start a query that calls ``handler`` on every micro-batch of the stream."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            handler(MicroBatch(batch_df, batch_id, config, cleanup))

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("append").option(
        "checkpointLocation", f"{config.checkpoint}/position"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
