"""A serving feed consumer that records the messages it receives and their delivery order."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.ranking import add_global_row_number
from roadpulse.sources.feeds import MESSAGE_SCHEMA, Feed
from roadpulse.sources.table import Table
from roadpulse.streaming.runtime import MicroBatch, StreamConfig, start_foreach_batch


def receipt_table(path: str) -> Table:
    return Table(path, f"position bigint, {MESSAGE_SCHEMA}")


def start(
    spark: SparkSession, feed: Feed, path: str, config: StreamConfig
) -> StreamingQuery:
    """Store every message with a 1-based ``position`` derived from feed order rather than message content."""

    def process_batch(batch: MicroBatch) -> None:
        received_count = batch.recall_note("received", 0)
        numbered = add_global_row_number(
            batch.rows, ["place"], "position", start=received_count + 1
        )
        receipt_table(path).append(numbered, batch.change)
        batch.note("received", received_count + numbered.count())

    return start_foreach_batch(
        feed.placed_stream(spark, config.checkpoint), process_batch, config
    )
