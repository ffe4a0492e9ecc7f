"""Sinks for streaming jobs. ``Table`` implements ``Sink`` directly; feeds and the console use these adapters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, xxhash64

from roadpulse.sources.feeds import Feed, KafkaFeed, open_feed, to_messages
from roadpulse.sources.table import IdempotencyKey, Table


class Sink(Protocol):
    """A destination for micro-batches. ``idempotency_key`` stays the same when a batch is retried."""

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None: ...


@dataclass(frozen=True)
class FeedSink:
    """Publishes every row as a JSON message."""

    feed: Feed

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        if "message_id" not in df.columns:
            # Rows with no single source message use a content hash as their ID.
            df = df.withColumns(
                {"message_id": xxhash64(*df.columns), "arrived_at": current_timestamp()}
            )
        self.feed.publish(df, idempotency_key, to_messages)


class ConsoleSink:
    """Prints the first rows of each batch and stores nothing. Use only to preview a job, with a separate checkpoint."""

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        df.show(truncate=False)


def open_sink(uri: str, schema: str) -> Sink:
    """Return a console sink for ``preview``, a feed sink for a Kafka URI, or else a Parquet table with ``schema``."""
    if uri == "preview":
        return ConsoleSink()
    feed = open_feed(uri)
    return FeedSink(feed) if isinstance(feed, KafkaFeed) else Table(uri, schema)
