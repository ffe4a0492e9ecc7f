"""Streaming refresh of the dashboard's materialized views."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.analytics import dashboard
from roadpulse.operators.ranking import last_n_per_group
from roadpulse.sources.feeds import MESSAGE_SCHEMA, Feed
from roadpulse.sources.table import create_empty_df
from roadpulse.sources.views import VersionedView
from roadpulse.streaming.runtime import MicroBatch, StreamConfig, start_foreach_batch
from roadpulse.streaming.speed_layer import decode_served

VIEWS = {
    "headline": dashboard.headline,
    "map_layer": dashboard.map_layer,
    "slowest": dashboard.slowest,
}


def start(
    spark: SparkSession,
    feed: Feed,
    views_path: str,
    config: StreamConfig,
    views: Sequence[str] = tuple(VIEWS),
    decode: Callable[[DataFrame], DataFrame] = decode_served,
) -> StreamingQuery:
    """Publish the named ``views`` under ``views_path`` after every batch of the serving feed.

    Pass ``enrich_messages`` as ``decode`` to read directly from the input feed instead.
    """

    def process_batch(batch: MicroBatch) -> None:
        # Filter first so that only the few retained messages are decoded.
        messages = batch.rows.unionByName(batch.recall("recent", MESSAGE_SCHEMA))
        recent = decode(
            batch.remember("recent", dashboard.get_recent_messages(messages))
        )
        for name in views:
            VersionedView(f"{views_path}/{name}").publish(VIEWS[name](recent))

    return start_foreach_batch(
        feed.stream(spark, config.checkpoint), process_batch, config
    )


def read_view(spark: SparkSession, views_path: str, name: str) -> DataFrame:
    """Read the latest published version of a view."""
    return VersionedView(f"{views_path}/{name}").read(spark)


class AvenueView:
    """A view of each avenue's latest message by event time, created empty at job startup if missing."""

    def __init__(self, spark: SparkSession, views_path: str, name: str, schema: str):
        self._view = VersionedView(f"{views_path}/{name}")
        if not self._view.exists(spark):
            self._view.publish(create_empty_df(spark, schema))

    def update(self, df: DataFrame) -> None:
        """Upsert the latest message for each avenue. Idempotent, so batch retries are safe."""
        current = self._view.read(df.sparkSession)
        self._view.publish(
            last_n_per_group(
                current.union(df.select(current.columns)),
                ["avenue"],
                ["timestamp", "message_id"],
            )
        )
