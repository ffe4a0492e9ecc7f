"""Streaming deduplication that keeps corrections and first occurrences regardless of how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    floor,
    isnull,
    lag,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from roadpulse.analytics.readings import PAYLOAD_FIELDS, PAYLOAD_SCHEMA
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.operators.lookup import lookup_join
from roadpulse.sources.feeds import ARRIVAL_ORDER, Feed
from roadpulse.sources.sinks import Sink
from roadpulse.sources.table import Table
from roadpulse.streaming.runtime import MicroBatch, StreamConfig, start_foreach_batch

DEDUP_WINDOW_SECONDS = clock.DAY

SCHEMA = f"message_id bigint, arrived_at timestamp, {PAYLOAD_SCHEMA}"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop messages whose payload was already received within the preceding ``DEDUP_WINDOW_SECONDS``.

    Within a time bucket of that length, only the first occurrence can be kept and only the last can affect
    later ones, so duplicates are partially aggregated to one row per bucket before the shuffle.
    """
    # The hash only speeds up sorting; equality is still determined by the payload fields.
    dedup_keys = ["content_hash", *PAYLOAD_FIELDS]
    hashed = messages.withColumn("content_hash", xxhash64(*PAYLOAD_FIELDS))
    buckets = hashed.groupBy(
        *dedup_keys, clock.slot_start("arrived_at", DEDUP_WINDOW_SECONDS)
    ).agg(
        F.min(struct(*ARRIVAL_ORDER, "is_new")).alias("first"),
        F.max("arrived_at").alias("last_arrival"),
    )
    previous_arrival = lag("last_arrival").over(
        Window.partitionBy(*dedup_keys).orderBy("last_arrival")
    )
    return (
        buckets.select(
            "first.*", *PAYLOAD_FIELDS, previous_arrival.alias("seen_before")
        )
        .filter(
            isnull("seen_before")
            | (
                col("arrived_at")
                > clock.add_seconds("seen_before", DEDUP_WINDOW_SECONDS)
            )
        )
        .drop("seen_before")
    )


def start(
    spark: SparkSession, source: Feed, sink: Sink, config: StreamConfig
) -> StreamingQuery:
    """Write the first occurrence of each message to the sink.

    A day of deduplication state is too large to rewrite every batch, so it is appended to a table in the
    checkpoint directory. Partitions older than yesterday are never read again and may be expired.
    """
    schema = f"{SCHEMA}, measured_hour bigint, batch string, arrival_date date"
    state_table = Table(f"{config.checkpoint}/sightings", schema, ("arrival_date",))

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.ordered_readings(
            PAYLOAD_FIELDS, all_not_null("avenue", "timestamp")
        ).select(
            *ARRIVAL_ORDER,
            *PAYLOAD_FIELDS,
            floor(col("timestamp") / clock.HOUR).alias("measured_hour"),
            lit(batch.change.sequence).alias("batch"),
            clock.utc_date("arrived_at").alias("arrival_date"),
        )
        (cutoff_date,) = incoming.agg(date_sub(F.min("arrival_date"), 1)).first()
        history = (
            state_table.recover(batch.spark)
            .read(batch.spark)
            .filter(
                (col("arrival_date") >= cutoff_date)
                & (col("batch") < batch.change.sequence)
            )
        )
        # Duplicates share an event timestamp, so only history from the same event hours is needed.
        history = lookup_join(
            history,
            incoming.select("measured_hour").distinct(),
            "measured_hour",
            how="left_semi",
        )
        combined = incoming.withColumn("is_new", lit(True)).unionByName(
            history.withColumn("is_new", lit(False))
        )
        sink.append(
            deduplicate_messages(combined).filter("is_new").drop("is_new"), batch.change
        )
        state_table.append(incoming, batch.change)

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )
