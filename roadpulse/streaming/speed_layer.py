"""Speed layer that enriches every message and writes it to the date-partitioned lake and the serving feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, make_date, size, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.analytics.readings import (
    PAYLOAD_FIELDS,
    enrich_messages,
    message_validation_errors,
)
from roadpulse.functions import clock
from roadpulse.sources.feeds import (
    ARRIVAL_ORDER,
    MESSAGE_SCHEMA,
    Feed,
    from_messages,
    to_messages,
)
from roadpulse.sources.table import Table
from roadpulse.streaming.runtime import (
    MicroBatch,
    StreamConfig,
    start_foreach_batch,
    await_all_queries,
)

LAKE_INTERVAL = "3 minutes"
SERVING_INTERVAL = "1 second"
DATE_PARTITION_COLUMNS = ("year", "month", "day")
LAKE_SCHEMA = (
    "message_id bigint, avenue string, coords string, timestamp double, current_speed double, "
    "free_flow_speed double, confidence double, congestion_index double, status string, "
    "event_time timestamp, year int, month int, day int"
)
SERVING_SCHEMA = LAKE_SCHEMA.replace("event_time timestamp", "event_time string")
QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reasons array<string>, served_status string"


def lake_table(path: str) -> Table:
    """Return the table of enriched messages, partitioned by UTC event date."""
    return Table(path, LAKE_SCHEMA, DATE_PARTITION_COLUMNS)


def quarantine_table(path: str) -> Table:
    """Return the table of raw invalid messages, their errors and the status they would have been served with."""
    return Table(path, QUARANTINE_SCHEMA)


def start(
    spark: SparkSession,
    source: Feed,
    lake_path: str | None,
    serving: Feed | None,
    checkpoint: str,
    lake_interval: str | None = LAKE_INTERVAL,
    serving_interval: str | None = SERVING_INTERVAL,
) -> list[StreamingQuery]:
    """Start one query per configured sink, each with its own trigger and directory under ``checkpoint``.

    Lake writes therefore never block serving. A query without an interval processes available data and stops.
    """
    queries = []
    if serving:
        queries.append(
            start_serving(
                spark,
                source,
                serving,
                StreamConfig(f"{checkpoint}/serving", serving_interval),
            )
        )
    if lake_path:
        queries.append(
            start_lake(
                spark,
                source,
                lake_path,
                StreamConfig(f"{checkpoint}/lake", lake_interval),
            )
        )
    return queries


def run_available_now(
    spark: SparkSession,
    source: Feed,
    lake_path: str | None,
    serving: Feed | None,
    checkpoint: str,
) -> None:
    """Write all available messages to the configured sinks, then stop."""
    await_all_queries(
        *start(
            spark,
            source,
            lake_path,
            serving,
            checkpoint,
            lake_interval=None,
            serving_interval=None,
        )
    )


def start_serving(
    spark: SparkSession, source: Feed, serving: Feed, config: StreamConfig
) -> StreamingQuery:
    """Enrich every message and publish it to the serving feed in arrival order."""

    def process_batch(batch: MicroBatch) -> None:
        serving.publish(
            batch.rows,
            batch.change,
            lambda messages: encode_serving_messages(enrich_messages(messages)),
        )

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )


def start_lake(
    spark: SparkSession, source: Feed, lake_path: str, config: StreamConfig
) -> StreamingQuery:
    """Append enriched messages to the lake, avoiding Spark's file sink because its metadata log prevents compaction."""

    def process_batch(batch: MicroBatch) -> None:
        lake_table(lake_path).append(enrich_messages(batch.messages()), batch.change)

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )


def encode_serving_messages(enriched: DataFrame) -> DataFrame:
    """Serialize enriched messages for the serving feed as JSON with the fields of ``SERVING_SCHEMA``."""
    event_time = clock.format_utc("event_time").alias("event_time")
    fields = [
        *PAYLOAD_FIELDS,
        "congestion_index",
        "status",
        event_time,
        *DATE_PARTITION_COLUMNS,
    ]
    return to_messages(enriched.select(*ARRIVAL_ORDER, *fields))


def decode_served(messages: DataFrame) -> DataFrame:
    """Deserialize serving feed messages into rows, as a consumer would."""
    return from_messages(messages, SERVING_SCHEMA)


def start_validation(
    spark: SparkSession,
    source: Feed,
    clean_path: str,
    quarantine_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Write valid messages to the clean lake and quarantine the rest with their payload and validation errors."""
    clean_lake = lake_table(clean_path)
    quarantine = quarantine_table(quarantine_path)

    def process_batch(batch: MicroBatch) -> None:
        is_valid = size("reasons") == 0
        validated = enrich_messages(batch.messages()).withColumn(
            "reasons", message_validation_errors()
        )
        validated = batch.cache(
            validated.withColumn("payload", when(~is_valid, col("payload")))
        )
        clean_lake.append(validated.filter(is_valid), batch.change)
        quarantine.append(
            validated.filter(~is_valid).withColumnRenamed("status", "served_status"),
            batch.change,
        )

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )


def reconcile(spark: SparkSession, lake_path: str, serving: Feed) -> DataFrame:
    """Compare lake row counts with distinct served message counts by day and status; the two should match."""
    group_cols = [
        clock.day_label(make_date(*DATE_PARTITION_COLUMNS)).alias("partition_day"),
        "status",
    ]
    lake_df = lake_table(lake_path).read(spark)
    served_df = decode_served(serving.read(spark))
    lake_counts = lake_df.groupBy(*group_cols).agg(
        count("*").alias("lake_rows"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
    )
    served_counts = served_df.groupBy(*group_cols).agg(
        count_distinct("message_id").alias("served_messages")
    )
    return (
        lake_counts.join(served_counts, ["partition_day", "status"], "full")
        .fillna(0, ["lake_rows", "served_messages"])
        .select(
            "partition_day",
            "status",
            "lake_rows",
            "served_messages",
            "first_message_id",
            "last_message_id",
        )
    )
