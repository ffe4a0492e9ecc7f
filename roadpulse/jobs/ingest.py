"""Ingest the pollers' API call log and publish reading messages to the input feed."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull, lit, to_json

from roadpulse.analytics.calls import calls_to_readings, parse_api_calls
from roadpulse.analytics.readings import PAYLOAD_FIELDS, PAYLOAD_SCHEMA
from roadpulse.functions import clock, payloads
from roadpulse.sources.feeds import MESSAGE_SCHEMA, Feed
from roadpulse.sources.files import Files
from roadpulse.sources.table import IdempotencyKey, Table
from roadpulse.workspace import checkpoint_and_aggregate

READING_SCHEMA = f"response_id bigint, {PAYLOAD_SCHEMA}"
FAILURE_SCHEMA = "response_id bigint, poller_id bigint, avenue string, received_at timestamp, http_status int, failure string"


def publish_calls(
    responses: DataFrame,
    watch_points: DataFrame,
    feed: Feed,
    failures_path: str,
    delivery_log_path: str,
) -> None:
    """Publish one message per successful call and record failed calls, skipping those already processed.

    Deduplication reads only the date partitions of the incoming calls. It never reads the feed, so feed retention
    does not affect it. A delivery log partition can be expired once its calls will no longer be replayed.
    """
    spark = responses.sparkSession
    parsed = parse_api_calls(responses).withColumn("day", clock.utc_date("received_at"))
    calls, days_json = checkpoint_and_aggregate(parsed, to_json(collect_set("day")))
    messages = calls_to_readings(calls, watch_points).select(
        col("response_id").alias("message_id"),
        col("received_at").alias("arrived_at"),
        payloads.encode("response_id", *PAYLOAD_FIELDS).alias("payload"),
    )
    _DeliveryLog(spark, delivery_log_path, feed).publish_new(
        messages, json.loads(days_json)
    )
    failures = Table(failures_path, f"{FAILURE_SCHEMA}, day date", ("day",))
    existing_failures = _read_day_partitions(spark, failures, json.loads(days_json))
    failures.append(
        calls.filter(isnotnull("failure")).join(
            existing_failures, "response_id", "left_anti"
        )
    )


class _DeliveryLog:
    """Write-ahead log of feed messages, partitioned by day, used to resume a delivery after a crash."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self._table = Table(
            path, f"{MESSAGE_SCHEMA}, delivery string, day date", ("day",)
        )
        self._spark = spark
        self._feed = feed
        self._files = Files(spark, path)
        self._note = f"{path}/_under_way"

    def publish_new(self, messages: DataFrame, days: list[str]) -> None:
        self._finish_delivery()
        delivery_id = uuid.uuid4().hex
        unsent = messages.join(
            _read_day_partitions(self._spark, self._table, days),
            "message_id",
            "left_anti",
        )
        self._files.write_text(self._note, json.dumps([delivery_id, days]))
        self._table.append(
            unsent.withColumns(
                {"delivery": lit(delivery_id), "day": clock.utc_date("arrived_at")}
            )
        )
        self._finish_delivery()

    def _finish_delivery(self) -> None:
        if pending_marker := self._files.read_text(self._note):
            delivery_id, days = json.loads(pending_marker)
            messages = _read_day_partitions(self._spark, self._table, days).filter(
                col("delivery") == delivery_id
            )
            self._feed.publish(messages, IdempotencyKey("ingest", delivery_id))
            self._files.write_text(self._note, "")


def _read_day_partitions(
    spark: SparkSession, table: Table, days: list[str]
) -> DataFrame:
    return table.recover(spark).read(spark).filter(col("day").cast("string").isin(days))
