"""Transform stored history and raw messages into readings with a congestion index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from roadpulse.functions import clock, geo, payloads
from roadpulse.functions.columns import all_not_null
from roadpulse.functions.congestion import congestion_index, traffic_status
from roadpulse.operators.lookup import LookupTable
from roadpulse.operators.series import KeyedSeries

TIME_ORDER = ("event_time", "reading_id")
SLOT_SECONDS = 5 * clock.MINUTE

PAYLOAD_SCHEMA = "avenue string, coords string, timestamp double, current_speed double, free_flow_speed double, confidence double"
_PAYLOAD_TYPES = dict(field.split() for field in PAYLOAD_SCHEMA.split(","))
PAYLOAD_FIELDS = tuple(_PAYLOAD_TYPES)
# Payload fields needed to compute the congestion index and the forecasts.
CORE_FIELDS = ("avenue", "timestamp", "current_speed", "free_flow_speed")

# Columns that must be non-null for a reading to be valid.
REQUIRED_COLUMNS = ("avenue", "event_time", "current_speed")


def filter_valid_readings(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null avenue, event time and speed, and add ``congestion_index``."""
    return history.filter(all_not_null(*REQUIRED_COLUMNS)).withColumn(
        "congestion_index", congestion_index()
    )


def build_avenue_series(
    readings: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> KeyedSeries:
    """Build a series of readings keyed by avenue, ordered by event time by default."""
    return KeyedSeries(readings, ["avenue"], order_by)


def get_latest_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the event time, reading ID and ``columns`` of the latest reading for each key."""
    return (
        df.groupBy(key)
        .agg(F.max(struct(*TIME_ORDER, *columns)).alias("latest"))
        .select(key, "latest.*")
    )


def get_latest_per_avenue(history: DataFrame, *columns: str) -> DataFrame:
    """Return the latest reading for each avenue, optimized for a large history.

    If the per-avenue maximum event times can be broadcast, only the matching rows are passed to
    ``get_latest_by_key`` and sorted.
    """
    max_event_times = LookupTable(
        history.groupBy("avenue").agg(F.max("event_time").alias("event_time")),
        "avenue",
        "event_time",
    )
    # Pre-filter only with a broadcast join: shuffling the history costs more than sorting it within partitions.
    candidates = (
        max_event_times.join(history, "left_semi")
        if max_event_times.fits_broadcast
        else history
    )
    return get_latest_by_key(candidates, "avenue", *columns)


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Parse the JSON payload and add its ``fields``, ``event_time`` and a ``well_formed`` flag.

    No messages are dropped; values that cannot be parsed are null.
    """
    schema = ", ".join(f"{name}: {_PAYLOAD_TYPES[name]}" for name in fields)
    return payloads.with_parsed_json(
        messages, "_parsed", "string(payload)", schema
    ).select(
        *messages.columns,
        *(f"_parsed.{name}" for name in fields),
        clock.from_epoch("_parsed.timestamp").alias("event_time"),
        isnotnull("_parsed").alias("well_formed"),
    )


def enrich_messages(messages: DataFrame) -> DataFrame:
    """Add the payload fields, congestion index, status and date parts to every message."""
    return (
        parse_messages(messages)
        .withColumn("congestion_index", congestion_index())
        .withColumns({"status": traffic_status(), **clock.date_parts("event_time")})
    )


def message_validation_errors() -> Column:
    """Return an array of validation error codes for an enriched message, empty if the message is valid."""
    error_conditions = {
        "no_avenue": expr("avenue IS NULL OR avenue = ''"),
        "bad_coords": ~geo.has_valid_coords(),
        "no_timestamp": isnull("timestamp"),
        "no_speed": isnull("current_speed"),
        "negative_speed": expr("current_speed < 0"),
        "no_free_flow": expr("free_flow_speed IS NULL OR free_flow_speed <= 0"),
    }
    error_codes = array(
        *(when(condition, code) for code, condition in error_conditions.items())
    )
    return (
        when(zeroifnull(length("payload")) == 0, lit(["empty"]))
        .when(~col("well_formed"), lit(["malformed"]))
        .otherwise(array_compact(error_codes))
    )
