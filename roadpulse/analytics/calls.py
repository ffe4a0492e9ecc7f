"""Parse traffic flow API responses and compute poller health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    json_object_keys,
    when,
)

from roadpulse.analytics.readings import PAYLOAD_FIELDS
from roadpulse.functions import clock, payloads
from roadpulse.operators.lookup import lookup_join

DAILY_QUOTA = 2_500
_HTTP_OK = 200

# Flow API JSON keys: the measurement object, and the mapping from our column names to its fields.
_MEASUREMENT_KEY = "flowSegmentData"
_MEASUREMENT_FIELDS = {
    "current_speed": "currentSpeed",
    "free_flow_speed": "freeFlowSpeed",
    "confidence": "confidence",
}


def parse_api_calls(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per call, with measurement columns and a ``failure`` reason (null on success).

    A body without the measurement key is a success with null values; a non-object measurement is a failure.
    """
    body_schema = f"{_MEASUREMENT_KEY}: struct<{', '.join(f'{key}: double' for key in _MEASUREMENT_FIELDS.values())}>"
    measurement = col("_body")[_MEASUREMENT_KEY]
    has_measurement_key = array_contains(json_object_keys("body"), _MEASUREMENT_KEY)
    failure_reason = (
        when(isnull("http_status"), "unanswered")
        .when(col("http_status") != _HTTP_OK, "refused")
        .when(isnull("_body"), "malformed_body")
        .when(measurement.isNull() & has_measurement_key, "malformed_measurement")
    )
    calls = (
        payloads.with_parsed_json(
            responses, "_body", f"if(http_status = {_HTTP_OK}, body, NULL)", body_schema
        )
        .withColumns(
            {name: measurement[key] for name, key in _MEASUREMENT_FIELDS.items()}
        )
        .withColumn("failure", failure_reason)
    )
    # Deduplicate repeated log rows after dropping the response bodies, to avoid shuffling the bodies.
    return calls.drop("body", "_body").distinct()


def calls_to_readings(calls: DataFrame, watch_points: DataFrame) -> DataFrame:
    """Convert successful calls to readings with their watch point's coordinates, keeping ``received_at``."""
    successful_calls = calls.filter(col("failure").isNull()).withColumn(
        "timestamp", clock.to_epoch("received_at")
    )
    calls_with_coords = lookup_join(
        successful_calls, watch_points, "avenue", how="left"
    )
    return calls_with_coords.select("response_id", *PAYLOAD_FIELDS, "received_at")


def compute_daily_poller_health(calls: DataFrame) -> DataFrame:
    """Compute call counts by outcome and the fraction of the daily quota used, per poller and day."""
    is_http_ok = col("http_status") == _HTTP_OK
    has_speed = col("current_speed").isNotNull()
    return calls.groupBy(
        "poller_id", clock.utc_date("received_at").alias("call_date")
    ).agg(
        count("*").alias("calls"),
        count_distinct("avenue").alias("avenues"),
        count_if(col("http_status").isNull()).alias("unanswered"),
        count_if(~is_http_ok).alias("refused"),
        count_if(is_http_ok & has_speed).alias("with_speed"),
        count_if(is_http_ok & ~has_speed).alias("without_speed"),
        (count("*") / DAILY_QUOTA).alias("quota_share"),
    )
