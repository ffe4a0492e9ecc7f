"""Queries that run stateful streaming jobs over the stored messages and read back their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from roadpulse.plans.inputs import (
    HAS_POSITION_SQL,
    MESSAGES_SQL,
    READINGS_SQL,
    ZONE_SQL,
    neighborhood_sql,
    stream_in_order,
    stream_unordered,
)
from roadpulse.sources.dataset import load
from roadpulse.sources.feeds import FolderFeed, from_messages
from roadpulse.sources.table import Table
from roadpulse.streaming import alerts, enrichment, resends, tables
from roadpulse.workspace import new_folder


def congestion_lags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid message with its avenue's three previous congestion indexes, in arrival order."""
    work_dir = new_folder(spark, "lags")
    output_table = Table(f"{work_dir}/output", enrichment.LAGS_SCHEMA)
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, config: enrichment.start_lag_enrichment(
            spark, feed, output_table, config
        ),
    )
    return output_table.read(spark)


CONGESTION_LAGS_STREAM_SQL = f"""
WITH {MESSAGES_SQL}
SELECT message_id, avenue, congestion_index, lag(congestion_index, 1, 0) OVER w AS lag1,
       lag(congestion_index, 2, 0) OVER w AS lag2, lag(congestion_index, 3, 0) OVER w AS lag3
FROM live WINDOW w AS (PARTITION BY avenue ORDER BY arrived_at, message_id)"""


def neighbor_congestion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid message with the congestion last received from avenues within two hops."""
    work_dir = new_folder(spark, "neighbors")
    links_df = load(spark, data_dir, "avenue_links")
    output_table = Table(f"{work_dir}/output", enrichment.NEIGHBORS_SCHEMA)
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, config: enrichment.start_neighbor_enrichment(
            feed, links_df, output_table, config
        ),
    )
    return output_table.read(spark)


NEIGHBOR_CONGESTION_STREAM_SQL = f"""
WITH {MESSAGES_SQL}, {neighborhood_sql("live", "arrived_at, message_id")}
SELECT message_id, avenue, neighbor_congestion, avenues_seen FROM around"""


def latest_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each avenue's latest state into a serving table and return the table."""
    work_dir = new_folder(spark, "latest-state")
    table_path = f"{work_dir}/table"
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, config: tables.start_latest_state(spark, feed, table_path, config),
    )
    return tables.state_table(table_path).read(spark).drop("timestamp", "bucket")


LATEST_STATE_UPSERT_STREAM_SQL = f"""
WITH {MESSAGES_SQL}
SELECT avenue, message_id, event_time, coords, current_speed, congestion_index, status,
       count(*) OVER (PARTITION BY avenue) AS messages
FROM live QUALIFY row_number() OVER (PARTITION BY avenue ORDER BY "timestamp" DESC, message_id DESC) = 1"""


def zone_congestion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the serving table of congestion per zone over 15-minute sliding windows."""
    work_dir = new_folder(spark, "zones")
    table_path = f"{work_dir}/table"
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, config: tables.start_zones(spark, feed, table_path, config),
    )
    return tables.zone_table(table_path).read(spark).drop("congestion_sum", "period")


ZONE_CONGESTION_STREAM_SQL = f"""
WITH {MESSAGES_SQL}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start, {ZONE_SQL},
       count(*) AS messages, count(*) FILTER (congestion_index >= 50) AS jam_messages,
       avg(congestion_index) AS mean_congestion
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM messages)
WHERE current_speed IS NOT NULL AND {HAS_POSITION_SQL} AND arrived_at <= event_time + INTERVAL 30 MINUTE
GROUP BY ALL"""


def forecast_overlay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each avenue's 5-minute mean speeds with the baseline forecast."""
    work_dir = new_folder(spark, "overlay")
    table_path = f"{work_dir}/table"
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, config: tables.start_overlay(spark, feed, table_path, config),
    )
    scored_df = (
        tables.overlay_table(table_path).read(spark).filter(isnotnull("forecast_error"))
    )
    return scored_df.select(
        "avenue",
        "slot_start",
        "messages",
        "actual_speed",
        "forecast_speed",
        "forecast_error",
    )


FORECAST_OVERLAY_STREAM_SQL = f"""
WITH {MESSAGES_SQL},
slots AS (
    SELECT avenue, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start, count(*) AS messages,
           avg(current_speed) AS actual_speed
    FROM live GROUP BY ALL)
SELECT a.*, b.actual_speed AS forecast_speed, b.actual_speed - a.actual_speed AS forecast_error
FROM slots a JOIN slots b ON a.avenue = b.avenue AND a.slot_start = b.slot_start + INTERVAL 15 MINUTE"""


def resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the messages, dropping any that arrive within 24 hours of the previous copy."""
    work_dir = new_folder(spark, "resends")
    output_table = Table(f"{work_dir}/output", resends.SCHEMA)
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, config: resends.start(spark, feed, output_table, config),
    )
    return output_table.read(spark).select(
        "message_id", "avenue", "timestamp", "current_speed"
    )


RESEND_FILTER_STREAM_SQL = f"""
WITH {MESSAGES_SQL}
SELECT message_id, avenue, "timestamp", current_speed
FROM messages WHERE avenue IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY avenue, coords, "timestamp", current_speed, free_flow_speed, confidence
             ORDER BY arrived_at, message_id)
QUALIFY coalesce(arrived_at > lag(arrived_at) OVER w + INTERVAL 24 HOUR, true)"""


def jam_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert whenever a jam starts or clears on an avenue, and return the alerts."""
    work_dir = new_folder(spark, "jam-alerts")
    alert_feed = FolderFeed(f"{work_dir}/alerts")
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, config: alerts.start_jam_alerts(spark, feed, alert_feed, config),
    )
    return from_messages(alert_feed.read(spark), alerts.JAM_SCHEMA).drop(
        "arrived_at", "value"
    )


JAM_ALERT_STREAM_SQL = f"""
WITH {MESSAGES_SQL},
accepted AS (
    SELECT *, congestion_index >= 50 AS jammed FROM live
    WINDOW w AS (PARTITION BY avenue ORDER BY arrived_at, message_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
    QUALIFY coalesce("timestamp" > max("timestamp") OVER w, true)),
changes AS (
    SELECT * FROM accepted
    QUALIFY jammed <> lag(jammed, 1, false) OVER (PARTITION BY avenue ORDER BY "timestamp"))
SELECT message_id, avenue, if(jammed, 'raised', 'cleared') AS alert, event_time, congestion_index,
       if(jammed, NULL, epoch(event_time - lag(event_time) OVER w))::BIGINT AS jam_seconds
FROM changes WINDOW w AS (PARTITION BY avenue ORDER BY "timestamp")"""


def unusual_slowdown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return alerts for speeds far below the avenue's historical median for that hour and day type."""
    work_dir = new_folder(spark, "slowdowns")
    history_df = load(spark, data_dir, "speed_history")
    alert_feed = FolderFeed(f"{work_dir}/alerts")
    stream_unordered(
        data_dir,
        work_dir,
        lambda feed, config: alerts.start_slowdown_alerts(
            feed, history_df, alert_feed, config
        ),
    )
    return from_messages(alert_feed.read(spark), alerts.SLOWDOWN_SCHEMA).drop(
        "arrived_at", "value"
    )


UNUSUAL_SLOWDOWN_STREAM_SQL = f"""
WITH {READINGS_SQL}, {MESSAGES_SQL},
usual AS (
    SELECT avenue, hour(event_time) AS h, isodow(event_time) > 5 AS weekend,
           median(current_speed) AS usual_speed, count(*) AS history_readings
    FROM readings GROUP BY ALL)
SELECT message_id, live.avenue, event_time, current_speed, usual_speed, history_readings
FROM live JOIN usual ON live.avenue = usual.avenue AND hour(event_time) = h AND (isodow(event_time) > 5) = weekend
WHERE history_readings >= 10 AND current_speed < usual_speed / 2"""
