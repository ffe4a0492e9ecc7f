"""Health and data quality reports for the pollers, the feed and the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import calls, quality
from roadpulse.plans.inputs import (
    CALLS_SQL,
    HAS_POSITION_SQL,
    HISTORY_SQL,
    MESSAGES_SQL,
    READINGS_SQL,
    load_call_log,
    load_messages,
    load_readings,
)
from roadpulse.sources.dataset import load


def feed_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poller's daily API call outcomes and quota usage."""
    return calls.compute_daily_poller_health(
        calls.parse_api_calls(load_call_log(spark, data_dir))
    )


FEED_DAILY_HEALTH_SQL = f"""
WITH {CALLS_SQL}
SELECT poller_id, received_at::DATE AS call_date, count(*) AS calls, count(DISTINCT avenue) AS avenues,
       count(*) FILTER (http_status IS NULL) AS unanswered, count(*) FILTER (http_status <> 200) AS refused,
       count(current_speed) AS with_speed,
       count(*) FILTER (http_status = 200 AND current_speed IS NULL) AS without_speed,
       count(*) / 2500 AS quota_share
FROM calls GROUP BY ALL"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes between consecutive readings for each avenue."""
    return quality.find_reading_gaps(load_readings(spark, data_dir))


FEED_SILENCES_SQL = f"""
WITH {READINGS_SQL}
SELECT avenue, lag(event_time) OVER (PARTITION BY avenue ORDER BY event_time) AS silent_from,
       event_time AS silent_until, epoch(silent_until - silent_from) AS gap_seconds,
       floor(gap_seconds / 180)::BIGINT - 1 AS missed_polls
FROM readings QUALIFY gap_seconds > 600"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival delay statistics and out-of-order message counts."""
    return quality.compute_arrival_delays(load_messages(spark, data_dir))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {MESSAGES_SQL},
delays AS (
    SELECT arrived_at, epoch_us(arrived_at) // 1000000 - floor("timestamp")::BIGINT AS delay,
           "timestamp" < max("timestamp") OVER (PARTITION BY avenue ORDER BY arrived_at, message_id) AS behind
    FROM messages WHERE avenue IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (delay > 180) AS late_messages, count(*) FILTER (delay < 0) AS early_messages,
       count(*) FILTER (behind) AS out_of_order, avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL"""


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the speed history rows that fail each data quality check, per day."""
    return quality.count_daily_quality_issues(
        load(spark, data_dir, "speed_history"), load(spark, data_dir, "watch_points")
    )


HISTORY_QUALITY_REPORT_SQL = f"""
WITH {HISTORY_SQL}
SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'unknown') AS partition_day, count(*) AS readings,
       count(*) FILTER (avenue IS NULL) AS no_avenue,
       count(avenue) FILTER (avenue NOT IN (SELECT avenue FROM watch_points)) AS unlisted_avenue,
       count(*) FILTER (NOT {HAS_POSITION_SQL}) AS bad_coords,
       count(*) FILTER (coalesce(current_speed, -1) < 0) AS bad_speed,
       count(*) FILTER (coalesce(free_flow_speed, 0) <= 0) AS no_free_flow,
       count(*) FILTER (coalesce(confidence, -1) NOT BETWEEN 0 AND 1) AS bad_confidence,
       count(*) - count(DISTINCT (avenue, coords, event_time, current_speed, free_flow_speed, confidence))
           AS resends
FROM history GROUP BY ALL"""
