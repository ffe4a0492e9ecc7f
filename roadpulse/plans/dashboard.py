"""Queries for the dashboard views after all messages have been streamed, and for the running KPIs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.dashboard import compute_kpi_history
from roadpulse.analytics.readings import enrich_messages
from roadpulse.plans.inputs import (
    MESSAGES_SQL,
    POSITION_SQL,
    populate_serving_feed,
    load_messages,
    open_message_archive,
)
from roadpulse.sources.feeds import Feed
from roadpulse.streaming import dashboard
from roadpulse.streaming.runtime import StreamConfig, await_all_queries
from roadpulse.streaming.speed_layer import decode_served
from roadpulse.workspace import new_folder

_RECENT_SQL = f"{MESSAGES_SQL}, recent AS (FROM messages ORDER BY arrived_at DESC, message_id DESC LIMIT 50)"


def dashboard_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the last 50 served messages: mean congestion, critical points and the latest avenue."""
    return _run_and_read_view(
        spark, populate_serving_feed(spark, data_dir), decode_served, "headline"
    )


DASHBOARD_KPIS_STREAM_SQL = f"""
WITH {_RECENT_SQL}
SELECT count(*) AS messages, avg(congestion_index) AS mean_congestion,
       printf('%.1f%%', round(mean_congestion, 1)) AS mean_label,
       count(*) FILTER (status = 'Embouteillage') AS critical_points,
       last(message_id ORDER BY arrived_at, message_id) AS last_message_id,
       last(avenue ORDER BY arrived_at, message_id) AS last_avenue
FROM recent"""


def dashboard_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's column layer for the last 50 messages."""
    return _run_and_read_view(
        spark, open_message_archive(data_dir), enrich_messages, "map_layer"
    )


DASHBOARD_MAP_LAYER_SQL = f"""
WITH {_RECENT_SQL}
SELECT message_id, avenue, {POSITION_SQL}, congestion_index, 50 * congestion_index AS elevation, status,
       CASE status WHEN 'Embouteillage' THEN [220, 20, 60, 160] WHEN 'Modere' THEN [255, 165, 0, 160]
                   ELSE [34, 139, 34, 160] END AS color,
       avenue || printf(': %.2f%%', round(congestion_index, 2)) AS tooltip
FROM recent"""


def dashboard_slowest_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten messages with the lowest speed among the last 50."""
    return _run_and_read_view(
        spark, open_message_archive(data_dir), enrich_messages, "slowest"
    )


DASHBOARD_SLOWEST_TEN_SQL = f"""
WITH {_RECENT_SQL}
SELECT (row_number() OVER (ORDER BY current_speed NULLS LAST, arrived_at, message_id))::INT AS position,
       message_id, avenue, current_speed, status
FROM recent QUALIFY position <= 10"""


def dashboard_running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as of each message."""
    return compute_kpi_history(enrich_messages(load_messages(spark, data_dir)))


DASHBOARD_RUNNING_KPIS_SQL = f"""
WITH {MESSAGES_SQL}
SELECT message_id, count(*) OVER w AS messages, avg(congestion_index) OVER w AS mean_congestion,
       count(*) FILTER (status = 'Embouteillage') OVER w AS critical_points, avenue AS last_avenue
FROM messages WINDOW w AS (ORDER BY arrived_at, message_id ROWS 49 PRECEDING)"""


def _run_and_read_view(
    spark: SparkSession, feed: Feed, decode: Callable[[DataFrame], DataFrame], name: str
) -> DataFrame:
    folder = new_folder(spark, "dashboard")
    await_all_queries(
        dashboard.start(
            spark,
            feed,
            f"{folder}/views",
            StreamConfig(f"{folder}/checkpoint"),
            [name],
            decode,
        )
    )
    return dashboard.read_view(spark, f"{folder}/views", name)
