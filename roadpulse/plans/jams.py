"""Queries for traffic jam onset, duration and propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import jams, neighbors
from roadpulse.plans.inputs import (
    BY_AVENUE_SQL,
    LINKS_SQL,
    READINGS_SQL,
    load_readings,
    status_sql,
)
from roadpulse.sources.dataset import load

_STEPS_SQL = f"""{READINGS_SQL},
steps AS (
    SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 10 MINUTE
                   THEN lag(congestion_index) OVER w END AS index_before
    FROM readings {BY_AVENUE_SQL})"""


def jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each jam episode with its start time, end time and peak congestion."""
    return jams.find_jam_episodes(load_readings(spark, data_dir))


JAM_EPISODES_SQL = f"""
WITH {_STEPS_SQL},
runs AS (
    SELECT *, count(*) FILTER (coalesce(index_before, 0) < 50) OVER w AS run
    FROM steps WHERE congestion_index >= 50 {BY_AVENUE_SQL})
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, avenue,
       min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings,
       max(congestion_index) AS peak_congestion, min(current_speed) AS min_speed
FROM runs GROUP BY avenue, run"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each avenue's status transition probabilities between consecutive readings."""
    return jams.compute_status_transitions(load_readings(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
WITH {_STEPS_SQL}
SELECT *, transitions / sum(transitions) OVER (PARTITION BY avenue, from_status) AS probability
FROM (SELECT avenue, {status_sql("index_before")} AS from_status,
             {status_sql("congestion_index")} AS to_status, count(*) AS transitions
      FROM steps WHERE index_before IS NOT NULL GROUP BY ALL)"""


def jam_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per link, how often and how soon a jam onset is followed by one on the downstream avenue."""
    return jams.compute_jam_propagation(
        load_readings(spark, data_dir), load(spark, data_dir, "avenue_links")
    )


JAM_PROPAGATION_SQL = f"""
WITH {_STEPS_SQL}, {LINKS_SQL},
starts AS (SELECT avenue, event_time FROM steps WHERE congestion_index >= 50 AND index_before < 50),
delays AS (
    SELECT src, dst, (SELECT min(epoch(b.event_time - a.event_time)) FROM starts b
                      WHERE b.avenue = dst AND b.event_time > a.event_time
                        AND b.event_time <= a.event_time + INTERVAL 15 MINUTE) AS delay
    FROM starts a JOIN links ON a.avenue = src)
SELECT src, dst, count(*) AS onsets, count(delay) AS followed, count(delay) / count(*) AS follow_rate,
       avg(delay) AS mean_delay_seconds
FROM delays GROUP BY ALL"""


def neighbor_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each link's downstream congestion with its upstream congestion lagged by 0 to 15 minutes."""
    return neighbors.compute_lag_correlation(
        load_readings(spark, data_dir), load(spark, data_dir, "avenue_links")
    )


NEIGHBOR_LAG_CORRELATION_SQL = f"""
WITH {READINGS_SQL}, {LINKS_SQL},
slots AS (
    SELECT avenue, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, avg(congestion_index) AS v
    FROM readings GROUP BY ALL)
SELECT src, dst, lag_minutes, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND max(a.v) - min(a.v) >= 1e-6 AND max(b.v) - min(b.v) >= 1e-6
            THEN corr(a.v, b.v) END AS correlation
FROM (SELECT *, unnest([0, 5, 10, 15]) AS lag_minutes FROM links JOIN slots ON avenue = src) a
JOIN slots b ON b.avenue = dst AND b.slot = a.slot + to_minutes(lag_minutes)
GROUP BY src, dst, lag_minutes"""


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of jammed avenues in each 15-minute window."""
    return jams.find_jam_clusters(
        load_readings(spark, data_dir), load(spark, data_dir, "avenue_links")
    )


JAM_CLUSTERS_SQL = f"""
WITH RECURSIVE {READINGS_SQL}, {LINKS_SQL},
jammed AS (
    SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, event_time) AS slot_start, avenue
    FROM readings WHERE congestion_index >= 50),
joined(slot_start, avenue, other) AS (
    SELECT slot_start, avenue, avenue FROM jammed
    UNION
    SELECT j.slot_start, j.avenue, l.dst
    FROM joined j JOIN (FROM links UNION SELECT dst, src FROM links) l ON l.src = j.other
    JOIN jammed k ON k.slot_start = j.slot_start AND k.avenue = l.dst)
SELECT slot_start, avenue, min(other) AS cluster_name, count(*) AS cluster_size FROM joined GROUP BY ALL"""
