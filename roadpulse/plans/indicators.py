"""Congestion indicators computed from the speed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import indicators
from roadpulse.plans.inputs import (
    HAS_POSITION_SQL,
    HISTORY_SQL,
    READINGS_SQL,
    ZONE_SQL,
    load_readings,
)
from roadpulse.sources.dataset import load


def city_congestion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly network-wide congestion and reading counts by status."""
    return indicators.compute_hourly_congestion(load(spark, data_dir, "speed_history"))


CITY_CONGESTION_HOURLY_SQL = f"""
WITH {HISTORY_SQL}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS readings, count(DISTINCT avenue) AS avenues,
       avg(congestion_index) AS mean_congestion, count(*) FILTER (congestion_index < 20) AS fluid_readings,
       count(*) FILTER (congestion_index >= 20 AND congestion_index < 50) AS moderate_readings,
       count(*) FILTER (congestion_index >= 50 OR congestion_index IS NULL) AS jam_readings,
       count(*) FILTER (congestion_index IS NULL) AS unknown_readings
FROM history WHERE event_time IS NOT NULL GROUP BY ALL"""


def critical_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten avenues per day by number of jammed 15-minute windows."""
    return indicators.rank_avenues_by_jam_duration(load_readings(spark, data_dir))


CRITICAL_POINTS_SQL = f"""
WITH {READINGS_SQL},
slots AS (
    SELECT avenue, time_bucket(INTERVAL 15 MINUTE, event_time) AS slot, count(*) AS n,
           count(*) FILTER (congestion_index >= 50) AS jams, max(congestion_index) AS peak
    FROM readings GROUP BY ALL),
days AS (
    SELECT slot::DATE AS event_date, avenue, count(*) FILTER (jams > n / 2) AS jam_slots,
           sum(jams)::BIGINT AS jam_readings, sum(n)::BIGINT AS readings, max(peak) AS peak_congestion
    FROM slots GROUP BY ALL)
SELECT event_date, (row_number() OVER w)::INT AS position, * EXCLUDE (event_date)
FROM days WHERE jam_slots > 0
WINDOW w AS (PARTITION BY event_date ORDER BY jam_slots DESC, jam_readings DESC, avenue)
QUALIFY position <= 10"""


def critical_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones (grid cells about 1 km wide) by their share of jam readings."""
    return indicators.rank_zones(load_readings(spark, data_dir))


CRITICAL_ZONES_SQL = f"""
WITH {READINGS_SQL},
zones AS (
    SELECT {ZONE_SQL}, count(*) AS readings, count(DISTINCT avenue) AS avenues,
           count(*) FILTER (congestion_index >= 50) AS jam_readings,
           count(*) FILTER (congestion_index >= 50) / count(*) AS jam_share,
           avg(congestion_index) AS mean_congestion
    FROM readings WHERE {HAS_POSITION_SQL} GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY jam_share DESC, readings DESC, zone_lat, zone_lon) AS position
FROM zones"""


def avenue_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each avenue's typical traffic profile by day of week and hour."""
    return indicators.build_weekly_profile(load_readings(spark, data_dir))


AVENUE_WEEKLY_PROFILE_SQL = f"""
WITH {READINGS_SQL}
SELECT avenue, (dayofweek(event_time) + 1)::INT AS day_of_week, hour(event_time)::INT AS hour,
       count(*) AS readings, count(DISTINCT event_time::DATE) AS days, avg(current_speed) AS mean_speed,
       median(current_speed) AS median_speed, avg(congestion_index) AS mean_congestion,
       count(*) FILTER (congestion_index >= 50) / count(*) AS jam_share
FROM readings GROUP BY ALL"""


def congestion_calendar_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate congestion by day type (weekday or weekend) and hour, with subtotals and a grand total."""
    return indicators.build_calendar_cube(load_readings(spark, data_dir))


CONGESTION_CALENDAR_CUBE_SQL = f"""
WITH {READINGS_SQL}
SELECT coalesce(kind, 'all') AS day_type, coalesce(h, -1)::INT AS hour, count(*) AS readings,
       count(DISTINCT avenue) AS avenues, count(*) FILTER (congestion_index >= 50) AS jam_readings,
       avg(congestion_index) AS mean_congestion
FROM (SELECT *, if(isodow(event_time) > 5, 'weekend', 'weekday') AS kind, hour(event_time) AS h FROM readings)
GROUP BY CUBE (kind, h) HAVING count(*) > 0"""


def avenue_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in mean congestion for each avenue."""
    return indicators.compute_week_over_week_change(load_readings(spark, data_dir))


AVENUE_WEEKLY_CHANGE_SQL = f"""
WITH {READINGS_SQL},
weeks AS (
    SELECT avenue, date_trunc('week', event_time)::DATE AS week_start, count(*) AS readings,
           avg(congestion_index) AS mean_congestion
    FROM readings GROUP BY ALL)
SELECT a.*, b.mean_congestion AS previous_congestion,
       a.mean_congestion - b.mean_congestion AS congestion_change
FROM weeks a LEFT JOIN weeks b ON a.avenue = b.avenue AND a.week_start = b.week_start + 7"""


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of each avenue's speed."""
    return indicators.compute_speed_percentiles(load(spark, data_dir, "speed_history"))


def jammed_avenue_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and jammed avenues, per day and over the trailing week."""
    return indicators.estimate_jammed_avenue_counts(load_readings(spark, data_dir))
