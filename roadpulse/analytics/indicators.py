"""Congestion metrics at city, zone and avenue level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from roadpulse.functions import clock, geo
from roadpulse.functions.columns import evaluate_once, all_not_null
from roadpulse.functions.congestion import (
    FLUID,
    JAMMED,
    MODERATE,
    congestion_index,
    is_jammed,
    traffic_status,
)
from roadpulse.operators.ranking import first_n_per_group, add_global_row_number
from roadpulse.operators.series import KeyedSeries

QUARTER_HOUR = 15 * clock.MINUTE

# These give a 0.1% rank error for quantiles and a standard error below 1% for HLL distinct counts.
_QUANTILE_ACCURACY = 1_000
_SKETCH_BITS = 14


def congestion_aggregates() -> list[Column]:
    """Return the aggregate expressions shared by most reports."""
    return [
        count("*").alias("readings"),
        count_if(is_jammed()).alias("jam_readings"),
        F.sum("congestion_index").alias("congestion_sum"),
    ]


def merged_congestion_aggregates() -> list[Column]:
    """Return expressions that roll up per-avenue ``congestion_aggregates`` rows, weighting readings equally."""
    return [
        F.sum("readings").alias("readings"),
        count_distinct("avenue").alias("avenues"),
        F.sum("jam_readings").alias("jam_readings"),
        (F.sum("congestion_sum") / F.sum("readings")).alias("mean_congestion"),
    ]


def compute_hourly_congestion(history: DataFrame) -> DataFrame:
    """Compute hourly network-wide congestion. ``unknown_readings`` count as jams only because a speed is missing."""
    status = traffic_status()
    return (
        history.filter(all_not_null("event_time"))
        .withColumn("congestion_index", congestion_index())
        .groupBy(clock.slot_start("event_time", clock.HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            count_distinct("avenue").alias("avenues"),
            avg("congestion_index").alias("mean_congestion"),
            count_if(status == FLUID).alias("fluid_readings"),
            count_if(status == MODERATE).alias("moderate_readings"),
            count_if(status == JAMMED).alias("jam_readings"),
            count_if(col("congestion_index").isNull()).alias("unknown_readings"),
        )
    )


def rank_avenues_by_jam_duration(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` avenues by jammed 15-minute slots, a metric not inflated by frequent polling."""
    slot_stats = readings.groupBy(
        "avenue", clock.slot_start("event_time", QUARTER_HOUR).alias("slot_start")
    ).agg(*congestion_aggregates(), F.max("congestion_index").alias("peak_congestion"))
    daily_stats = slot_stats.groupBy(
        clock.utc_date("slot_start").alias("event_date"), "avenue"
    ).agg(
        count_if(2 * col("jam_readings") > col("readings")).alias("jam_slots"),
        F.sum("jam_readings").alias("jam_readings"),
        F.sum("readings").alias("readings"),
        F.max("peak_congestion").alias("peak_congestion"),
    )
    order_cols = [desc("jam_slots"), desc("jam_readings"), "avenue"]
    top_avenues = first_n_per_group(
        daily_stats.filter(col("jam_slots") > 0),
        ["event_date"],
        order_cols,
        top_n,
        rank="position",
    )
    return top_avenues.select("event_date", "position", *daily_stats.columns[1:])


def rank_zones(readings: DataFrame) -> DataFrame:
    """Rank all map zones by their share of jammed readings."""
    zone_stats = (
        evaluate_once(
            readings.groupBy("coords", "avenue").agg(*congestion_aggregates()),
            geo.zone_columns(),
        )
        .filter(all_not_null("zone_lat", "zone_lon"))
        .groupBy("zone_lat", "zone_lon")
        .agg(*merged_congestion_aggregates())
        .withColumn("jam_share", col("jam_readings") / col("readings"))
        .select(
            "zone_lat",
            "zone_lon",
            "readings",
            "avenues",
            "jam_readings",
            "jam_share",
            "mean_congestion",
        )
    )
    return add_global_row_number(
        zone_stats,
        [desc("jam_share"), desc("readings"), "zone_lat", "zone_lon"],
        "position",
    )


def build_calendar_cube(readings: DataFrame) -> DataFrame:
    """Build a congestion cube by day type and hour; subtotals have ``day_type`` 'all' or ``hour`` -1."""
    day_type = when(clock.weekend_flag("event_time") == 1, "weekend").otherwise(
        "weekday"
    )
    return (
        readings.groupBy(
            "avenue",
            day_type.alias("day_type"),
            clock.utc_hour("event_time").alias("hour"),
        )
        .agg(*congestion_aggregates())
        .cube("day_type", "hour")
        .agg(*merged_congestion_aggregates())
        .fillna({"day_type": "all", "hour": -1})
    )


def build_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute each avenue's baseline traffic metrics by day of week and hour."""
    group_cols = ["avenue", "day_of_week", "hour"]
    return (
        _with_middle_speed(readings, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("readings"),
            count_distinct(clock.utc_date("event_time")).alias("days"),
            avg("current_speed").alias("mean_speed"),
            avg("middle_speed").alias("median_speed"),
            avg("congestion_index").alias("mean_congestion"),
            avg(is_jammed().cast("int")).alias("jam_share"),
        )
    )


def compute_median_speeds(readings: DataFrame) -> DataFrame:
    """Compute each avenue's median speed by hour, separately for weekdays and weekends."""
    group_cols = ["avenue", "hour", "is_weekend"]
    return (
        _with_middle_speed(readings, group_cols)
        .groupBy(*group_cols)
        .agg(
            avg("middle_speed").alias("usual_speed"),
            count("*").alias("history_readings"),
        )
    )


def compute_week_over_week_change(readings: DataFrame) -> DataFrame:
    """Compute the change in each avenue's weekly mean congestion from the previous calendar week."""
    weekly_stats = readings.groupBy(
        "avenue", clock.week_start("event_time").alias("week_start")
    ).agg(
        count("*").alias("readings"), avg("congestion_index").alias("mean_congestion")
    )
    previous_week_window = (
        Window.partitionBy("avenue")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.withColumn(
        "previous_congestion", F.max("mean_congestion").over(previous_week_window)
    ).withColumn(
        "congestion_change", col("mean_congestion") - col("previous_congestion")
    )


def compute_speed_percentiles(history: DataFrame) -> DataFrame:
    """Compute approximate p15, p50 and p85 speeds per avenue using mergeable, bounded-size sketches."""
    percentiles = (15, 50, 85)
    quantiles = percentile_approx(
        "current_speed", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        history.filter(all_not_null("avenue", "current_speed"))
        .groupBy("avenue")
        .agg(
            count("*").alias("readings"),
            *(quantiles[i].alias(f"speed_p{p}") for i, p in enumerate(percentiles)),
        )
    )


def estimate_jammed_avenue_counts(readings: DataFrame) -> DataFrame:
    """Estimate daily distinct counts of reporting and jammed avenues, and a trailing 7-day jammed count, with HLL."""
    # Hash the name because HLL sketches skip empty strings, and an empty string is a valid avenue name.
    avenue_hash = xxhash64("avenue")
    daily_sketches = (
        readings.groupBy(clock.utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(avenue_hash, _SKETCH_BITS).alias("reporting"),
            hll_sketch_agg(when(is_jammed(), avenue_hash), _SKETCH_BITS).alias(
                "jammed"
            ),
        )
        .withColumn("age", explode(sequence(lit(0), lit(6))))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("readings"),
            F.max(when(is_same_day, hll_sketch_estimate("reporting"))).alias(
                "reporting_avenues"
            ),
            F.max(when(is_same_day, hll_sketch_estimate("jammed"))).alias(
                "jammed_avenues"
            ),
            hll_sketch_estimate(hll_union_agg("jammed")).alias("jammed_avenues_7d"),
        )
        .filter(all_not_null("readings"))
    )


def _with_middle_speed(readings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``middle_speed``, non-null only for each group's one or two middle rows; its mean is the exact median."""
    with_calendar = readings.withColumns(clock.calendar_parts("event_time"))
    is_middle_row = F.abs(2 * col("position") - col("series_size") - 1) <= 1
    ranked = (
        KeyedSeries(with_calendar, group_cols, ["current_speed", "reading_id"])
        .with_position()
        .rows
    )
    return ranked.withColumn("middle_speed", when(is_middle_row, col("current_speed")))
