"""Time-series features and labels for per-avenue speed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    when,
)

from roadpulse.analytics.readings import SLOT_SECONDS, TIME_ORDER, build_avenue_series
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.operators.ranking import compute_timestamp_quantile
from roadpulse.operators.series import RangeLookup

# How far beyond the requested offset an as-of lookup may match; the polling interval is 3 to 5 minutes.
MATCH_TOLERANCE = timedelta(minutes=5)
CONGESTION_LAG_COLUMNS = ("lag1", "lag2", "lag3")


def build_offset_span(minutes: int, value_expr: str) -> RangeLookup:
    """Build a range lookup for ``value_expr`` at an offset of ``minutes``, plus up to ``MATCH_TOLERANCE``."""
    return RangeLookup(
        timedelta(minutes=minutes),
        timedelta(minutes=minutes) + MATCH_TOLERANCE,
        value_expr,
    )


def with_speed_lags(
    readings: DataFrame,
    order_cols: Sequence[str] = TIME_ORDER,
    **extra_lags: tuple[str, int],
) -> DataFrame:
    """Add the avenue's two previous speeds, their difference (``trend``), and any ``extra_lags``."""
    lags = {
        "speed_lag1": ("current_speed", 1),
        "speed_lag2": ("current_speed", 2),
        **extra_lags,
    }
    lagged = build_avenue_series(readings, order_cols).with_lags(**lags).rows
    return lagged.withColumn("trend", col("speed_lag1") - col("speed_lag2"))


def with_congestion_lags(
    readings: DataFrame, order_cols: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Add the avenue's three previous congestion indexes, filling nulls with 0."""
    lags = {
        name: ("congestion_index", offset)
        for offset, name in enumerate(CONGESTION_LAG_COLUMNS, start=1)
    }
    return (
        build_avenue_series(readings, order_cols)
        .with_lags(**lags)
        .rows.fillna(0.0, list(lags))
    )


def build_speed_lag_features(history: DataFrame) -> DataFrame:
    """Return each reading with its three previous speeds. Rows with a null speed still count toward lag offsets."""
    lagged = with_speed_lags(
        history.filter(all_not_null("avenue", "event_time")),
        speed_lag3=("current_speed", 3),
        previous_time=("event_time", 1),
    )
    return lagged.withColumn(
        "seconds_since_previous", clock.seconds_between("previous_time", "event_time")
    ).select(
        "reading_id",
        "avenue",
        "event_time",
        "current_speed",
        "speed_lag1",
        "speed_lag2",
        "speed_lag3",
        "trend",
        "seconds_since_previous",
    )


def build_time_lag_features(readings: DataFrame) -> DataFrame:
    """Return each reading with the avenue's speed 5 and 10 minutes earlier, lagging by time rather than by row."""
    lookups = {
        f"speed_{minutes}_min_ago": build_offset_span(minutes, "current_speed")
        for minutes in (5, 10)
    }
    trend = col("speed_5_min_ago") - col("speed_10_min_ago")
    lagged = build_avenue_series(readings).with_latest_before(**lookups).rows
    return lagged.select(
        "reading_id", "avenue", "current_speed", *lookups, trend.alias("trend")
    )


def build_horizon_labels(
    readings: DataFrame, horizons: Sequence[int] = (15, 30)
) -> DataFrame:
    """Label each reading with the observed speed and its event time at each forecast horizon (in minutes)."""
    lookups = {
        f"after_{minutes}": build_offset_span(
            minutes, "struct(current_speed, event_time)"
        )
        for minutes in horizons
    }
    labels = []
    for minutes in horizons:
        labels.append(
            col(f"after_{minutes}.current_speed").alias(f"speed_in_{minutes}_min")
        )
        labels.append(col(f"after_{minutes}.event_time").alias(f"time_{minutes}_min"))
    matched = build_avenue_series(readings).with_earliest_after(**lookups).rows
    return matched.select("reading_id", "avenue", "current_speed", *labels)


def detect_speed_drops(readings: DataFrame) -> DataFrame:
    """Return readings that complete two consecutive speed drops; ``acceleration`` is negative if the second is larger."""
    speed_change = col("current_speed") - col("speed_lag1")
    return (
        with_speed_lags(readings, fall_start=("event_time", 2))
        .filter("current_speed < speed_lag1 AND speed_lag1 < speed_lag2")
        .select(
            "reading_id",
            "avenue",
            "event_time",
            "current_speed",
            "speed_lag1",
            "speed_lag2",
            speed_change.alias("speed_change"),
            (speed_change - col("trend")).alias("acceleration"),
            clock.seconds_between("fall_start", "event_time").alias("span_seconds"),
        )
    )


def resample_speeds(readings: DataFrame, max_fill_slots: int = 3) -> DataFrame:
    """Resample each avenue's speed to 5-minute slots, forward-filling at most ``max_fill_slots`` slots per gap."""
    # The window runs on one row per avenue and slot, so its size doesn't depend on the polling rate.
    next_filled = lead("slot_start").over(
        Window.partitionBy("avenue").orderBy("slot_start")
    )
    empty_slots = (
        clock.seconds_between("slot_start", "next_filled") / SLOT_SECONDS
    ).cast("int") - 1
    return (
        readings.groupBy(
            "avenue", clock.slot_start("event_time", SLOT_SECONDS).alias("slot_start")
        )
        .agg(count("*").alias("readings"), avg("current_speed").alias("speed"))
        .withColumn("next_filled", next_filled)
        .withColumn(
            "step", explode(sequence(lit(0), least(empty_slots, lit(max_fill_slots))))
        )
        .select(
            "avenue",
            clock.add_seconds("slot_start", f"step * {SLOT_SECONDS}").alias(
                "slot_start"
            ),
            expr("if(step = 0, readings, 0)").alias("readings"),
            "speed",
            (col("step") > 0).alias("carried"),
        )
    )


def split_by_time(
    history: DataFrame, train_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Split rows chronologically into train (earlier) and test (later) sets, dropping null event times."""
    cutoff = compute_timestamp_quantile(history, "event_time", train_fraction)
    split = when(col("event_time") <= cutoff, "train").otherwise("test")
    timestamped = history.filter(all_not_null("event_time"))
    return timestamped.select(
        "reading_id", "event_time", split.alias("split"), cutoff.alias("cutoff_time")
    )
