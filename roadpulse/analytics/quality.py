"""Data quality checks: invalid or duplicate records, gaps in readings, and late-arriving messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    unix_seconds,
    when,
)

from roadpulse.analytics.readings import build_avenue_series, parse_messages
from roadpulse.functions import clock, geo
from roadpulse.functions.columns import all_not_null
from roadpulse.sources.feeds import ARRIVAL_ORDER
from roadpulse.workspace import checkpoint

POLL_INTERVAL_SECONDS = 180


def count_daily_quality_issues(
    history: DataFrame, watch_points: DataFrame
) -> DataFrame:
    """Count rows per day for each data quality issue that distorts metrics or excludes rows from training."""
    validation_rules = {
        "no_avenue": all_not_null("avenue"),
        "bad_coords": geo.has_valid_coords(),
        "bad_speed": col("current_speed") >= 0,
        "no_free_flow": col("free_flow_speed") > 0,
        "bad_confidence": col("confidence").between(0, 1),
    }
    row_count = col("count")
    counts_by_avenue = (
        history.groupBy(*history.drop("reading_id").columns)
        .count()
        .groupBy(
            clock.day_label(clock.utc_date("event_time")).alias("partition_day"),
            "avenue",
        )
        .agg(
            F.sum(row_count).alias("readings"),
            *(
                F.sum(when(is_valid, 0).otherwise(row_count)).alias(issue)
                for issue, is_valid in validation_rules.items()
            ),
            F.sum(row_count - 1).alias("resends"),
        )
    )
    is_unlisted = all_not_null("avenue") & col("listed").isNull()
    count_cols = "readings no_avenue unlisted_avenue bad_coords bad_speed no_free_flow bad_confidence resends".split()
    return (
        counts_by_avenue.join(
            watch_points.select("avenue", lit(True).alias("listed")), "avenue", "left"
        )
        .withColumn("unlisted_avenue", when(is_unlisted, col("readings")).otherwise(0))
        .groupBy("partition_day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def find_reading_gaps(readings: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each avenue's readings, with the number of missed polls."""
    # A gap above the threshold can't fit inside one slot, so only each slot's min and max event time are needed.
    slot_bounds = readings.groupBy(
        "avenue", clock.slot_start("event_time", threshold_seconds)
    ).agg(
        F.min("event_time").alias("silent_until"),
        F.max("event_time").alias("last_time"),
    )
    gap_start = lag("last_time").over(
        Window.partitionBy("avenue").orderBy("silent_until")
    )
    return (
        slot_bounds.select("avenue", gap_start.alias("silent_from"), "silent_until")
        .withColumn("gap_seconds", clock.seconds_between("silent_from", "silent_until"))
        .filter(col("gap_seconds") > threshold_seconds)
        .withColumn(
            "missed_polls", floor(col("gap_seconds") / POLL_INTERVAL_SECONDS) - 1
        )
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute delay statistics and counts of late, early and out-of-order messages per arrival hour."""
    valid_messages = checkpoint(
        parse_messages(messages, ("avenue", "timestamp"))
        .filter(all_not_null("avenue", "timestamp"))
        .select("avenue", *ARRIVAL_ORDER, "timestamp")
    )
    delay = unix_seconds("arrived_at") - floor("timestamp")
    with_prior_max = (
        build_avenue_series(valid_messages, ARRIVAL_ORDER)
        .with_earlier_max("newest_before", "timestamp")
        .rows
    )
    return with_prior_max.groupBy(
        clock.slot_start("arrived_at", clock.HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        count_if(delay > POLL_INTERVAL_SECONDS).alias("late_messages"),
        count_if(delay < 0).alias("early_messages"),
        count_if(col("timestamp") < col("newest_before")).alias("out_of_order"),
        avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
