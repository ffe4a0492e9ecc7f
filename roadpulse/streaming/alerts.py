"""Streaming alerts for jams starting and clearing, unusual slowdowns, and predicted jams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.analytics.indicators import compute_median_speeds
from roadpulse.analytics.readings import (
    REQUIRED_COLUMNS,
    build_avenue_series,
    filter_valid_readings,
)
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.functions.congestion import is_jammed
from roadpulse.models.jam_risk import JamRiskModel
from roadpulse.operators.lookup import LookupTable
from roadpulse.operators.ranking import last_n_per_group
from roadpulse.sources.feeds import ARRIVAL_ORDER, Feed, to_messages
from roadpulse.sources.sinks import Sink
from roadpulse.streaming.runtime import (
    DELIVERY_ORDER,
    MicroBatch,
    StreamConfig,
    start_foreach_batch,
)

JAM_SCHEMA = "message_id bigint, avenue string, alert string, event_time timestamp, congestion_index double, jam_seconds bigint"
SLOWDOWN_SCHEMA = (
    "message_id bigint, avenue string, event_time timestamp, current_speed double, "
    "usual_speed double, history_readings bigint"
)
WARNING_SCHEMA = (
    "message_id bigint, avenue string, jam_probability double, alert boolean"
)

# Minimum sample size for a reliable baseline speed.
MIN_HISTORY_READINGS = 10


def start_jam_alerts(
    spark: SparkSession, source: Feed, alerts: Feed, config: StreamConfig
) -> StreamingQuery:
    """Publish one alert when an avenue jams and one when it clears.

    Only messages that advance their avenue's event time are processed, so late and duplicate messages have
    no effect. The state holds the last accepted message and the last alert for each avenue.
    """

    def process_batch(batch: MicroBatch) -> None:
        columns = [
            "avenue",
            *ARRIVAL_ORDER,
            "timestamp",
            "event_time",
            "congestion_index",
        ]
        readings = batch.ordered_readings().select(columns)
        accepted = batch.cache(
            _drop_out_of_order_readings(batch.continued("newest", readings))
        )
        batch.remember(
            "newest",
            last_n_per_group(accepted, ["avenue"], ["timestamp"]).select(
                readings.columns
            ),
        )

        new_transitions = accepted.filter(
            col("is_new") & (is_jammed() != col("was_jammed"))
        )
        transitions = batch.continued(
            "last_alert", new_transitions.select(readings.columns)
        )
        batch.remember(
            "last_alert",
            last_n_per_group(transitions, ["avenue"], ["timestamp"]).select(
                readings.columns
            ),
        )
        alerts.publish(_build_new_alerts(transitions), batch.change, to_messages)

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )


def _drop_out_of_order_readings(readings: DataFrame) -> DataFrame:
    """Keep readings that advance their avenue's event time, adding the previous jam state as ``was_jammed``."""
    # On timestamp ties the first reading delivered is the accepted one, so it must sort highest.
    recency = expr(
        "struct(timestamp, NOT is_new, -unix_micros(arrived_at), ~message_id, congestion_index)"
    )
    with_running_max = (
        build_avenue_series(readings, DELIVERY_ORDER)
        .with_earlier_max("newest", recency)
        .rows
    )
    was_jammed = all_not_null("newest") & is_jammed("newest.congestion_index")
    accepted = with_running_max.filter("newest IS NULL OR timestamp > newest.timestamp")
    return accepted.select(*readings.columns, was_jammed.alias("was_jammed"))


def _build_new_alerts(transitions: DataFrame) -> DataFrame:
    """Build alerts from new state transitions. Each avenue's transitions alternate between jammed and clear."""
    lagged = (
        build_avenue_series(transitions, DELIVERY_ORDER)
        .with_lags(raised_at=("event_time", 1))
        .rows
    )
    return lagged.filter("is_new").select(
        *ARRIVAL_ORDER,
        "avenue",
        when(is_jammed(), "raised").otherwise("cleared").alias("alert"),
        "event_time",
        "congestion_index",
        when(
            ~is_jammed(), clock.seconds_between("raised_at", "event_time").cast("long")
        ).alias("jam_seconds"),
    )


def start_slowdown_alerts(
    source: Feed, history: DataFrame, alerts: Feed, config: StreamConfig
) -> StreamingQuery:
    """Publish readings below half the historical median speed for their avenue, hour and weekend flag."""
    baselines = compute_median_speeds(filter_valid_readings(history)).filter(
        col("history_readings") >= MIN_HISTORY_READINGS
    )
    baseline_lookup = LookupTable(baselines, "avenue", "hour", "is_weekend")

    def process_batch(batch: MicroBatch) -> None:
        with_baseline = baseline_lookup.join(
            batch.readings().withColumns(clock.calendar_parts("event_time"))
        )
        slowdowns = with_baseline.filter(
            col("current_speed") < col("usual_speed") / 2
        ).select(
            *ARRIVAL_ORDER,
            "avenue",
            "event_time",
            "current_speed",
            "usual_speed",
            "history_readings",
        )
        alerts.publish(slowdowns, batch.change, to_messages)

    return start_foreach_batch(
        source.stream(history.sparkSession, config.checkpoint), process_batch, config
    )


def start_jam_warnings(
    spark: SparkSession,
    source: Feed,
    model_path: str,
    scores: Sink,
    alerts: Feed,
    config: StreamConfig,
) -> StreamingQuery:
    """Score every reading with the saved ``JamRiskModel`` and publish those that reach its threshold."""
    model = JamRiskModel.load(spark, model_path)

    def process_batch(batch: MicroBatch) -> None:
        readings = batch.readings(
            usable=all_not_null(*REQUIRED_COLUMNS) & (col("free_flow_speed") > 0)
        )
        scored = batch.cache(
            model.apply(readings).select(
                *ARRIVAL_ORDER, "avenue", "jam_probability", "alert"
            )
        )
        scores.append(scored, batch.change)
        alerts.publish(scored.filter("alert"), batch.change, to_messages)

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )
