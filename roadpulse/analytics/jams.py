"""Traffic jam analytics: episodes, status transitions, propagation and clustering."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct, unix_seconds, when

from roadpulse.analytics.indicators import QUARTER_HOUR
from roadpulse.analytics.neighbors import clean_links
from roadpulse.analytics.readings import TIME_ORDER, build_avenue_series
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.functions.congestion import JAMMED, is_jammed, traffic_status
from roadpulse.operators.components import connected_components
from roadpulse.operators.lookup import lookup_join
from roadpulse.operators.series import KeyedSeries, RangeLookup
from roadpulse.workspace import checkpoint

# Readings further apart than this aren't treated as consecutive, as the status between them is unknown.
MAX_GAP_SECONDS = 10 * clock.MINUTE


def with_previous_status(readings: DataFrame) -> DataFrame:
    """Add ``previous_status`` from the avenue's previous reading, or null if none is within ``MAX_GAP_SECONDS``."""
    lagged = (
        build_avenue_series(readings)
        .with_lags(_index=("congestion_index", 1), _time=("event_time", 1))
        .rows
    )
    is_recent = clock.seconds_between("_time", "event_time") <= MAX_GAP_SECONDS
    return lagged.withColumn(
        "previous_status", when(is_recent, traffic_status("_index"))
    ).drop("_index", "_time")


def find_jam_episodes(readings: DataFrame) -> DataFrame:
    """Sessionize each avenue's consecutive jammed readings into one row per episode."""
    is_continuation = col("previous_status").eqNullSafe(JAMMED)
    episode_start = when(~is_continuation, struct(*TIME_ORDER)).alias("start")
    jammed = checkpoint(
        with_previous_status(readings)
        .filter(is_jammed())
        .select(
            "avenue", *TIME_ORDER, "congestion_index", "current_speed", episode_start
        )
    )
    sessionized = (
        build_avenue_series(jammed).with_earlier_max("earlier_start", "start").rows
    )
    first_reading_id = coalesce("start", "earlier_start")["reading_id"]
    return sessionized.groupBy(
        first_reading_id.alias("first_reading_id"), "avenue"
    ).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("readings"),
        F.max("congestion_index").alias("peak_congestion"),
        F.min("current_speed").alias("min_speed"),
    )


def compute_status_transitions(readings: DataFrame) -> DataFrame:
    """Compute status transition counts and probabilities for each avenue."""
    transition_counts = (
        with_previous_status(readings)
        .filter(all_not_null("previous_status"))
        .groupBy(
            "avenue",
            col("previous_status").alias("from_status"),
            traffic_status().alias("to_status"),
        )
        .agg(count("*").alias("transitions"))
    )
    from_status_total = F.sum("transitions").over(
        Window.partitionBy("avenue", "from_status")
    )
    return transition_counts.withColumn(
        "probability", col("transitions") / from_status_total
    )


def compute_jam_propagation(
    readings: DataFrame,
    avenue_links: DataFrame,
    max_delay: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Compute, per link, how often a jam onset at ``src`` is followed by one at ``dst``, and the mean delay."""
    is_onset = is_jammed() & (col("previous_status") != JAMMED)
    onsets = checkpoint(
        with_previous_status(readings).filter(is_onset).select("avenue", *TIME_ORDER)
    )
    # Forward as-of join: union source onsets into each target's series, then look up the next target onset.
    source_onsets = lookup_join(
        onsets.withColumnRenamed("avenue", "src"), clean_links(avenue_links), "src"
    )
    combined_onsets = source_onsets.unionByName(
        onsets.withColumnRenamed("avenue", "dst"), allowMissingColumns=True
    )
    next_onset = RangeLookup(
        timedelta.resolution, max_delay, "if(src IS NULL, event_time, NULL)"
    )
    matched = (
        KeyedSeries(combined_onsets, ["dst"], TIME_ORDER)
        .with_earliest_after(followed_at=next_onset)
        .rows
    )
    return (
        matched.filter(all_not_null("src"))
        .groupBy("src", "dst")
        .agg(
            count("*").alias("onsets"),
            count("followed_at").alias("followed"),
            (count("followed_at") / count("*")).alias("follow_rate"),
            avg(clock.seconds_between("event_time", "followed_at")).alias(
                "mean_delay_seconds"
            ),
        )
    )


def find_jam_clusters(readings: DataFrame, avenue_links: DataFrame) -> DataFrame:
    """Cluster the jammed avenues in each 15-minute slot into connected components of the link graph."""
    slot = clock.slot_start("event_time", QUARTER_HOUR).alias("slot_start")
    # Process all slots as one graph. Any reading ID of a (slot, avenue) pair works as its unique node ID.
    jammed = checkpoint(
        readings.filter(is_jammed())
        .groupBy(slot, "avenue")
        .agg(F.min("reading_id").alias("node"))
    )
    links = clean_links(avenue_links).toDF("avenue", "neighbor")
    edges = (
        lookup_join(jammed.withColumnRenamed("node", "src"), links, "avenue")
        .join(jammed.toDF("slot_start", "neighbor", "dst"), ["slot_start", "neighbor"])
        .select("src", "dst", unix_seconds("slot_start").alias("place"))
    )
    node_components = connected_components(jammed, edges)
    clusters = node_components.groupBy("component").agg(
        F.min("avenue").alias("cluster_name"), count("*").alias("cluster_size")
    )
    return lookup_join(node_components, clusters, "component").select(
        "slot_start", "avenue", "cluster_name", "cluster_size"
    )
