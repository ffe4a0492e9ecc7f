"""Street-level analytics that join polled avenues to road segments on ``street_key``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    when,
)

from roadpulse.analytics.readings import get_latest_by_key, get_latest_per_avenue
from roadpulse.functions import clock
from roadpulse.functions.columns import evaluate_once, all_not_null
from roadpulse.functions.congestion import traffic_status
from roadpulse.functions.names import street_key, street_keys
from roadpulse.operators.lookup import lookup_join
from roadpulse.operators.pagerank import pagerank
from roadpulse.operators.ranking import add_global_row_number
from roadpulse.workspace import checkpoint

DEFAULT_SPEED_KMH = 30
_KMH_PER_METRE_PER_SECOND = 3.6
_SPEED_COLUMNS = ("current_speed", "free_flow_speed")
# Round values to this many decimals before ranking, so that floating-point error does not affect the order.
_RANKING_DECIMALS = 6


def explode_segment_streets(segments: DataFrame) -> DataFrame:
    """Explode the road names into one row per segment and ``street_key``."""
    return segments.withColumn("street_key", explode(street_keys("road_names"))).drop(
        "road_names"
    )


def with_street_key(avenues: DataFrame) -> DataFrame:
    """Add ``street_key`` from ``avenue``. Aggregate readings first to avoid normalizing the same name repeatedly."""
    return evaluate_once(avenues, {"street_key": street_key("avenue")})


def compute_street_lengths(segments: DataFrame) -> DataFrame:
    """Return the number of ``segments`` and their total ``length_m`` for each street."""
    by_street = explode_segment_streets(segments).groupBy("street_key")
    return by_street.agg(
        count("*").alias("segments"), F.sum("length_m").alias("length_m")
    )


def match_avenues(history: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each distinct avenue name with its reading count and the count and length of its matching segments."""
    avenues = (
        history.filter(all_not_null("avenue"))
        .groupBy("avenue")
        .agg(count("*").alias("readings"))
    )
    return (
        with_street_key(avenues)
        .join(compute_street_lengths(segments), "street_key", "left")
        .fillna(0, ["segments", "length_m"])
        .select("avenue", "street_key", "readings", "segments", "length_m")
    )


def adjacency(segments: DataFrame) -> DataFrame:
    """Build the sparse street adjacency matrix: A links to B if a segment of A ends where a segment of B starts."""
    segment_streets = explode_segment_streets(segments)
    incoming = segment_streets.select(
        col("v").alias("node"), col("street_key").alias("src_street")
    ).distinct()
    outgoing = segment_streets.select(
        col("u").alias("node"), col("street_key").alias("dst_street")
    ).distinct()
    return (
        lookup_join(incoming, outgoing, "node")
        .filter(col("src_street") != col("dst_street"))
        .groupBy("src_street", "dst_street")
        .agg(count("*").alias("junctions"), F.min("node").alias("first_node"))
    )


def derive_avenue_links(watch_points: DataFrame, segments: DataFrame) -> DataFrame:
    """Derive directed links (``src``, ``dst``, ``junctions``) between monitored avenues from the road network.

    The result can replace the manually maintained links wherever neighbours are needed.
    """
    avenues = with_street_key(watch_points).select("street_key", "avenue")
    links_with_src = lookup_join(
        adjacency(segments), avenues.toDF("src_street", "src"), "src_street"
    )
    return lookup_join(
        links_with_src, avenues.toDF("dst_street", "dst"), "dst_street"
    ).select("src", "dst", "junctions")


def compute_street_pagerank(segments: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each street's PageRank. A higher score means that a jam there affects more of the network."""
    links = checkpoint(
        adjacency(segments).select("src_street", "dst_street").toDF("src", "dst")
    )
    streets = explode_segment_streets(segments).select(col("street_key").alias("node"))
    return pagerank(streets, links, iterations).select(
        col("node").alias("street_key"),
        col("out_degree").alias("out_links"),
        col("in_degree").alias("in_links"),
        "pagerank",
    )


def get_ranked_street_statuses(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the latest congestion index and status of each street that has readings, ranked by PageRank."""
    statuses = _get_latest_by_street(readings, "congestion_index").withColumn(
        "status", traffic_status()
    )
    scored_streets = (
        compute_street_pagerank(segments)
        .select("street_key", "pagerank")
        .join(statuses.drop("reading_id"), "street_key")
    )
    return add_global_row_number(
        scored_streets,
        [F.round("pagerank", _RANKING_DECIMALS).desc(), "street_key"],
        "position",
    )


def with_latest_reading(segments: DataFrame, readings: DataFrame) -> DataFrame:
    """Add to each segment the event time, ID and speeds of the latest reading across all of its streets."""
    latest_by_street = _get_latest_by_street(
        readings.filter(all_not_null("avenue", "event_time")), *_SPEED_COLUMNS
    )
    matches = lookup_join(
        explode_segment_streets(segments).select("segment_id", "street_key"),
        latest_by_street,
        "street_key",
    )
    return segments.join(
        get_latest_by_key(matches, "segment_id", *_SPEED_COLUMNS), "segment_id", "left"
    )


def with_travel_times(segments: DataFrame, history: DataFrame) -> DataFrame:
    """Add each segment's current speed, travel time and delay relative to driving at the speed limit."""
    speed_limit = (
        when(col("max_kmh") > 0, col("max_kmh"))
        .otherwise(DEFAULT_SPEED_KMH)
        .cast("double")
    )
    scaled_length = col("length_m") * _KMH_PER_METRE_PER_SECOND
    return (
        with_latest_reading(segments, history.filter(col("current_speed") > 0))
        .withColumn("speed_kmh", coalesce("current_speed", speed_limit))
        .withColumn("travel_seconds", scaled_length / col("speed_kmh"))
        .withColumn(
            "delay_seconds",
            greatest(col("travel_seconds") - scaled_length / speed_limit, lit(0.0)),
        )
    )


def rank_streets_by_delay(history: DataFrame, segments: DataFrame) -> DataFrame:
    """Rank streets by the average congestion delay, in seconds, over their full length."""
    speed = col("current_speed")
    free_flow = col("free_flow_speed")
    delay_per_km = greatest(clock.HOUR / speed - clock.HOUR / free_flow, lit(0.0))
    jam_date = when(speed <= free_flow / 2, clock.utc_date("event_time"))
    avenue_delays = with_street_key(
        history.filter(
            all_not_null("avenue", "event_time") & (speed > 0) & (free_flow > 0)
        )
        .groupBy("avenue", jam_date.alias("jam_date"))
        .agg(count("*").alias("readings"), F.sum(delay_per_km).alias("loss"))
    )
    street_delays = avenue_delays.groupBy("street_key").agg(
        F.sum("readings").alias("readings"),
        count_distinct("jam_date").alias("jam_days"),
        (F.sum("loss") / F.sum("readings")).alias("loss_per_km"),
    )
    lengths = compute_street_lengths(segments).select(
        "street_key", (col("length_m") / 1_000).alias("length_km")
    )
    streets = street_delays.join(lengths, "street_key").withColumn(
        "lost_seconds", col("loss_per_km") * col("length_km")
    )
    return add_global_row_number(
        streets,
        [F.round("lost_seconds", _RANKING_DECIMALS).desc(), "street_key"],
        "position",
    )


def _get_latest_by_street(readings: DataFrame, *columns: str) -> DataFrame:
    return get_latest_by_key(
        with_street_key(get_latest_per_avenue(readings, *columns)),
        "street_key",
        *columns,
    )
