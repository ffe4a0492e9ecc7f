"""Shared query inputs: Spark loaders and common table expressions (CTEs) for the DuckDB queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse import settings
from roadpulse.analytics.readings import (
    CORE_FIELDS,
    parse_messages,
    filter_valid_readings,
)
from roadpulse.operators.pieces import ensure_min_partitions
from roadpulse.sources.dataset import load, table_path
from roadpulse.sources.feeds import Feed, FolderFeed
from roadpulse.streaming import speed_layer
from roadpulse.streaming.replay import split_by_arrival_time, replay
from roadpulse.streaming.runtime import StreamConfig, await_all_queries
from roadpulse.workspace import checkpoint, new_folder

StreamStarter = Callable[[Feed, StreamConfig], StreamingQuery]


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings from the speed history."""
    return filter_valid_readings(load(spark, data_dir, "speed_history"))


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored messages with enough partitions to parse them on all cores."""
    return ensure_min_partitions(
        load(spark, data_dir, "reading_messages"), "message_id"
    )


def load_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the poller call log with enough partitions to parse it on all cores."""
    return ensure_min_partitions(load(spark, data_dir, "flow_responses"), "response_id")


def split_call_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the poller call log into batches by arrival time to simulate successive ingestion runs."""
    responses_df = load(spark, data_dir, "flow_responses")
    batches = split_by_arrival_time(
        responses_df, max(2, settings.REPLAY_BATCHES.of(spark)), "received_at"
    )
    return [ensure_min_partitions(batch_df, "response_id") for batch_df in batches]


def load_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings from the stored messages, checkpointing them to avoid reparsing."""
    parsed_df = parse_messages(load_messages(spark, data_dir), CORE_FIELDS)
    return checkpoint(filter_valid_readings(parsed_df.drop("payload", "well_formed")))


def open_message_archive(data_dir: str) -> FolderFeed:
    """Open the stored messages as a feed with no ordering guarantee."""
    return FolderFeed(table_path(data_dir, "reading_messages"))


def stream_unordered(data_dir: str, work_dir: str, start_query: StreamStarter) -> None:
    """Run an order-independent streaming job directly on the stored messages."""
    await_all_queries(
        start_query(
            open_message_archive(data_dir), StreamConfig(f"{work_dir}/checkpoint")
        )
    )


def stream_in_order(
    spark: SparkSession, data_dir: str, work_dir: str, start_query: StreamStarter
) -> None:
    """Replay the stored messages in arrival order, restarting the streaming job for each batch."""
    for feed in replay(load(spark, data_dir, "reading_messages"), f"{work_dir}/input"):
        await_all_queries(start_query(feed, StreamConfig(f"{work_dir}/checkpoint")))


def populate_serving_feed(spark: SparkSession, data_dir: str) -> FolderFeed:
    """Create a serving feed and publish all stored messages to it through the speed layer."""
    work_dir = new_folder(spark, "serving")
    serving_feed = FolderFeed(f"{work_dir}/feed")
    stream_unordered(
        data_dir,
        work_dir,
        lambda feed, config: speed_layer.start_serving(
            spark, feed, serving_feed, config
        ),
    )
    return serving_feed


def json_number_sql(json_col: str, json_path: str) -> str:
    is_number = (
        f"json_type({json_col}, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return f"CASE WHEN {is_number} THEN json_extract({json_col}, '{json_path}')::DOUBLE END"


def status_sql(congestion_col: str) -> str:
    return f"CASE WHEN {congestion_col} < 20 THEN 'Fluide' WHEN {congestion_col} < 50 THEN 'Modere' ELSE 'Embouteillage' END"


def street_key_sql(name_col: str) -> str:
    return f"trim(regexp_replace(lower({name_col}), '[ _]+', ' ', 'g'), ' ')"


INDEX_SQL = "CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END"
HAS_POSITION_SQL = (
    r"coalesce(regexp_full_match(coords, ' *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *'), false)"
)
POSITION_SQL = f"""
    CASE WHEN {HAS_POSITION_SQL} THEN trim(split_part(coords, ',', 1))::DOUBLE END AS lat,
    CASE WHEN {HAS_POSITION_SQL} THEN trim(split_part(coords, ',', 2))::DOUBLE END AS lon"""
ZONE_SQL = """
    floor(100 * trim(split_part(coords, ',', 1))::DECIMAL(30, 20))::BIGINT AS zone_lat,
    floor(100 * trim(split_part(coords, ',', 2))::DECIMAL(30, 20))::BIGINT AS zone_lon"""
BY_AVENUE_SQL = "WINDOW w AS (PARTITION BY avenue ORDER BY event_time, reading_id)"

HISTORY_SQL = f"""history AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time), {INDEX_SQL} AS congestion_index
    FROM speed_history)"""

READINGS_SQL = f"""{HISTORY_SQL},
readings AS (
    SELECT * FROM history WHERE avenue IS NOT NULL AND event_time IS NOT NULL AND current_speed IS NOT NULL)"""

MESSAGES_SQL = f"""documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM reading_messages)),
payloads AS (
    SELECT message_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload, doc,
           doc ->> 'avenue' AS avenue, doc ->> 'coords' AS coords,
           {json_number_sql("doc", "$.timestamp")} AS "timestamp",
           {json_number_sql("doc", "$.current_speed")} AS current_speed,
           {json_number_sql("doc", "$.free_flow_speed")} AS free_flow_speed,
           {json_number_sql("doc", "$.confidence")} AS confidence
    FROM documents),
messages AS (
    SELECT *, make_timestamp(floor("timestamp")::BIGINT * 1000000) AS event_time,
           {INDEX_SQL} AS congestion_index, {status_sql("congestion_index")} AS status
    FROM payloads),
live AS (
    SELECT * FROM messages WHERE avenue IS NOT NULL AND event_time IS NOT NULL AND current_speed IS NOT NULL)"""

CALLS_SQL = f"""bodies AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
    FROM flow_responses),
calls AS (
    SELECT *,
           json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.flowSegmentData'), 'OBJECT') = 'OBJECT' AS succeeded,
           {json_number_sql("doc", "$.flowSegmentData.currentSpeed")} AS current_speed,
           {json_number_sql("doc", "$.flowSegmentData.freeFlowSpeed")} AS free_flow_speed,
           {json_number_sql("doc", "$.flowSegmentData.confidence")} AS confidence
    FROM bodies)"""

LINKS_SQL = """links AS (SELECT DISTINCT src, dst FROM avenue_links WHERE src <> dst),
downstream AS (
    SELECT src AS avenue, dst AS neighbor, min(hops) AS hops
    FROM (SELECT src, dst, 1 AS hops FROM links
          UNION ALL SELECT a.src, b.dst, 2 FROM links a JOIN links b ON a.dst = b.src)
    WHERE src <> dst GROUP BY ALL)"""

STREETS_SQL = f"""carried AS (
    SELECT DISTINCT segment_id, u, v, length_m, {street_key_sql("name")} AS street_key
    FROM (SELECT *, unnest(road_names) AS name FROM road_segments) WHERE street_key <> '')"""


def neighborhood_sql(source: str, order_by: str) -> str:
    """Build the ``around`` CTE: ``source`` rows with lag and neighbor features computed in ``order_by`` order."""
    return f"""{LINKS_SQL},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY {order_by}) AS n, lag(congestion_index, 1, 0) OVER w AS lag1,
           lag(congestion_index, 2, 0) OVER w AS lag2, lag(congestion_index, 3, 0) OVER w AS lag3,
           2 * pi() * (hour(event_time) + minute(event_time) / 60) / 24 AS angle
    FROM {source} WINDOW w AS (PARTITION BY avenue ORDER BY {order_by})),
given AS (
    SELECT n, 0 AS hops, lag1 AS value FROM numbered
    UNION ALL
    SELECT q.n, q.hops, k.congestion_index
    FROM (SELECT n, neighbor, hops FROM numbered JOIN downstream USING (avenue)) q
    ASOF JOIN numbered k ON k.avenue = q.neighbor AND q.n > k.n),
around AS (
    SELECT *, sin(angle) AS hour_sin, cos(angle) AS hour_cos
    FROM numbered JOIN (
        SELECT n, avg(value) AS neighbor_congestion, max(value) AS worst_congestion, count(*) AS avenues_seen,
               coalesce(avg(value) FILTER (hops = 1), 0) AS neighbor_1hop,
               coalesce(avg(value) FILTER (hops = 2), 0) AS neighbor_2hop,
               count(*) FILTER (hops = 1) AS seen_1hop, count(*) FILTER (hops = 2) AS seen_2hop
        FROM given GROUP BY n) USING (n))"""
