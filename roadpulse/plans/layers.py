"""Queries that run the pipeline layers, from ingestion to the gold table, and read back their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, make_date, zeroifnull

from roadpulse.functions import clock
from roadpulse.jobs import compaction, gold, ingest, master
from roadpulse.jobs.end_to_end import (
    PipelinePaths,
    run_full_pipeline,
    run_live_pipeline,
)
from roadpulse.jobs.serving_view import ServingView
from roadpulse.plans.inputs import (
    CALLS_SQL,
    HAS_POSITION_SQL,
    HISTORY_SQL,
    INDEX_SQL,
    MESSAGES_SQL,
    READINGS_SQL,
    split_call_log,
    populate_serving_feed,
    load_call_log,
    load_messages,
    open_message_archive,
    stream_unordered,
)
from roadpulse.sources.dataset import SCHEMAS, load
from roadpulse.sources.feeds import FolderFeed, from_messages
from roadpulse.sources.table import Table
from roadpulse.streaming import consumer, speed_layer
from roadpulse.streaming.replay import replay
from roadpulse.streaming.runtime import StreamConfig, await_all_queries
from roadpulse.streaming.speed_layer import DATE_PARTITION_COLUMNS
from roadpulse.workspace import new_folder


def feed_ingest_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish successful calls from the poller call log and return the feed's messages."""
    work_dir = new_folder(spark, "ingest")
    feed = FolderFeed(f"{work_dir}/feed")
    responses_df = load_call_log(spark, data_dir)
    watch_points_df = load(spark, data_dir, "watch_points")
    ingest.publish_calls(
        responses_df,
        watch_points_df,
        feed,
        f"{work_dir}/failed_calls",
        f"{work_dir}/ledger",
    )
    return from_messages(feed.read(spark), ingest.READING_SCHEMA).drop(
        "arrived_at", "value"
    )


FEED_INGEST_PUBLISH_SQL = f"""
WITH {CALLS_SQL}
SELECT response_id, avenue, coords, epoch_us(received_at) / 1e6 AS "timestamp",
       current_speed, free_flow_speed, confidence
FROM calls LEFT JOIN watch_points USING (avenue) WHERE succeeded"""


def speed_layer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages to a lake table and a serving feed, and return the lake table."""
    paths = PipelinePaths.under(new_folder(spark, "speed-layer"))
    _run_speed_layer(spark, open_message_archive(data_dir), paths)
    return speed_layer.lake_table(paths.lake).read(spark)


SPEED_LAYER_STREAM_SQL = f"""
WITH {MESSAGES_SQL}
SELECT message_id, avenue, coords, "timestamp", current_speed, free_flow_speed, confidence, congestion_index,
       status, event_time, year(event_time)::INT AS year, month(event_time)::INT AS month,
       day(event_time)::INT AS day
FROM messages"""


def serving_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages to a serving feed and return its decoded records."""
    serving_feed = populate_serving_feed(spark, data_dir)
    return speed_layer.decode_served(serving_feed.read(spark)).select(
        "message_id",
        "value",
        "avenue",
        "coords",
        "current_speed",
        "congestion_index",
        "status",
        "event_time",
    )


def speed_layer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer on each half of the messages, rerun it with no new input, and reconcile its outputs."""
    paths = PipelinePaths.under(new_folder(spark, "restart"))
    for source in replay(
        load(spark, data_dir, "reading_messages"), paths.input_feed, portions=2
    ):
        _run_speed_layer(spark, source, paths)
    _run_speed_layer(spark, FolderFeed(paths.input_feed), paths)
    return speed_layer.reconcile(spark, paths.lake, FolderFeed(paths.serving_feed))


SPEED_LAYER_RESTART_SQL = f"""
WITH {MESSAGES_SQL}
SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'unknown') AS partition_day, status, count(*) AS lake_rows,
       count(*) AS served_messages, min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM messages GROUP BY ALL"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the messages and return the quarantined ones with the status they would have had if served."""
    work_dir = new_folder(spark, "validation")
    clean_path = f"{work_dir}/clean"
    quarantine_path = f"{work_dir}/quarantine"
    stream_unordered(
        data_dir,
        work_dir,
        lambda feed, config: speed_layer.start_validation(
            spark, feed, clean_path, quarantine_path, config
        ),
    )
    return speed_layer.quarantine_table(quarantine_path).read(spark).drop("payload")


MESSAGE_QUARANTINE_SQL = f"""
WITH {MESSAGES_SQL}
SELECT message_id, arrived_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN ['empty'] WHEN doc IS NULL THEN ['malformed']
            ELSE if(avenue <> '', [], ['no_avenue']) || if({HAS_POSITION_SQL}, [], ['bad_coords'])
              || if("timestamp" IS NULL, ['no_timestamp'], []) || if(current_speed IS NULL, ['no_speed'], [])
              || if(current_speed < 0, ['negative_speed'], []) || if(free_flow_speed > 0, [], ['no_free_flow'])
       END AS reasons,
       status AS served_status
FROM messages WHERE len(reasons) > 0"""


def gold_calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history with calendar columns to the gold table and return the table."""
    return gold.overwrite(
        load(spark, data_dir, "speed_history"), new_folder(spark, "gold")
    )


GOLD_CALENDAR_TABLE_SQL = f"""
WITH {HISTORY_SQL}
SELECT * EXCLUDE (congestion_index), hour(event_time)::INT AS hour,
       (dayofweek(event_time) + 1)::INT AS day_of_week, if(isodow(event_time) > 5, 1, 0) AS is_weekend
FROM history"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date-partitioned gold table, insert missing messages, and report the rows added per day."""
    table_path = new_folder(spark, "gold")
    gold.build_daily(load(spark, data_dir, "speed_history"), table_path)
    return gold.refresh_daily(load_messages(spark, data_dir), table_path)


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {HISTORY_SQL}, {MESSAGES_SQL},
refreshed AS (
    SELECT event_time, current_speed, false AS added FROM history
    UNION ALL
    SELECT event_time, current_speed, true FROM messages ANTI JOIN history USING (avenue, event_time)
    WHERE avenue IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY avenue, event_time ORDER BY message_id) = 1)
SELECT event_time::DATE AS event_date, (dayofweek(event_time) + 1)::INT AS day_of_week,
       if(isodow(event_time) > 5, 1, 0) AS is_weekend, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after, avg(current_speed) AS mean_speed
FROM refreshed WHERE event_time IS NOT NULL GROUP BY ALL"""


def feed_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the poller call log and aggregate the gold table by avenue and hour."""
    responses_df = load_call_log(spark, data_dir)
    watch_points_df = load(spark, data_dir, "watch_points")
    return gold.aggregate_hourly_by_avenue(
        run_full_pipeline(
            responses_df,
            watch_points_df,
            PipelinePaths.under(new_folder(spark, "layers")),
        )
    )


FEED_TO_GOLD_RUN_SQL = f"""
WITH {CALLS_SQL}
SELECT avenue, received_at::DATE AS event_date, hour(received_at)::INT AS hour, coords,
       if(isodow(received_at) > 5, 1, 0) AS is_weekend, count(*) AS readings,
       count(*) FILTER (coalesce({INDEX_SQL}, 50) >= 50) AS jam_readings, avg({INDEX_SQL}) AS mean_congestion
FROM calls LEFT JOIN watch_points USING (avenue) WHERE succeeded GROUP BY ALL"""


def feed_to_serving_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline and consumer on each call log batch, and return messages numbered in receipt order."""
    work_dir = new_folder(spark, "live-path")
    watch_points_df = load(spark, data_dir, "watch_points")
    paths = PipelinePaths.under(work_dir)
    receipts_path = f"{work_dir}/receipts"
    for responses_df in split_call_log(spark, data_dir):
        run_live_pipeline(responses_df, watch_points_df, paths)
        await_all_queries(
            consumer.start(
                spark,
                FolderFeed(paths.serving_feed),
                receipts_path,
                StreamConfig(f"{paths.checkpoint}/consumer"),
            )
        )
    return speed_layer.decode_served(
        consumer.receipt_table(receipts_path).read(spark)
    ).select(
        col("message_id").alias("response_id"),
        "position",
        "avenue",
        "coords",
        clock.from_epoch("timestamp").alias("event_time"),
        "congestion_index",
    )


FEED_TO_SERVING_RUN_SQL = f"""
WITH {CALLS_SQL}
SELECT response_id, row_number() OVER (ORDER BY received_at, response_id) AS position, avenue, coords,
       date_trunc('second', received_at) AS event_time, {INDEX_SQL} AS congestion_index
FROM calls LEFT JOIN watch_points USING (avenue) WHERE succeeded"""


def master_merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into the master table, upsert the messages, and return the result."""
    work_dir = new_folder(spark, "master")
    table_path = f"{work_dir}/table"
    master.load_history(
        load(spark, data_dir, "speed_history"),
        table_path,
        f"{work_dir}/keyless_readings",
    )
    master.merge_messages(
        load_messages(spark, data_dir), table_path, f"{work_dir}/keyless_messages"
    )
    return master.master_table(table_path).read(spark).drop("arrived_at", "event_date")


MASTER_MERGE_MESSAGES_SQL = f"""
WITH {HISTORY_SQL}, {MESSAGES_SQL}
SELECT avenue, event_time, coords, current_speed, free_flow_speed, confidence,
       CASE WHEN count(message_id) OVER k = 0 THEN 'kept' WHEN count(reading_id) OVER k = 0 THEN 'inserted'
            ELSE 'updated' END AS merge_action,
       coalesce(message_id, reading_id) AS source_id
FROM (FROM history UNION ALL BY NAME FROM messages) WHERE avenue IS NOT NULL AND event_time IS NOT NULL
WINDOW k AS (PARTITION BY avenue, event_time)
QUALIFY row_number() OVER (k ORDER BY arrived_at DESC NULLS LAST, source_id DESC) = 1"""


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history to a lake table in four time-of-day batches, compact it, and return partition stats."""
    schema = f"{SCHEMAS['speed_history']}, year int, month int, day int"
    lake_table = Table(new_folder(spark, "lake"), schema, DATE_PARTITION_COLUMNS)
    history_df = load(spark, data_dir, "speed_history").withColumns(
        clock.date_parts("event_time")
    )
    for start_hour in range(0, 24, 6):
        lake_table.append(
            history_df.filter(
                zeroifnull(clock.utc_hour("event_time")).between(
                    start_hour, start_hour + 5
                )
            )
        )
    partition_day = clock.day_label(make_date(*DATE_PARTITION_COLUMNS)).alias(
        "partition_day"
    )
    files_before_df = compaction.compact(spark, lake_table).select(
        partition_day, col("files").alias("files_before")
    )
    files_after_df = compaction.get_partition_file_stats(spark, lake_table).select(
        partition_day, col("files").alias("files_after")
    )
    reading_stats_df = (
        lake_table.read(spark)
        .groupBy(partition_day)
        .agg(
            count("*").alias("readings"),
            count_distinct("avenue").alias("avenues"),
            F.sum("current_speed").alias("speed_sum"),
        )
    )
    return reading_stats_df.join(files_before_df, "partition_day").join(
        files_after_df, "partition_day"
    )


def batch_live_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily congestion per avenue, combining the history with messages after its latest event time."""
    view = ServingView(spark, new_folder(spark, "serving-view"))
    view.rebuild_batch(load(spark, data_dir, "speed_history"))
    view.rebuild_live(load_messages(spark, data_dir))
    return view.read()


BATCH_LIVE_SERVING_VIEW_SQL = f"""
WITH {READINGS_SQL}, {MESSAGES_SQL}
SELECT avenue, event_time::DATE AS event_date, count(reading_id) AS batch_readings,
       count(message_id) AS live_readings, avg(congestion_index) AS mean_congestion,
       count(*) FILTER (congestion_index >= 50) AS jam_readings
FROM (FROM readings UNION ALL BY NAME
      FROM live WHERE coalesce(event_time > (SELECT max(event_time) FROM history), true))
GROUP BY ALL"""


def _run_speed_layer(
    spark: SparkSession, source: FolderFeed, at: PipelinePaths
) -> None:
    speed_layer.run_available_now(
        spark, source, at.lake, FolderFeed(at.serving_feed), at.checkpoint
    )
