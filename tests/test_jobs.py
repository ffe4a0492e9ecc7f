"""Tests for batch job outputs, incremental writes and idempotency."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import clock
from roadpulse.jobs import compaction, gold, graph_export, ingest, master
from roadpulse.jobs.end_to_end import PipelinePaths, run_full_pipeline
from roadpulse.jobs.serving_view import ServingView
from roadpulse.plans.layers import lake_compaction
from roadpulse.sources.dataset import SCHEMAS, load
from roadpulse.sources.feeds import FolderFeed
from roadpulse.sources.table import Table
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    timestamp_at,
    list_data_files,
    make_df,
    make_message,
    make_reading,
)
from tests.interruption import run_with_fault_injection


def test_each_call_is_published_or_recorded_as_failed_exactly_once(
    spark, odd_town, tmp_path
):
    responses = load(spark, odd_town, "flow_responses")
    points = load(spark, odd_town, "watch_points")
    feed = FolderFeed(f"{tmp_path}/feed")
    failures_path = f"{tmp_path}/failures"
    for response_log in (responses.filter("response_id < 0"), responses, responses):
        ingest.publish_calls(
            response_log, points, feed, failures_path, f"{tmp_path}/ledger"
        )
    published = [json.loads(row.payload) for row in feed.read(spark).collect()]
    failed = Table(failures_path, ingest.FAILURE_SCHEMA).read(spark).collect()
    processed_ids = [call["response_id"] for call in published + failed]
    assert sorted(processed_ids) == sorted(
        {row.response_id for row in responses.collect()}
    )
    assert {len(call) for call in published} == {7}
    assert {row.failure for row in failed} == {
        "unanswered",
        "refused",
        "malformed_body",
        "malformed_measurement",
    }


def test_calls_are_not_republished_after_feed_retention_expires(
    spark, odd_town, tmp_path
):
    responses = load(spark, odd_town, "flow_responses")
    points = load(spark, odd_town, "watch_points")
    for feed in (FolderFeed(f"{tmp_path}/feed"), FolderFeed(f"{tmp_path}/emptied")):
        ingest.publish_calls(
            responses, points, feed, f"{tmp_path}/failures", f"{tmp_path}/ledger"
        )
    assert feed.read(spark).isEmpty()


@pytest.mark.parametrize("steps", [0, 1, 4, 5, 7])
def test_interrupted_ingestion_recovers_on_rerun_with_new_responses(
    spark, tmp_path, steps
):
    feed = FolderFeed(f"{tmp_path}/feed")
    points = make_df(spark, [], "watch_points")

    def publish(num_responses: int) -> None:
        response_log = make_df(
            spark,
            [(n, 1, "A", timestamp_at(n), 200, "{}") for n in range(num_responses)],
            "flow_responses",
        )
        ingest.publish_calls(
            response_log, points, feed, f"{tmp_path}/failures", f"{tmp_path}/ledger"
        )

    assert not run_with_fault_injection(lambda: publish(2), steps)
    publish(3)
    assert sorted(row.message_id for row in feed.read(spark).collect()) == [0, 1, 2]


def test_full_pipeline_is_idempotent(spark, odd_town, tmp_path):
    responses = load(spark, odd_town, "flow_responses")
    points = load(spark, odd_town, "watch_points")
    paths = PipelinePaths.under(str(tmp_path))
    first_result = run_full_pipeline(responses, points, paths).toArrow()
    assert_same_rows(run_full_pipeline(responses, points, paths), first_result)
    assert FolderFeed(paths.serving_feed).read(spark).count() == len(first_result) > 0


def test_gold_table_is_overwritten(spark, tmp_path):
    gold.overwrite(
        make_df(spark, [make_reading(1, "A", 0)], "speed_history"), str(tmp_path)
    )
    gold_df = gold.overwrite(
        make_df(spark, [make_reading(2, None, None)], "speed_history"), str(tmp_path)
    )
    assert gold_df.select(
        "reading_id", "hour", "day_of_week", "is_weekend"
    ).collect() == [(2, None, None, 0)]


def test_gold_refresh_only_adds_files_to_partitions_with_new_rows(spark, tmp_path):
    gold.build_daily(
        make_df(
            spark, [make_reading(1, "A", 0), make_reading(2, "A", 200)], "speed_history"
        ),
        str(tmp_path),
    )
    files_before = list_data_files(tmp_path)
    existing = make_message(1, "A", 0)
    new = make_message(2, "B", 200, speed=10)
    duplicate = make_message(3, "B", 200, speed=99)
    messages = make_df(spark, [existing, duplicate, new], "reading_messages")

    report = gold.refresh_daily(messages, str(tmp_path)).orderBy("event_date")
    assert report.select("rows_added", "mean_speed").collect() == [(0, 40.0), (1, 25.0)]
    files_after = list_data_files(tmp_path)
    assert files_before < files_after
    assert {name.partition("/")[0] for name in files_after - files_before} == {
        "event_date=2025-12-29"
    }

    assert {
        row.rows_added for row in gold.refresh_daily(messages, str(tmp_path)).collect()
    } == {0}
    assert list_data_files(tmp_path) == files_after


def test_master_upsert_handles_out_of_order_batches_and_interruptions(spark, tmp_path):
    master_path = f"{tmp_path}/master"
    quarantine_path = f"{tmp_path}/keyless_messages"
    history = [
        make_reading(1, "A", 0, 1),
        make_reading(2, "A", 0, 2),
        make_reading(3, "B", 0, 3),
        make_reading(4, None, 0),
    ]
    master.load_history(
        make_df(spark, history, "speed_history"),
        master_path,
        f"{tmp_path}/keyless_readings",
    )
    earlier_df = make_df(
        spark,
        [
            make_message(9, "B", 0, 4),
            make_message(8, "C", 200, 5),
            (7, timestamp_at(0), b""),
        ],
        "reading_messages",
    )
    correction_df = make_df(
        spark, [make_message(1, "B", 0, None, arrival=30)], "reading_messages"
    )

    master.merge_messages(correction_df, master_path, quarantine_path)
    assert not run_with_fault_injection(
        lambda: master.merge_messages(earlier_df, master_path, quarantine_path), steps=5
    )
    for _ in range(2):
        master.merge_messages(earlier_df, master_path, quarantine_path)
    merged_df = (
        master.master_table(master_path)
        .read(spark)
        .select("avenue", "current_speed", "merge_action", "source_id")
    )
    assert sorted(merged_df.collect()) == [
        ("A", 2.0, "kept", 2),
        ("B", None, "updated", 1),
        ("C", 5.0, "inserted", 8),
    ]
    assert [
        row.reading_id
        for row in spark.read.parquet(f"{tmp_path}/keyless_readings").collect()
    ] == [4]
    assert [
        row.message_id for row in FolderFeed(quarantine_path).read(spark).collect()
    ] == [7]


def create_fragmented_lake(history, table_dir: Path) -> Table:
    lake = Table(
        str(table_dir),
        f"{SCHEMAS['speed_history']}, year int, month int, day int",
        ("year", "month", "day"),
    )
    for batch_df in history.withColumns(clock.date_parts("event_time")).randomSplit(
        [1.0] * 4, seed=0
    ):
        lake.append(batch_df)
    return lake


@pytest.mark.parametrize("steps", [0, 1, 2])
def test_interrupted_compaction_can_be_retried(spark, odd_town, tmp_path, steps):
    history = load(spark, odd_town, "speed_history")
    lake = create_fragmented_lake(history, tmp_path)
    assert not run_with_fault_injection(lambda: compaction.compact(spark, lake), steps)
    compaction.compact(spark, lake)
    assert_same_rows(lake.read(spark).select(history.columns), history)
    compacted_files = list_data_files(tmp_path)
    assert (
        len(compacted_files) == len({Path(name).parent for name in compacted_files}) > 3
    )
    compaction.compact(spark, lake)
    assert list_data_files(tmp_path) == compacted_files


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    lake = create_fragmented_lake(
        make_df(
            spark, [make_reading(n, "A", n / 99) for n in range(4_000)], "speed_history"
        ),
        tmp_path,
    )
    partition_bytes = compaction.get_partition_file_stats(spark, lake).first().bytes
    compaction.compact(spark, lake, target_file_bytes=partition_bytes // 2 + 1)
    assert compaction.get_partition_file_stats(spark, lake).select(
        "files", "rows"
    ).collect() == [(2, 4_000)]


def test_compaction_report(as_if_large, odd_town):
    report = lake_compaction(as_if_large, odd_town).toArrow()
    expected_sql = """
        SELECT coalesce(strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d'), 'unknown') AS partition_day,
               count(*) AS readings, count(DISTINCT avenue) AS avenues, sum(current_speed) AS speed_sum
        FROM speed_history GROUP BY ALL"""
    assert_same_rows(
        report.drop_columns(["files_before", "files_after"]),
        run_sql(odd_town, expected_sql),
    )
    assert (
        set(report["files_after"].to_pylist())
        == {1}
        < set(report["files_before"].to_pylist())
    )


def test_stale_live_view_is_not_double_counted(spark, tmp_path):
    view = ServingView(spark, str(tmp_path))
    count_exprs = [F.sum("batch_readings"), F.sum("live_readings")]
    messages = make_df(
        spark, [make_message(n, "A", n) for n in range(3)], "reading_messages"
    )
    view.rebuild_batch(make_df(spark, [make_reading(0, "A", 0)], "speed_history"))
    view.rebuild_live(messages)
    assert view.read().agg(*count_exprs).first() == (1, 2)
    view.rebuild_batch(
        make_df(
            spark, [make_reading(0, "A", 0), make_reading(1, "A", 1)], "speed_history"
        )
    )
    assert view.read().agg(*count_exprs).first() == (2, 0)
    view.rebuild_live(messages)
    assert view.read().agg(*count_exprs).first() == (2, 1)


def test_graph_export_overwrites_previous_export_and_preserves_large_ids(
    spark, tmp_path
):
    max_id = 2**63 - 1
    edges = [
        (1, max_id, 1, ["Old"]),
        (2, 1, max_id, ["New", "New"]),
        (3, 1, max_id, ["New"]),
        (4, 1, -5, ["New"]),
    ]
    segments = make_df(
        spark, [(*edge, None, None, 1.0) for edge in edges], "road_segments"
    )
    nodes = make_df(
        spark,
        [(max_id, 0.0, 0.0, None), (1, 0.0, 0.0, None), (2, 0.0, 0.0, None)],
        "road_nodes",
    )
    for road_name in ("Old", "New"):
        graph_export.export_graph(
            segments,
            nodes,
            make_df(spark, [(road_name,)], "wanted_roads"),
            str(tmp_path),
        )
    graph = graph_export.load_graph(spark, str(tmp_path))
    assert graph.adjacency.collect() == [(1, [-5, max_id, max_id])]
    assert sorted(graph.vertices.collect()) == [(1,), (max_id,)]
    assert sorted(graph.edges.collect()) == [(1, -5), (1, max_id), (1, max_id)]
