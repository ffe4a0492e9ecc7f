"""Tests that streaming results are unaffected by micro-batch boundaries or by batch replay after a crash."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from roadpulse.analytics.dashboard import headline, get_recent_messages
from roadpulse.analytics.readings import enrich_messages
from roadpulse.plans import inputs, layers
from roadpulse.plans.catalog import get_reference_sql
from roadpulse.sources.dataset import load
from roadpulse.sources.feeds import ARRIVAL_ORDER, FolderFeed, from_messages
from roadpulse.sources.table import Table
from roadpulse.streaming import alerts, dashboard, enrichment, learner, speed_layer
from roadpulse.streaming.runtime import (
    StreamConfig,
    start_foreach_batch,
    await_all_queries,
)
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    timestamp_at,
    list_data_files,
    make_df,
    make_message,
    side_by_side,
)
from tests.interruption import crashing_before_each_commit, run_until_caught_up

STATEFUL_STREAMS = [
    "congestion_lags_stream",
    "neighbor_congestion_stream",
    "online_learner_stream",
    "warm_started_learner_stream",
    "dashboard_shadow_stream",
    "latest_state_upsert_stream",
    "zone_congestion_stream",
    "forecast_overlay_stream",
    "resend_filter_stream",
    "jam_alert_stream",
]


def deliver_uneven_batches(messages_df: DataFrame, path: str) -> Iterator[FolderFeed]:
    """Publish one message, then the rest in two batches split between messages with the same arrival time."""
    sorted_messages = messages_df.orderBy(*ARRIVAL_ORDER).toArrow()
    feed = FolderFeed(path)
    arrival_times = sorted_messages["arrived_at"].to_pylist()
    split_index = next(
        i
        for i in range(len(sorted_messages) // 2, len(sorted_messages))
        if arrival_times[i - 1] == arrival_times[i]
    )
    for start, end in ((0, 1), (1, split_index), (split_index, len(sorted_messages))):
        feed.publish(
            messages_df.sparkSession.createDataFrame(sorted_messages[start:end])
        )
        yield feed


@pytest.fixture(scope="module")
def after_crashes(spark, odd_town):
    """Return each stateful query's result with uneven micro-batches, each replayed once after a crash."""

    def stream_with_crashes(spark, data_dir, work_dir, start_query):
        for feed in deliver_uneven_batches(
            load(spark, data_dir, "reading_messages"), f"{work_dir}/input"
        ):
            assert (
                run_until_caught_up(
                    lambda: start_query(feed, StreamConfig(f"{work_dir}/checkpoint"))
                )
                == 2
            )

    with pytest.MonkeyPatch.context() as patch, crashing_before_each_commit():
        for module in ("live", "online"):
            patch.setattr(
                f"roadpulse.plans.{module}.stream_in_order", stream_with_crashes
            )
        with side_by_side(spark, odd_town, STATEFUL_STREAMS) as futures:
            return {name: future.result() for name, future in futures.items()}


@pytest.mark.parametrize("name", STATEFUL_STREAMS)
def test_stateful_jobs_recover_from_crashes(after_crashes, odd_town, name):
    assert_same_rows(after_crashes[name], run_sql(odd_town, get_reference_sql(name)))


def test_speed_layer_validation_and_dashboard_recover_from_crashes(
    spark, odd_town, tmp_path
):
    messages_df = load(spark, odd_town, "reading_messages")
    serving = FolderFeed(f"{tmp_path}/serving")
    lake, clean, quarantine, views = (
        f"{tmp_path}/{name}" for name in ("lake", "clean", "quarantine", "views")
    )
    serving_config, validation_config, dashboard_config, lake_config = (
        StreamConfig(f"{tmp_path}/checkpoint-{i}") for i in range(4)
    )
    with crashing_before_each_commit():
        for feed in deliver_uneven_batches(messages_df, f"{tmp_path}/input"):
            run_until_caught_up(
                lambda: speed_layer.start_serving(spark, feed, serving, serving_config)
            )
            run_until_caught_up(
                lambda: speed_layer.start_lake(spark, feed, lake, lake_config)
            )
            run_until_caught_up(
                lambda: speed_layer.start_validation(
                    spark, feed, clean, quarantine, validation_config
                )
            )
            run_until_caught_up(
                lambda: dashboard.start(spark, serving, views, dashboard_config)
            )

    assert_same_rows(
        speed_layer.reconcile(spark, lake, serving),
        run_sql(odd_town, layers.SPEED_LAYER_RESTART_SQL),
    )
    assert any(
        name.startswith("year=2025/month=12/day=28/") for name in list_data_files(lake)
    )
    assert_same_rows(
        dashboard.read_view(spark, views, "headline"),
        headline(enrich_messages(get_recent_messages(messages_df))),
    )
    accepted_df = (
        speed_layer.lake_table(clean)
        .read(spark)
        .select("message_id")
        .join(messages_df, "message_id")
    )
    rejected_df = (
        speed_layer.quarantine_table(quarantine).read(spark).select(messages_df.columns)
    )
    assert_same_rows(accepted_df.union(rejected_df), messages_df)


def test_single_sink_failure_causes_no_data_loss_or_duplicates(
    spark, odd_town, tmp_path
):
    lake = f"{tmp_path}/lake"
    serving = FolderFeed(f"{tmp_path}/serving")

    def run_speed_layer(lake_path: str) -> None:
        speed_layer.run_available_now(
            spark,
            inputs.open_message_archive(odd_town),
            lake_path,
            serving,
            f"{tmp_path}/checkpoint",
        )

    with pytest.raises(StreamingQueryException, match="unreachable"):
        run_speed_layer("unreachable:///lake")
    run_speed_layer(lake)
    assert (
        serving.read(spark).count() == load(spark, odd_town, "reading_messages").count()
    )
    assert_same_rows(
        speed_layer.reconcile(spark, lake, serving),
        run_sql(odd_town, layers.SPEED_LAYER_RESTART_SQL),
    )


def test_serving_feed_payloads_include_all_fields(splitting, odd_town):
    serving_rows = layers.serving_feed_stream(splitting, odd_town).collect()
    select_clause = (
        "SELECT * REPLACE (strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time)"
    )
    expected = run_sql(
        odd_town,
        f"{select_clause} FROM ({layers.SPEED_LAYER_STREAM_SQL}) ORDER BY message_id",
    ).to_pylist()
    assert [json.loads(row.value) for row in sorted(serving_rows)] == expected
    for row in serving_rows:
        assert (
            row.asDict().items()
            <= {**json.loads(row.value), "value": row.value}.items()
        )


def test_learner_consumes_serving_feed(spark, odd_town, tmp_path):
    output = Table(f"{tmp_path}/output", learner.SCHEMA)
    links_df = load(spark, odd_town, "avenue_links")
    serving = inputs.populate_serving_feed(spark, odd_town)
    await_all_queries(
        learner.start(serving, links_df, output, StreamConfig(f"{tmp_path}/checkpoint"))
    )
    assert_same_rows(
        output.read(spark),
        run_sql(odd_town, get_reference_sql("online_learner_stream")),
    )


def test_running_job_processes_new_messages_and_quarantines_invalid_ones(
    spark, tmp_path
):
    feed = FolderFeed(f"{tmp_path}/feed")
    output = Table(f"{tmp_path}/output", enrichment.LAGS_SCHEMA)
    config = StreamConfig(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    # The malformed payload is synthetic.
    invalid_messages = [
        make_message(2, "A", 3, speed=None),
        (3, timestamp_at(4), b"{cut off"),
    ]
    query = enrichment.start_lag_enrichment(spark, feed, output, config)
    try:
        for batch in (
            [make_message(1, "A", 0, speed=10)],
            invalid_messages,
            [make_message(4, "A", 6, speed=50)],
        ):
            feed.publish(make_df(spark, batch, "reading_messages"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        output.read(spark).select("message_id", "lag1", "lag2").collect()
    ) == [(1, 0, 0), (4, 80, 0)]
    assert_same_rows(
        config.set_aside_table.read(spark),
        make_df(spark, invalid_messages, "reading_messages"),
    )


def test_alerts_alternate_with_out_of_order_delivery(spark, tmp_path, caplog):
    feed = FolderFeed(f"{tmp_path}/feed")
    output = FolderFeed(f"{tmp_path}/alerts")
    late_messages = [
        make_message(2, "A", 1, speed=5, arrival=2),
        make_message(3, "A", 3, speed=50, arrival=4),
    ]
    for batch in ([make_message(1, "A", 0, speed=5, arrival=9)], late_messages):
        feed.publish(make_df(spark, batch, "reading_messages"))
        await_all_queries(
            alerts.start_jam_alerts(
                spark, feed, output, StreamConfig(f"{tmp_path}/checkpoint")
            )
        )
    alerts_df = from_messages(output.read(spark), alerts.JAM_SCHEMA).select(
        "message_id", "alert", "jam_seconds"
    )
    assert sorted(alerts_df.collect()) == [(1, "raised", None), (3, "cleared", 180)]
    assert "out of order: it begins 420.000 s before" in caplog.text


def test_enrichment_jobs_use_same_history_for_out_of_order_message(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed")
    links_df = make_df(spark, [], "avenue_links")
    lags_table = Table(f"{tmp_path}/lags", enrichment.LAGS_SCHEMA)
    neighbors_table = Table(f"{tmp_path}/around", enrichment.NEIGHBORS_SCHEMA)
    for message in (
        make_message(1, "A", 0, speed=5, arrival=9),
        make_message(2, "A", 1, speed=50, arrival=2),
    ):
        feed.publish(make_df(spark, [message], "reading_messages"))
        await_all_queries(
            enrichment.start_lag_enrichment(
                spark, feed, lags_table, StreamConfig(f"{tmp_path}/first")
            ),
            enrichment.start_neighbor_enrichment(
                feed, links_df, neighbors_table, StreamConfig(f"{tmp_path}/second")
            ),
        )
    assert dict(lags_table.read(spark).select("message_id", "lag1").collect()) == {
        1: 0,
        2: 90,
    }
    assert dict(
        neighbors_table.read(spark)
        .select("message_id", "neighbor_congestion")
        .collect()
    ) == {1: 0, 2: 90}


def test_serving_does_not_wait_for_lake_trigger(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed")
    serving = FolderFeed(f"{tmp_path}/serving")
    lake = f"{tmp_path}/lake"
    serving_query, lake_query = speed_layer.start(
        spark, feed, lake, serving, f"{tmp_path}/checkpoint", lake_interval="999 days"
    )
    try:
        while (
            lake_query.isActive
            and lake_query.status["message"] != "Waiting for next trigger"
        ):
            lake_query.awaitTermination(0.1)
        feed.publish(make_df(spark, [make_message(1, "A", 0)], "reading_messages"))
        serving_query.processAllAvailable()
        assert (
            serving.read(spark).count(),
            speed_layer.lake_table(lake).read(spark).count(),
        ) == (1, 0)
    finally:
        serving_query.stop()
        lake_query.stop()
    speed_layer.run_available_now(spark, feed, lake, serving, f"{tmp_path}/checkpoint")
    assert (
        serving.read(spark).count(),
        speed_layer.lake_table(lake).read(spark).count(),
    ) == (1, 1)


def test_dashboard_shows_fifty_messages_with_duplicate_input(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed")
    views = f"{tmp_path}/views"
    feed.publish(
        make_df(
            spark, [make_message(n, "A", n) for n in range(100)] * 2, "reading_messages"
        )
    )
    await_all_queries(
        dashboard.start(
            spark,
            feed,
            views,
            StreamConfig(f"{tmp_path}/checkpoint"),
            ["headline"],
            enrich_messages,
        )
    )
    assert dashboard.read_view(spark, views, "headline").select(
        "messages", "last_message_id"
    ).first() == (50, 99)


def test_query_failure_stops_other_queries(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed")
    feed.publish(make_df(spark, [make_message(1, "A", 0)], "reading_messages"))
    healthy_query = start_foreach_batch(
        feed.stream(spark, f"{tmp_path}/a"),
        lambda _: None,
        StreamConfig(f"{tmp_path}/a", "1 second"),
    )
    failing_query = start_foreach_batch(
        feed.stream(spark, f"{tmp_path}/b"),
        lambda _: 1 / 0,
        StreamConfig(f"{tmp_path}/b", "1 second"),
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_all_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
