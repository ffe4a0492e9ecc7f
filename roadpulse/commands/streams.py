"""Commands that run a streaming job until stopped or, with ``--interval once``, until available data is processed."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadpulse.models import online
from roadpulse.sources.dataset import read_with_schema, read_history
from roadpulse.sources.feeds import open_feed
from roadpulse.sources.sinks import open_sink
from roadpulse.streaming import (
    alerts,
    consumer,
    dashboard,
    enrichment,
    learner,
    resends,
    scoring,
    speed_layer,
    tables,
)
from roadpulse.streaming.runtime import StreamConfig, await_all_queries
from roadpulse.streaming.speed_layer import LAKE_INTERVAL, SERVING_INTERVAL

ONCE = "once"
_EACH_MINUTE = "1 minute"


def run_speed_layer(
    spark: SparkSession,
    *,
    source: str,
    checkpoint: str,
    lake: str | None = None,
    serving_feed: str | None = None,
    interval: str = LAKE_INTERVAL,
    serving_interval: str = SERVING_INTERVAL,
) -> None:
    """Enrich messages and write them to the serving feed and the lake, each on its own trigger interval."""
    if not (lake or serving_feed):
        raise SystemExit("Give a --lake, a --serving-feed or both.")
    serving = open_feed(serving_feed) if serving_feed else None
    intervals = (None, None) if interval == ONCE else (interval, serving_interval)
    await_all_queries(
        *speed_layer.start(
            spark, open_feed(source), lake, serving, checkpoint, *intervals
        )
    )


def record_receipts(
    spark: SparkSession,
    *,
    serving_feed: str,
    table: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Consume the serving feed into a table, numbering messages in arrival order."""
    await_all_queries(
        consumer.start(
            spark, open_feed(serving_feed), table, _schedule(checkpoint, interval)
        )
    )


def validate(
    spark: SparkSession,
    *,
    source: str,
    lake: str,
    quarantine: str,
    checkpoint: str,
    interval: str = LAKE_INTERVAL,
) -> None:
    """Append valid messages to a lake, and quarantine invalid ones with their validation errors."""
    config = _schedule(checkpoint, interval)
    await_all_queries(
        speed_layer.start_validation(spark, open_feed(source), lake, quarantine, config)
    )


def drop_resends(
    spark: SparkSession,
    *,
    source: str,
    sink: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Deduplicate messages against those received in the previous 24 hours."""
    output = open_sink(sink, resends.SCHEMA)
    await_all_queries(
        resends.start(spark, open_feed(source), output, _schedule(checkpoint, interval))
    )


def feed_dashboard(
    spark: SparkSession,
    *,
    serving_feed: str,
    views: str,
    checkpoint: str,
    interval: str = "5 seconds",
) -> None:
    """Maintain the dashboard's headline, map layer and chart views."""
    await_all_queries(
        dashboard.start(
            spark, open_feed(serving_feed), views, _schedule(checkpoint, interval)
        )
    )


def show_shadows(
    spark: SparkSession,
    *,
    source: str,
    links: str,
    views: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Maintain the dashboard view that compares observed congestion with the online model's predictions."""
    graph = read_with_schema(spark, links, "avenue_links")
    await_all_queries(
        learner.start_shadow_view(
            open_feed(source), graph, views, _schedule(checkpoint, interval)
        )
    )


def show_ghosts(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    sink: str,
    views: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Forecast congestion 15 minutes ahead for each reading, and maintain the dashboard's forecast map layer."""
    output = open_sink(sink, scoring.GHOST_SCHEMA)
    config = _schedule(checkpoint, interval)
    await_all_queries(
        scoring.start_ghosts(spark, open_feed(source), model, output, views, config)
    )


def track_state(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Maintain a table with the latest state of each avenue."""
    await_all_queries(
        tables.start_latest_state(
            spark, open_feed(source), table, _schedule(checkpoint, interval)
        )
    )


def track_zones(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Maintain a table of congestion per map zone over 15-minute sliding windows."""
    await_all_queries(
        tables.start_zones(
            spark, open_feed(source), table, _schedule(checkpoint, interval)
        )
    )


def track_overlay(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Maintain a table that compares observed speeds with baseline forecasts."""
    await_all_queries(
        tables.start_overlay(
            spark, open_feed(source), table, _schedule(checkpoint, interval)
        )
    )


def attach_lags(
    spark: SparkSession,
    *,
    source: str,
    sink: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Enrich each message with the three previous congestion indexes for its avenue."""
    output = open_sink(sink, enrichment.LAGS_SCHEMA)
    await_all_queries(
        enrichment.start_lag_enrichment(
            spark, open_feed(source), output, _schedule(checkpoint, interval)
        )
    )


def attach_neighbors(
    spark: SparkSession,
    *,
    source: str,
    links: str,
    sink: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Enrich each message with the most recently received congestion of avenues within two hops."""
    graph = read_with_schema(spark, links, "avenue_links")
    output = open_sink(sink, enrichment.NEIGHBORS_SCHEMA)
    await_all_queries(
        enrichment.start_neighbor_enrichment(
            open_feed(source), graph, output, _schedule(checkpoint, interval)
        )
    )


def learn_online(
    spark: SparkSession,
    *,
    source: str,
    links: str,
    checkpoint: str,
    sink: str,
    warm_start: str | None = None,
    interval: str = _EACH_MINUTE,
) -> None:
    """Train the online congestion model on the stream, from zero or saved weights, and emit shadow predictions."""
    graph = read_with_schema(spark, links, "avenue_links")
    output = open_sink(sink, learner.SCHEMA)
    weights = (
        online.load_weights(spark, warm_start) if warm_start else online.ZERO_WEIGHTS
    )
    await_all_queries(
        learner.start(
            open_feed(source), graph, output, _schedule(checkpoint, interval), weights
        )
    )


def compare_starts(
    spark: SparkSession,
    *,
    source: str,
    links: str,
    model: str,
    sink: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Run warm-start and cold-start online models side by side, and emit both predictions."""
    graph = read_with_schema(spark, links, "avenue_links")
    output = open_sink(sink, learner.COMPARISON_SCHEMA)
    await_all_queries(
        learner.start_comparison(
            open_feed(source), graph, model, output, _schedule(checkpoint, interval)
        )
    )


def score_forest(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    checkpoint: str,
    sink: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Forecast speed 30 minutes ahead for each reading with the saved random forest."""
    output = open_sink(sink, scoring.FOREST_SCHEMA)
    await_all_queries(
        scoring.start_forest(
            spark, open_feed(source), model, output, _schedule(checkpoint, interval)
        )
    )


def score_boosted(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    checkpoint: str,
    sink: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Predict the speed for each reading with the saved gradient-boosted model."""
    output = open_sink(sink, scoring.BOOSTED_SCHEMA)
    await_all_queries(
        scoring.start_boosted(
            spark, open_feed(source), model, output, _schedule(checkpoint, interval)
        )
    )


def score_graph_network(
    spark: SparkSession,
    *,
    source: str,
    links: str,
    model: str,
    checkpoint: str,
    table: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Keep a table of every avenue's congestion as forecast by the saved graph network."""
    graph = read_with_schema(spark, links, "avenue_links")
    await_all_queries(
        scoring.start_network(
            open_feed(source), graph, model, table, _schedule(checkpoint, interval)
        )
    )


def alert_jams(
    spark: SparkSession,
    *,
    source: str,
    alert_feed: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Publish an alert when an avenue becomes jammed and when it clears."""
    config = _schedule(checkpoint, interval)
    await_all_queries(
        alerts.start_jam_alerts(spark, open_feed(source), open_feed(alert_feed), config)
    )


def alert_slowdowns(
    spark: SparkSession,
    *,
    source: str,
    history: str,
    alert_feed: str,
    checkpoint: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Publish alerts for readings with speeds far below the historical baseline for their avenue and hour."""
    history_df = read_history(spark, history)
    config = _schedule(checkpoint, interval)
    await_all_queries(
        alerts.start_slowdown_alerts(
            open_feed(source), history_df, open_feed(alert_feed), config
        )
    )


def warn_of_jams(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    alert_feed: str,
    checkpoint: str,
    sink: str,
    interval: str = _EACH_MINUTE,
) -> None:
    """Publish warnings for readings whose avenue is predicted to be jammed 30 minutes later."""
    score_sink = open_sink(sink, alerts.WARNING_SCHEMA)
    config = _schedule(checkpoint, interval)
    await_all_queries(
        alerts.start_jam_warnings(
            spark, open_feed(source), model, score_sink, open_feed(alert_feed), config
        )
    )


def _schedule(checkpoint: str, interval: str) -> StreamConfig:
    return StreamConfig(checkpoint, None if interval == ONCE else interval)
