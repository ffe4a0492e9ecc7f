"""Commands that run a query or a batch job and exit."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadpulse.analytics.streets import derive_avenue_links
from roadpulse.jobs import compaction, end_to_end, gold, graph_export, master
from roadpulse.jobs.ingest import publish_calls
from roadpulse.jobs.serving_view import ServingView
from roadpulse.plans.catalog import QUERIES
from roadpulse.sources.dataset import read_with_schema, read_history
from roadpulse.sources.feeds import open_feed
from roadpulse.sources.table import Table, store
from roadpulse.streaming import speed_layer


def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a predefined query on a directory of input tables, and write the result as Parquet or preview it."""
    if name not in QUERIES:
        raise SystemExit(
            f"There is no query '{name}'. Choose from: {', '.join(QUERIES)}"
        )
    result = QUERIES[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def ingest(
    spark: SparkSession,
    *,
    responses: str,
    points: str,
    input_feed: str,
    failed_calls: str,
    ledger: str,
) -> None:
    """Publish new successful API calls from the poller log as reading messages."""
    call_log = read_with_schema(spark, responses, "flow_responses")
    watch_points = read_with_schema(spark, points, "watch_points")
    publish_calls(call_log, watch_points, open_feed(input_feed), failed_calls, ledger)


def run_layers(
    spark: SparkSession,
    *,
    responses: str,
    points: str,
    input_feed: str,
    failed_calls: str,
    lake: str,
    serving_feed: str,
    checkpoint: str,
    gold_table: str,
) -> None:
    """Run the full pipeline from the poller log through the input feed, lake and serving feed to the gold table."""
    call_log = read_with_schema(spark, responses, "flow_responses")
    watch_points = read_with_schema(spark, points, "watch_points")
    paths = end_to_end.PipelinePaths(
        input_feed, failed_calls, lake, serving_feed, checkpoint, gold_table
    )
    end_to_end.run_full_pipeline(call_log, watch_points, paths)


def reconcile(spark: SparkSession, *, lake: str, serving_feed: str) -> None:
    """Compare message counts between the lake and the serving feed, and fail if they differ."""
    counts = speed_layer.reconcile(spark, lake, open_feed(serving_feed))
    mismatches = counts.filter("lake_rows != served_messages")
    if not mismatches.isEmpty():
        mismatches.show()
        raise SystemExit("The lake and the serving feed differ.")


def compact_lake(spark: SparkSession, *, lake: str) -> None:
    """Compact small files in a date-partitioned lake. Stop its writer first."""
    compaction.compact(
        spark, Table.found_at(spark, lake, speed_layer.DATE_PARTITION_COLUMNS)
    )


def write_gold(spark: SparkSession, *, history: str, gold_table: str) -> None:
    """Overwrite the gold table with the full history and its calendar columns."""
    gold.overwrite(read_history(spark, history), gold_table)


def build_daily_gold(spark: SparkSession, *, history: str, gold_table: str) -> None:
    """Overwrite the gold table using the daily layout, which supports incremental refreshes."""
    gold.build_daily(read_history(spark, history), gold_table)


def refresh_daily_gold(spark: SparkSession, *, source: str, gold_table: str) -> None:
    """Add new and late-arriving messages to the gold table, writing only to the affected date partitions."""
    gold.refresh_daily(open_feed(source).read(spark), gold_table).filter(
        "rows_added > 0"
    ).show()


def load_master(
    spark: SparkSession, *, history: str, master_table: str, keyless: str
) -> None:
    """Initialize the master table from the history, deduplicated by avenue and event time."""
    master.load_history(read_history(spark, history), master_table, keyless)


def merge_master(
    spark: SparkSession, *, source: str, master_table: str, keyless: str
) -> None:
    """Upsert messages into the master table."""
    master.merge_messages(open_feed(source).read(spark), master_table, keyless)


def refresh_serving_view(
    spark: SparkSession, *, source: str, view: str, history: str | None = None
) -> None:
    """Rebuild the live layer of the daily serving view. If a history is given, rebuild the batch layer first."""
    serving_view = ServingView(spark, view)
    if history:
        serving_view.rebuild_batch(read_history(spark, history))
    serving_view.rebuild_live(open_feed(source).read(spark))


def export_graph(
    spark: SparkSession, *, segments: str, nodes: str, wanted_roads: str, output: str
) -> None:
    """Export the selected roads as vertex and edge tables and adjacency lists, and preview the tables."""
    graph_export.export_graph(
        read_with_schema(spark, segments, "road_segments"),
        read_with_schema(spark, nodes, "road_nodes"),
        read_with_schema(spark, wanted_roads, "wanted_roads"),
        output,
    )
    graph = graph_export.load_graph(spark, output)
    graph.vertices.show()
    graph.edges.show()


def derive_links(
    spark: SparkSession, *, points: str, segments: str, links: str
) -> None:
    """Overwrite the links between monitored avenues with links derived from the road network."""
    derived_links = derive_avenue_links(
        read_with_schema(spark, points, "watch_points"),
        read_with_schema(spark, segments, "road_segments"),
    )
    store(derived_links, links)
