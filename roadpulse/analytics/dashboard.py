"""Dashboard datasets built from the most recent messages: KPIs, a map layer and a chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    desc,
    format_string,
    isnull,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from roadpulse.functions import geo
from roadpulse.functions.congestion import ELEVATION_PER_POINT, is_jammed, status_color
from roadpulse.operators.series import KeyedSeries
from roadpulse.sources.feeds import ARRIVAL_ORDER
from roadpulse.workspace import checkpoint

MAX_RECENT_MESSAGES = 50
TOP_N_SLOWEST = 10


def get_recent_messages(messages: DataFrame) -> DataFrame:
    """Return the latest ``MAX_RECENT_MESSAGES`` messages by arrival order, deduplicated on ``message_id``.

    Spark applies the limit within each partition first, so only a few rows are shuffled to a single task.
    """
    recency_rank = dense_rank().over(
        Window.orderBy(*(desc(name) for name in ARRIVAL_ORDER))
    )
    recent = messages.withColumn("_age", recency_rank).filter(
        col("_age") <= MAX_RECENT_MESSAGES
    )
    return recent.drop("_age").dropDuplicates(["message_id"])


def headline(recent: DataFrame) -> DataFrame:
    """Aggregate the recent messages into a single row of KPIs."""
    kpis = _kpi_aggregates()
    arrival_key = struct(*ARRIVAL_ORDER)
    mean_congestion = kpis["mean_congestion"]
    return recent.agg(
        kpis["messages"].alias("messages"),
        mean_congestion.alias("mean_congestion"),
        when(
            mean_congestion.isNotNull(), format_string("%.1f%%", mean_congestion)
        ).alias("mean_label"),
        kpis["critical_points"].alias("critical_points"),
        max_by("message_id", arrival_key).alias("last_message_id"),
        max_by("avenue", arrival_key).alias("last_avenue"),
    )


def compute_kpi_history(enriched: DataFrame) -> DataFrame:
    """Compute the rolling dashboard KPIs as of each message."""

    def build_rolling_kpis(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - MAX_RECENT_MESSAGES, 0)
        return {
            name: agg_expr.over(frame) for name, agg_expr in _kpi_aggregates().items()
        }

    kpi_inputs = checkpoint(
        enriched.select(
            *ARRIVAL_ORDER, "congestion_index", col("avenue").alias("last_avenue")
        )
    )
    series = KeyedSeries(
        kpi_inputs, [], ARRIVAL_ORDER, lookback=MAX_RECENT_MESSAGES - 1
    )
    return series.with_previous(
        MAX_RECENT_MESSAGES - 1, build_rolling_kpis
    ).rows.select("message_id", *_kpi_aggregates(), "last_avenue")


def map_layer(recent: DataFrame) -> DataFrame:
    """Build the map's column layer, with coordinates, elevation, color and a tooltip for each message."""
    congestion = col("congestion_index")
    tooltip = concat(
        "avenue", when(congestion.isNotNull(), format_string(": %.2f%%", congestion))
    )
    return recent.withColumns(geo.parse_coords()).select(
        "message_id",
        "avenue",
        "lat",
        "lon",
        "congestion_index",
        (congestion * ELEVATION_PER_POINT).alias("elevation"),
        "status",
        status_color().alias("color"),
        tooltip.alias("tooltip"),
    )


def slowest(recent: DataFrame) -> DataFrame:
    """Return the lowest-speed messages, ranked in ``position``. Null speeds sort last; arrival order breaks ties."""
    entry = struct(
        isnull("current_speed").alias("unknown"),
        "current_speed",
        *ARRIVAL_ORDER,
        "avenue",
        "status",
    )
    top_entries = (
        recent.select(entry.alias("entry")).orderBy("entry").limit(TOP_N_SLOWEST)
    )
    sorted_entries = top_entries.agg(sort_array(collect_list("entry")).alias("entries"))
    return sorted_entries.select(posexplode("entries").alias("index", "entry")).select(
        (col("index") + 1).alias("position"),
        *(
            f"entry.{name}"
            for name in ("message_id", "avenue", "current_speed", "status")
        ),
    )


def _kpi_aggregates() -> dict[str, Column]:
    return {
        "messages": count("*"),
        "mean_congestion": avg("congestion_index"),
        "critical_points": count_if(is_jammed()),
    }
