"""Traversal of the directed avenue graph, and congestion features from neighboring avenues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    try_divide,
    unix_seconds,
    when,
)

from roadpulse.analytics.features import CONGESTION_LAG_COLUMNS
from roadpulse.analytics.readings import SLOT_SECONDS, TIME_ORDER
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.operators.asof import GraphAsOfJoin, AsOfSpec
from roadpulse.operators.lookup import LookupTable, lookup_join
from roadpulse.workspace import checkpoint

MAX_HOPS = 2

# Minimum sample size, and minimum range (max - min) of each series, required to report a correlation.
_MIN_PAIRS, _MIN_SPAN = 3, 1e-6


def clean_links(avenue_links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the links."""
    return avenue_links.filter("src != dst").select("src", "dst").distinct()


def find_downstream_neighbors(
    avenue_links: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return every other avenue (``neighbor``) within ``max_hops`` of each ``avenue``, with the minimum hop count."""
    next_hop_lookup = LookupTable(
        clean_links(avenue_links).toDF("neighbor", "next"), "neighbor"
    )
    reachable = next_hop_lookup.table.toDF("avenue", "neighbor").withColumn(
        "hops", lit(1)
    )
    for hop in range(2, max_hops + 1):
        candidates = next_hop_lookup.join(
            reachable.filter(col("hops") == hop - 1)
        ).filter("avenue != next")
        reachable = (
            reachable.union(candidates.select("avenue", "next", lit(hop)))
            .groupBy("avenue", "neighbor")
            .agg(F.min("hops").alias("hops"))
        )
    return reachable


def find_reachable_avenues(
    avenue_links: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return ``find_downstream_neighbors`` plus a 0-hop self-pair for every avenue in ``avenue_links``."""
    avenues = avenue_links.select(explode(array("src", "dst")).alias("avenue")).filter(
        all_not_null("avenue")
    )
    return find_downstream_neighbors(avenue_links, max_hops).union(
        avenues.distinct().select("avenue", "avenue", lit(0))
    )


class NeighborFeatureBuilder:
    """Build point-in-time congestion features from each reading's avenue and its neighbors within ``max_hops``.

    ``order_cols`` is a timestamp and a unique ID that together order the readings across all avenues.
    """

    def __init__(
        self,
        avenue_links: DataFrame,
        order_cols: Sequence[str] = TIME_ORDER,
        max_hops: int = MAX_HOPS,
    ):
        self._order = list(order_cols)
        self._distances = range(1, max_hops + 1)
        asof_spec = AsOfSpec(
            "avenue", "congestion_index", CONGESTION_LAG_COLUMNS, self._distances
        )
        self._graph = GraphAsOfJoin(
            find_downstream_neighbors(avenue_links, max_hops), asof_spec
        )

    def describe(
        self,
        readings: DataFrame,
        prior_readings: DataFrame | None = None,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return each reading's avenue, order columns, event time, congestion index, ``passthrough_cols`` and features.

        ``prior_readings`` supplies historical values for the as-of join. The features are:

        * ``lag1`` to ``lag3``: the avenue's own previous congestion indexes, or 0 if missing.
        * ``neighbor_<n>hop``, ``seen_<n>hop``: the mean (0 if empty) and count of the values n hops away.
        * ``neighbor_congestion``, ``worst_congestion``, ``avenues_seen``: the mean, maximum and count
          of all neighbor values plus the avenue's own ``lag1``, which is always included.
        """
        selected_cols = dict.fromkeys(
            [
                "avenue",
                *self._order,
                "event_time",
                "congestion_index",
                *passthrough_cols,
            ]
        )
        sum_expr = " + ".join(f"sum_{n}hop" for n in self._distances)
        count_expr = " + ".join(f"seen_{n}hop" for n in self._distances)
        features = {
            **{
                f"neighbor_{n}hop": f"sum_{n}hop / greatest(seen_{n}hop, 1)"
                for n in self._distances
            },
            "neighbor_congestion": f"(lag1 + {sum_expr}) / (1 + {count_expr})",
            "worst_congestion": "greatest(lag1, highest)",
            "avenues_seen": f"1 + {count_expr}",
        }
        return (
            self._graph.answer(
                readings.select(*selected_cols), self._order, prior_readings
            )
            .withColumns({name: expr(feature) for name, feature in features.items()})
            .drop("highest", *(f"sum_{n}hop" for n in self._distances))
        )


def build_neighbor_features(readings: DataFrame, avenue_links: DataFrame) -> DataFrame:
    """Return the ``NeighborFeatureBuilder.describe`` features plus ``centrality`` (in-degree + out-degree)."""
    endpoints = clean_links(avenue_links).select(
        explode(array("src", "dst")).alias("avenue")
    )
    centrality = endpoints.groupBy("avenue").agg(count("*").alias("centrality"))
    features = NeighborFeatureBuilder(avenue_links).describe(readings)
    return lookup_join(features, centrality, "avenue", how="left").fillna(
        0, ["centrality"]
    )


def compute_lag_correlation(
    readings: DataFrame, avenue_links: DataFrame, max_lag_slots: int = 3
) -> DataFrame:
    """Compute, per link and lag, the Pearson correlation of 5-minute congestion at ``src`` (t) and ``dst`` (t + lag).

    Avenues are joined by hour. Each row holds an array of that hour's slot means plus the next ``max_lag_slots``.
    """
    slots_per_hour = clock.HOUR // SLOT_SECONDS
    hour_buckets_expr = f"sequence(floor((slot - {max_lag_slots}) / {slots_per_hour}), floor(slot / {slots_per_hour}))"
    slot_offsets = range(slots_per_hour + max_lag_slots)
    mean_exprs = (
        f"avg(if(slot = hour * {slots_per_hour} + {offset}, congestion_index, NULL))"
        for offset in slot_offsets
    )
    hourly_arrays = checkpoint(
        readings.withColumn("slot", floor(unix_seconds("event_time") / SLOT_SECONDS))
        .withColumn("hour", explode(expr(hour_buckets_expr)))
        .groupBy("hour", "avenue")
        .agg(array(*map(expr, mean_exprs)).alias("means"))
    )
    pairs = (
        lookup_join(
            hourly_arrays.toDF("hour", "src", "upstream"),
            clean_links(avenue_links),
            "src",
        )
        .join(hourly_arrays.toDF("hour", "dst", "downstream"), ["hour", "dst"])
        .select(
            "*", posexplode(F.slice("upstream", 1, slots_per_hour)).alias("slot", "x")
        )
        .withColumn("lag", explode(sequence(lit(0), lit(max_lag_slots))))
        .withColumn("y", expr("downstream[slot + lag]"))
        .filter(all_not_null("x", "y"))
    )
    is_defined = (count("*") >= _MIN_PAIRS) & (
        least(F.max("x") - F.min("x"), F.max("y") - F.min("y")) >= _MIN_SPAN
    )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy(
        "src", "dst", (col("lag") * (SLOT_SECONDS // clock.MINUTE)).alias("lag_minutes")
    ).agg(count("*").alias("pairs"), when(is_defined, pearson).alias("correlation"))
