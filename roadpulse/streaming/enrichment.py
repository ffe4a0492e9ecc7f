"""Streaming jobs that enrich each message with lag and neighborhood congestion features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.analytics.features import CONGESTION_LAG_COLUMNS, with_congestion_lags
from roadpulse.analytics.neighbors import NeighborFeatureBuilder
from roadpulse.operators.ranking import last_n_per_group
from roadpulse.sources.feeds import ARRIVAL_ORDER, Feed
from roadpulse.sources.sinks import Sink
from roadpulse.streaming.runtime import (
    DELIVERY_ORDER,
    MicroBatch,
    StreamConfig,
    start_foreach_batch,
)

LAGS_SCHEMA = "message_id bigint, avenue string, congestion_index double, lag1 double, lag2 double, lag3 double"
NEIGHBORS_SCHEMA = (
    "message_id bigint, avenue string, neighbor_congestion double, avenues_seen bigint"
)


def apply_with_lookback(
    batch: MicroBatch, readings: DataFrame, lookback: int, *columns: str
) -> DataFrame:
    """Union ``columns`` of the readings with each avenue's previous ``lookback`` rows; see ``MicroBatch.continued``."""
    series = batch.continued(
        "series", readings.select("avenue", *ARRIVAL_ORDER, *columns)
    )
    batch.remember(
        "series",
        last_n_per_group(series, ["avenue"], DELIVERY_ORDER, lookback).drop("is_new"),
    )
    return series


class StreamingNeighborhoodFeatures:
    """Computes neighborhood features across micro-batches, using the same ordering as the lag features."""

    def __init__(self, avenue_links: DataFrame):
        self._neighborhoods = NeighborFeatureBuilder(avenue_links, DELIVERY_ORDER)

    def describe(
        self, batch: MicroBatch, readings: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        series = apply_with_lookback(
            batch, readings, len(CONGESTION_LAG_COLUMNS), "congestion_index"
        )
        new_readings = readings.withColumn("is_new", lit(True))
        return self._neighborhoods.describe(
            new_readings, series.filter(~col("is_new")), passthrough_cols
        )


def start_lag_enrichment(
    spark: SparkSession, source: Feed, sink: Sink, config: StreamConfig
) -> StreamingQuery:
    """Emit each valid message with its avenue's three previous congestion indexes."""

    def process_batch(batch: MicroBatch) -> None:
        series = apply_with_lookback(
            batch,
            batch.ordered_readings(),
            len(CONGESTION_LAG_COLUMNS),
            "congestion_index",
        )
        sink.append(
            with_congestion_lags(series, DELIVERY_ORDER)
            .filter("is_new")
            .drop("is_new"),
            batch.change,
        )

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )


def start_neighbor_enrichment(
    source: Feed, avenue_links: DataFrame, sink: Sink, config: StreamConfig
) -> StreamingQuery:
    """Emit each valid message with the mean of the last congestion values received from avenues within two hops."""
    feature_builder = StreamingNeighborhoodFeatures(avenue_links)

    def process_batch(batch: MicroBatch) -> None:
        features = feature_builder.describe(batch, batch.ordered_readings())
        sink.append(
            features.select(
                *ARRIVAL_ORDER, "avenue", "neighbor_congestion", "avenues_seen"
            ),
            batch.change,
        )

    return start_foreach_batch(
        source.stream(avenue_links.sparkSession, config.checkpoint),
        process_batch,
        config,
    )
