"""Serving layer for daily congestion per avenue, combining batch and live views split at a cutoff timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, zeroifnull

from roadpulse.analytics.indicators import congestion_aggregates
from roadpulse.analytics.readings import (
    CORE_FIELDS,
    parse_messages,
    filter_valid_readings,
)
from roadpulse.functions import clock
from roadpulse.operators.ranking import get_max_timestamp_micros
from roadpulse.sources.table import Table

_VIEW_SCHEMA = "avenue string, event_date date, readings bigint, jam_readings bigint, congestion_sum double, cutoff timestamp"


class ServingView:
    """Combines a batch view of events up to and including the cutoff with a live view of later events."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._batch = Table(f"{path}/batch", _VIEW_SCHEMA)
        self._live = Table(f"{path}/live", _VIEW_SCHEMA)
        self._cutoff = Table(f"{path}/cutoff", "cutoff timestamp")

    def rebuild_batch(self, history: DataFrame) -> None:
        """Rebuild the batch view from the full history and set the cutoff to its latest ``event_time``."""
        self._cutoff.overwrite(history.agg(F.max("event_time").alias("cutoff")))
        self._batch.overwrite(
            _aggregate_daily(
                filter_valid_readings(history).withColumn(
                    "cutoff", self._stored_cutoff()
                )
            )
        )

    def rebuild_live(self, messages: DataFrame) -> None:
        """Rebuild the live view from messages whose ``event_time`` is after the cutoff."""
        readings = filter_valid_readings(
            parse_messages(messages, CORE_FIELDS)
        ).withColumn("cutoff", self._stored_cutoff())
        self._live.overwrite(
            _aggregate_daily(
                readings.filter(isnull("cutoff") | (col("event_time") > col("cutoff")))
            )
        )

    def read(self) -> DataFrame:
        """Combine both views. A live view with a stale cutoff is excluded because it would overlap the batch view."""
        batch = self._batch.read(self._spark).withColumnRenamed(
            "readings", "batch_readings"
        )
        live = self._live.read(self._spark).withColumnRenamed(
            "readings", "live_readings"
        )
        current_live = live.filter(col("cutoff").eqNullSafe(self._stored_cutoff()))
        batch_readings, live_readings = (
            zeroifnull(F.sum(name)) for name in ("batch_readings", "live_readings")
        )
        return (
            batch.unionByName(current_live, allowMissingColumns=True)
            .groupBy("avenue", "event_date")
            .agg(
                batch_readings.alias("batch_readings"),
                live_readings.alias("live_readings"),
                (F.sum("congestion_sum") / (batch_readings + live_readings)).alias(
                    "mean_congestion"
                ),
                F.sum("jam_readings").alias("jam_readings"),
            )
        )

    def _stored_cutoff(self) -> Column:
        return clock.timestamp_literal(
            get_max_timestamp_micros(self._cutoff.read(self._spark), "cutoff")
        )


def _aggregate_daily(readings: DataFrame) -> DataFrame:
    event_date = clock.utc_date("event_time").alias("event_date")
    return readings.groupBy("avenue", event_date, "cutoff").agg(
        *congestion_aggregates()
    )
