"""Gold table: readings enriched with calendar columns for analysis and training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from roadpulse.analytics.readings import parse_messages
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.functions.congestion import is_jammed
from roadpulse.operators.ranking import first_n_per_group
from roadpulse.sources.dataset import SCHEMAS
from roadpulse.sources.table import Table, store
from roadpulse.workspace import checkpoint

# Historical rows have a ``reading_id``; rows added by an incremental refresh have a ``message_id``.
DAILY_SCHEMA = f"{SCHEMAS['speed_history']}, message_id bigint, hour int, day_of_week int, is_weekend int, event_date date"
_KEY_COLUMNS = ["event_time", "avenue"]


def overwrite(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the gold table with ``readings`` plus calendar columns, and return the stored table."""
    return store(readings.withColumns(clock.calendar_parts("event_time")), path)


def daily_table(path: str) -> Table:
    """Return the gold table partitioned by ``event_date`` for incremental refreshes."""
    return Table(path, DAILY_SCHEMA, ("event_date",))


def build_daily(history: DataFrame, path: str) -> None:
    """Overwrite the daily gold table with all readings that have a non-null ``event_time``."""
    readings = history.filter(all_not_null("event_time")).withColumn(
        "message_id", lit(None).cast("long")
    )
    daily_table(path).overwrite(_with_calendar_columns(readings))


def refresh_daily(messages: DataFrame, path: str) -> DataFrame:
    """Append the first message for each new (event_time, avenue) key, and return statistics for every date.

    The refresh is append-only and writes only to partitions that receive new rows.
    """
    spark = messages.sparkSession
    gold = daily_table(path)
    counts_before = checkpoint(
        gold.recover(spark)
        .read(spark)
        .groupBy("event_date")
        .agg(count("*").alias("rows_before"))
    )
    valid = parse_messages(messages).drop("payload").filter(all_not_null(*_KEY_COLUMNS))
    existing, incoming = gold.beside_stored(
        _with_calendar_columns(
            first_n_per_group(valid, _KEY_COLUMNS, ["message_id"], 1)
        )
    )
    new_rows = incoming.join(
        existing.select(_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_anti"
    )
    gold.append(new_rows.withColumn("reading_id", lit(None).cast("long")))
    by_date = gold.read(spark).groupBy("event_date", "day_of_week", "is_weekend")
    return (
        by_date.agg(
            count("*").alias("rows_after"), avg("current_speed").alias("mean_speed")
        )
        .join(counts_before, "event_date", "left")
        .fillna(0, ["rows_before"])
        .withColumn("rows_added", col("rows_after") - col("rows_before"))
        .select(
            "event_date",
            "day_of_week",
            "is_weekend",
            "rows_before",
            "rows_added",
            "rows_after",
            "mean_speed",
        )
    )


def aggregate_hourly_by_avenue(gold: DataFrame) -> DataFrame:
    """Aggregate congestion by avenue and hour. Expects a gold table built from the data lake."""
    keys = [
        "avenue",
        clock.utc_date("event_time").alias("event_date"),
        "hour",
        "coords",
        "is_weekend",
    ]
    return gold.groupBy(*keys).agg(
        count("*").alias("readings"),
        count_if(is_jammed()).alias("jam_readings"),
        avg("congestion_index").alias("mean_congestion"),
    )


def _with_calendar_columns(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            **clock.calendar_parts("event_time"),
            "event_date": clock.utc_date("event_time"),
        }
    )
