"""Model features and labels computed from the speed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.analytics import features, neighbors
from roadpulse.analytics.readings import parse_messages
from roadpulse.models import avenue_encoding, boosted_speed, online
from roadpulse.plans.inputs import (
    BY_AVENUE_SQL,
    HISTORY_SQL,
    MESSAGES_SQL,
    READINGS_SQL,
    load_messages,
    load_readings,
    neighborhood_sql,
)
from roadpulse.sources.dataset import load
from roadpulse.sources.table import store
from roadpulse.workspace import new_folder

_LAGGED_SQL = f"""{HISTORY_SQL},
lagged AS (
    SELECT *, lag(current_speed, 1) OVER w AS speed_lag1, lag(current_speed, 2) OVER w AS speed_lag2,
           lag(current_speed, 3) OVER w AS speed_lag3, speed_lag1 - speed_lag2 AS trend,
           epoch(event_time - lag(event_time) OVER w) AS seconds_since_previous
    FROM history WHERE avenue IS NOT NULL AND event_time IS NOT NULL {BY_AVENUE_SQL})"""
_AROUND_SQL = (
    f"{READINGS_SQL}, {neighborhood_sql('readings', 'event_time, reading_id')}"
)


def speed_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its avenue's three previous speeds and their trend."""
    return features.build_speed_lag_features(load(spark, data_dir, "speed_history"))


SPEED_LAG_FEATURES_SQL = f"""
WITH {_LAGGED_SQL}
SELECT reading_id, avenue, event_time, current_speed, speed_lag1, speed_lag2, speed_lag3, trend,
       seconds_since_previous
FROM lagged"""


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the boosted model's training set: complete rows with assembled feature vectors."""
    training_df = boosted_speed.build_feature_table(
        load(spark, data_dir, "speed_history")
    )
    return store(training_df, new_folder(spark, "training-set"))


TRAINING_FEATURE_TABLE_SQL = f"""
WITH {_LAGGED_SQL},
complete AS (
    SELECT * FROM lagged
    WHERE coords IS NOT NULL AND current_speed + free_flow_speed + confidence + trend IS NOT NULL),
ranks AS (
    SELECT avenue, row_number() OVER (ORDER BY count(*) DESC, avenue) - 1 AS avenue_index
    FROM complete GROUP BY avenue)
SELECT reading_id, avenue, avenue_index,
       [avenue_index, hour(event_time), dayofweek(event_time) + 1, speed_lag1, speed_lag2, trend] AS features,
       current_speed AS label
FROM complete JOIN ranks USING (avenue)"""


def persistence_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-avenue baseline forecast errors for benchmarking speed models."""
    return boosted_speed.compute_baseline_errors(load(spark, data_dir, "speed_history"))


PERSISTENCE_FORECAST_ERROR_SQL = f"""
WITH {_LAGGED_SQL}
SELECT avenue, count(*) AS scored, sqrt(avg((current_speed - speed_lag1) ** 2)) AS rmse_last,
       avg(abs(current_speed - speed_lag1)) AS mae_last,
       sqrt(avg((current_speed - speed_lag1 - trend) ** 2)) AS rmse_trend
FROM lagged WHERE current_speed + trend IS NOT NULL GROUP BY avenue"""


def avenue_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each avenue's frequency-ordered category index, including avenues seen only in the live feed."""
    live_df = parse_messages(load_messages(spark, data_dir), ("avenue", "timestamp"))
    return avenue_encoding.build_encoding_report(
        load(spark, data_dir, "speed_history"), live_df
    )


AVENUE_FREQUENCY_INDEX_SQL = f"""
WITH {MESSAGES_SQL},
counts AS (
    SELECT avenue, count(*) FILTER (stored) AS history_rows, count(*) FILTER (NOT stored) AS live_messages
    FROM (SELECT avenue, true AS stored FROM speed_history UNION ALL SELECT avenue, false FROM messages)
    WHERE avenue IS NOT NULL GROUP BY avenue)
SELECT *, history_rows > 0 AS seen_in_history,
       least(row_number() OVER (ORDER BY history_rows DESC, avenue) - 1,
             count(*) FILTER (history_rows > 0) OVER ()) AS avenue_index
FROM counts"""


def temporal_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history 80:20 at a cutoff time so that all test data is later than the training data."""
    return features.split_by_time(load(spark, data_dir, "speed_history"))


TEMPORAL_HOLDOUT_SPLIT_SQL = f"""
WITH {HISTORY_SQL},
timed AS (
    SELECT *, 5 * count(*) OVER (ORDER BY event_time) >= 4 * count(*) OVER () AS is_enough
    FROM history WHERE event_time IS NOT NULL),
cut AS (SELECT *, min(event_time) FILTER (is_enough) OVER () AS cutoff_time FROM timed)
SELECT reading_id, event_time, if(event_time <= cutoff_time, 'train', 'test') AS split, cutoff_time
FROM cut"""


def timed_speed_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its avenue's speed 5 and 10 minutes earlier, allowing for irregular polling."""
    return features.build_time_lag_features(load_readings(spark, data_dir))


def _closest_sql(
    value: str, agg_func: str, start_offset_minutes: int, end_offset_minutes: int
) -> str:
    return f"""(
        SELECT {agg_func}(o.{value}, (o.event_time, o.reading_id)) FROM readings o
        WHERE o.avenue = r.avenue AND o.event_time >= r.event_time + to_minutes({start_offset_minutes})
          AND o.event_time <= r.event_time + to_minutes({end_offset_minutes}))"""


TIMED_SPEED_LAGS_SQL = f"""
WITH {READINGS_SQL}
SELECT *, speed_5_min_ago - speed_10_min_ago AS trend
FROM (SELECT reading_id, avenue, current_speed,
             {_closest_sql("current_speed", "arg_max", -10, -5)} AS speed_5_min_ago,
             {_closest_sql("current_speed", "arg_max", -15, -10)} AS speed_10_min_ago
      FROM readings r)"""


def horizon_speed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its forecast labels: the speeds measured 15 and 30 minutes later."""
    return features.build_horizon_labels(load_readings(spark, data_dir))


HORIZON_SPEED_LABELS_SQL = f"""
WITH {READINGS_SQL}
SELECT reading_id, avenue, current_speed,
       {_closest_sql("current_speed", "arg_min", 15, 20)} AS speed_in_15_min,
       {_closest_sql("event_time", "arg_min", 15, 20)} AS time_15_min,
       {_closest_sql("current_speed", "arg_min", 30, 35)} AS speed_in_30_min,
       {_closest_sql("event_time", "arg_min", 30, 35)} AS time_30_min
FROM readings r"""


def falling_speed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings where an avenue's speed has dropped twice in a row."""
    return features.detect_speed_drops(load_readings(spark, data_dir))


FALLING_SPEED_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT reading_id, avenue, event_time, current_speed, lag(current_speed, 1) OVER w AS speed_lag1,
       lag(current_speed, 2) OVER w AS speed_lag2, current_speed - speed_lag1 AS speed_change,
       speed_change - (speed_lag1 - speed_lag2) AS acceleration,
       epoch(event_time - lag(event_time, 2) OVER w) AS span_seconds
FROM readings {BY_AVENUE_SQL} QUALIFY current_speed < speed_lag1 AND speed_lag1 < speed_lag2"""


def regular_speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each avenue's speed to 5-minute intervals, forward-filling for up to 15 minutes."""
    return features.resample_speeds(load_readings(spark, data_dir))


REGULAR_SPEED_GRID_SQL = f"""
WITH {READINGS_SQL},
slots AS (
    SELECT avenue, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, count(*) AS n,
           avg(current_speed) AS speed
    FROM readings GROUP BY ALL)
SELECT avenue, slot + to_minutes(5 * step) AS slot_start, if(step = 0, n, 0) AS readings, speed,
       step > 0 AS carried
FROM (SELECT *, unnest([0, 1, 2, 3]) AS step FROM slots)
QUALIFY row_number() OVER (PARTITION BY avenue, slot_start ORDER BY step) = 1"""


def neighbor_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the mean and maximum last known congestion within two hops of its avenue."""
    return _load_neighborhood_features(spark, data_dir).select(
        "reading_id",
        "avenue",
        "congestion_index",
        "neighbor_congestion",
        "worst_congestion",
        "avenues_seen",
    )


NEIGHBOR_CONGESTION_SQL = f"""
WITH {_AROUND_SQL}
SELECT reading_id, avenue, congestion_index, neighbor_congestion, worst_congestion, avenues_seen
FROM around"""


def online_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online model's label and six features for each historical reading."""
    features_df = online.add_cyclical_time_features(
        _load_neighborhood_features(spark, data_dir)
    )
    return features_df.select(
        "reading_id", "avenue", col("congestion_index").alias("label"), *online.FEATURES
    )


ONLINE_FEATURE_VECTORS_SQL = f"""
WITH {_AROUND_SQL}
SELECT reading_id, avenue, congestion_index AS label, lag1, lag2, lag3, neighbor_congestion,
       hour_sin, hour_cos
FROM around"""


def hop_centrality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the congestion one and two hops downstream and its avenue's degree centrality."""
    features_df = neighbors.build_neighbor_features(
        load_readings(spark, data_dir), load(spark, data_dir, "avenue_links")
    )
    return features_df.select(
        "reading_id",
        "avenue",
        "neighbor_1hop",
        "seen_1hop",
        "neighbor_2hop",
        "seen_2hop",
        "centrality",
    )


HOP_CENTRALITY_FEATURES_SQL = f"""
WITH {_AROUND_SQL}
SELECT reading_id, avenue, neighbor_1hop, seen_1hop, neighbor_2hop, seen_2hop,
       (SELECT count(*) FROM links WHERE avenue IN (src, dst)) AS centrality
FROM around"""


def _load_neighborhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feature_builder = neighbors.NeighborFeatureBuilder(
        load(spark, data_dir, "avenue_links")
    )
    return feature_builder.describe(load_readings(spark, data_dir))
