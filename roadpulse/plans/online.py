"""Query plans for the online congestion model: historical replay, streaming training and per-avenue evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.neighbors import NeighborFeatureBuilder
from roadpulse.models import online
from roadpulse.plans.inputs import (
    MESSAGES_SQL,
    READINGS_SQL,
    load_live_readings,
    load_readings,
    neighborhood_sql,
    stream_in_order,
)
from roadpulse.sources.dataset import load
from roadpulse.sources.feeds import ARRIVAL_ORDER
from roadpulse.sources.table import Table
from roadpulse.streaming import learner
from roadpulse.streaming.dashboard import read_view
from roadpulse.workspace import checkpoint, new_folder

_ZEROS_SQL = "[0, 0, 0, 0, 0, 0]::DOUBLE[]"


def _gradient_descent_sql(batch_time_col: str, start: str = _ZEROS_SQL) -> str:
    """Build the ``descent`` CTE: the weights after one gradient descent step per one-minute batch."""
    updated_weights = ", ".join(
        f"w[{i}] - 0.01 * avg((list_dot_product(w, x) - y) * x[{i}])"
        for i in range(1, 7)
    )
    return f"""examples AS MATERIALIZED (
    SELECT *, date_trunc('minute', {batch_time_col}) AS batch_start,
           dense_rank() OVER (ORDER BY batch_start) AS batch, congestion_index / 100 AS y,
           [lag1 / 100, lag2 / 100, lag3 / 100, neighbor_congestion / 100, hour_sin, hour_cos] AS x
    FROM around),
descent(done, w, error) AS (
    SELECT 0, {start}, NULL::DOUBLE
    UNION ALL
    SELECT done + 1, [{updated_weights}], sqrt(avg((list_dot_product(w, x) - y) ** 2))
    FROM descent JOIN examples ON batch = done + 1 GROUP BY done, w)"""


def _shadow_predictions_sql(start: str = _ZEROS_SQL) -> str:
    """Build the ``shadows`` CTE: a prediction for each valid message, with ``start`` as the initial weights."""
    return f"""{MESSAGES_SQL}, {neighborhood_sql("live", "arrived_at, message_id")},
{_gradient_descent_sql("arrived_at", start)},
shadows AS (
    SELECT n, message_id, avenue, coords, "timestamp", current_speed, batch_start, 100 * y AS actual,
           100 * list_dot_product(w, x) AS predicted
    FROM examples JOIN descent ON batch = done + 1)"""


def sgd_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model weights after each minute of history, saving the final weights for a warm start."""
    links = load(spark, data_dir, "avenue_links")
    weight_history = online.train(
        load_readings(spark, data_dir), links, new_folder(spark, "online-weights")
    )
    return weight_history.select("batch_start", "readings", "weights", "rmse_before")


SGD_WEIGHT_HISTORY_SQL = f"""
WITH RECURSIVE {READINGS_SQL}, {neighborhood_sql("readings", "event_time, reading_id")},
{_gradient_descent_sql("event_time")}
SELECT batch_start, count(*) AS readings, w AS weights, error AS rmse_before
FROM examples JOIN descent ON batch = done GROUP BY ALL"""


def online_learner_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on the stream and return actual and predicted congestion for each valid message."""
    work_dir = new_folder(spark, "learner")
    links = load(spark, data_dir, "avenue_links")
    output = Table(f"{work_dir}/output", learner.SCHEMA)
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, trigger: learner.start(feed, links, output, trigger),
    )
    return output.read(spark)


ONLINE_LEARNER_STREAM_SQL = f"""
WITH RECURSIVE {_shadow_predictions_sql()}
SELECT message_id, avenue, batch_start, actual AS actual_congestion, predicted AS predicted_congestion
FROM shadows"""


def warm_started_learner_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cold-start (zero weights) and warm-start (pretrained on history) predictions for each valid message."""
    work_dir = new_folder(spark, "warm-start")
    links = load(spark, data_dir, "avenue_links")
    model_path = f"{work_dir}/model"
    output = Table(f"{work_dir}/output", learner.COMPARISON_SCHEMA)
    online.train(load_readings(spark, data_dir), links, model_path)
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, trigger: learner.start_comparison(
            feed, links, model_path, output, trigger
        ),
    )
    online.report_errors(output.read(spark), "cold_prediction", "warm_prediction")
    return output.read(spark)


WARM_STARTED_LEARNER_STREAM_SQL = f"""
WITH learnt AS (SELECT coalesce(arg_max(weights, batch_start), {_ZEROS_SQL}) FROM ({SGD_WEIGHT_HISTORY_SQL})),
cold AS (WITH RECURSIVE {_shadow_predictions_sql()} FROM shadows),
warm AS (WITH RECURSIVE {_shadow_predictions_sql("(FROM learnt)")} FROM shadows)
SELECT message_id, cold.avenue, cold.actual AS actual_congestion, cold.predicted AS cold_prediction,
       warm.predicted AS warm_prediction
FROM cold JOIN warm USING (message_id)"""


def dashboard_shadow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dashboard view of each avenue's latest congestion and its shadow prediction."""
    work_dir = new_folder(spark, "shadow-view")
    links = load(spark, data_dir, "avenue_links")
    views_dir = f"{work_dir}/views"
    stream_in_order(
        spark,
        data_dir,
        work_dir,
        lambda feed, trigger: learner.start_shadow_view(
            feed, links, views_dir, trigger
        ),
    )
    return read_view(spark, views_dir, learner.SHADOW_VIEW).drop("timestamp")


DASHBOARD_SHADOW_STREAM_SQL = f"""
WITH RECURSIVE {_shadow_predictions_sql()}
SELECT avenue, message_id, coords, current_speed, actual AS actual_congestion, predicted AS shadow_congestion
FROM shadows QUALIFY row_number() OVER (PARTITION BY avenue ORDER BY "timestamp" DESC, message_id DESC) = 1"""


def shadow_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actual and predicted congestion and the model's RMSE for each avenue."""
    feature_builder = NeighborFeatureBuilder(
        load(spark, data_dir, "avenue_links"), ARRIVAL_ORDER
    )
    examples = checkpoint(
        online.build_examples(
            feature_builder.describe(load_live_readings(spark, data_dir)), "arrived_at"
        )
    )
    weight_history = online.compute_weight_history(
        online.aggregate_minute_stats(examples)
    )
    return online.compute_shadow_errors(
        online.add_shadow_predictions(examples, weight_history), ARRIVAL_ORDER
    )


SHADOW_PREDICTION_ERROR_SQL = f"""
WITH RECURSIVE {_shadow_predictions_sql()}
SELECT avenue, count(*) AS messages, arg_max(actual, n) AS actual_congestion,
       arg_max(predicted, n) AS shadow_congestion, sqrt(avg((predicted - actual) ** 2)) AS rmse
FROM shadows GROUP BY avenue"""
