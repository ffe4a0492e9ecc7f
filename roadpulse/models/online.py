"""Online linear congestion model that takes one gradient step per clock minute.

Each step depends only on the minute's sufficient statistics (sums of products of the features and label), so Spark
aggregates all minutes at once. A step is then a small update matrix applied to the weights. Each day's matrices
are multiplied within a task, leaving one matrix per calendar day for the driver to apply in order.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    cos,
    count,
    desc,
    expr,
    lit,
    sin,
    struct,
    unix_date,
    unix_micros,
)

from roadpulse.analytics.features import CONGESTION_LAG_COLUMNS
from roadpulse.analytics.neighbors import NeighborFeatureBuilder
from roadpulse.functions import clock
from roadpulse.models.evaluation import rmse
from roadpulse.models.parameters import load_parameters, save_parameters
from roadpulse.operators.batches import lists_to_matrix
from roadpulse.operators.lookup import lookup_join
from roadpulse.workspace import checkpoint

STEP_SIZE = 0.01
FEATURES = (*CONGESTION_LAG_COLUMNS, "neighbor_congestion", "hour_sin", "hour_cos")
ZERO_WEIGHTS = (0.0,) * len(FEATURES)

# Features followed by the label. Percentages are scaled to fractions so that gradient descent does not diverge.
_TERMS = (*FEATURES, "congestion_index")
_SCALES = {name: 1 if name.startswith("hour_") else 100 for name in _TERMS}
_UPPER_TRIANGLE_INDICES = np.triu_indices(len(_TERMS))
HISTORY_SCHEMA = (
    "batch_start timestamp, readings bigint, products array<double>, "
    "weights_before array<double>, weights array<double>, rmse_before double"
)

_log = logging.getLogger(__name__)


class OpenMinuteState(NamedTuple):
    """Streaming state for the latest minute: each model's pre-update ``weights``, the start time and running totals."""

    weights: Mapping[str, Sequence[float]]
    micros: int | None = None
    readings: int = 0
    products: Sequence[float] = ()


def add_cyclical_time_features(readings: DataFrame) -> DataFrame:
    """Add ``hour_sin`` and ``hour_cos``, a cyclical encoding of the time of day."""
    angle = clock.time_of_day_angle("event_time")
    return readings.withColumns({"hour_sin": sin(angle), "hour_cos": cos(angle)})


def build_examples(features: DataFrame, batch_time_col: str) -> DataFrame:
    """Add the time-of-day features and ``batch_start``, truncated to the minute, to the neighbor features."""
    return add_cyclical_time_features(features).withColumn(
        "batch_start", clock.slot_start(batch_time_col, clock.MINUTE)
    )


def aggregate_minute_stats(examples: DataFrame) -> DataFrame:
    """Compute each minute's row count (``readings``) and sums of pairwise feature and label products (``products``)."""
    terms = [_scaled_term_sql(name) for name in _TERMS]
    sums_sql = ", ".join(
        f"sum({terms[row]} * {terms[column]})"
        for row, column in zip(*_UPPER_TRIANGLE_INDICES)
    )
    return examples.groupBy("batch_start").agg(
        count("*").alias("readings"), expr(f"array({sums_sql}) AS products")
    )


def predict_and_update(
    examples: DataFrame, previous_state: OpenMinuteState
) -> tuple[DataFrame, OpenMinuteState]:
    """Add ``actual_congestion`` and each model's prediction, resuming from ``previous_state``; also return the new state.

    Intended for streaming. A micro-batch spans few minutes regardless of its message count, so the per-minute stats
    are collected and the weights broadcast: 300 bytes per minute, or 13 MB for a one-month backlog.
    """
    stats_df = aggregate_minute_stats(examples).withColumn(
        "batch_start", unix_micros("batch_start")
    )
    stats = stats_df.toArrow().sort_by("batch_start")
    examples = examples.withColumn("actual_congestion", col("congestion_index"))
    if not len(stats):
        return (
            examples.withColumns(dict.fromkeys(previous_state.weights, lit(0.0))),
            previous_state,
        )
    if previous_state.readings:
        previous_stats = {
            "batch_start": [previous_state.micros],
            "readings": [previous_state.readings],
            "products": [previous_state.products],
        }
        stats = pa.concat_tables([pa.table(previous_stats, stats.schema), stats])
    minute_starts, group_offsets = np.unique(
        stats["batch_start"].to_numpy(), return_index=True
    )
    reading_counts = np.add.reduceat(stats["readings"].to_numpy(), group_offsets)
    product_sums = np.add.reduceat(
        lists_to_matrix(stats["products"].combine_chunks()), group_offsets
    )
    minutes = pa.table(
        {
            "batch_start": minute_starts,
            "readings": reading_counts,
            "products": list(product_sums),
        }
    )

    model_states = {
        name: np.array([*weights, -1.0])
        for name, weights in previous_state.weights.items()
    }
    weights_before = {
        name: _replay_gradient_steps(minutes, state)["weights_before"]
        for name, state in model_states.items()
    }
    weights_df = examples.sparkSession.createDataFrame(
        pa.table({"minute": minute_starts, **weights_before})
    )
    joined = examples.join(
        broadcast(weights_df), unix_micros("batch_start") == col("minute")
    ).drop("minute")
    weights = {name: column[-1].as_py() for name, column in weights_before.items()}
    next_state = OpenMinuteState(
        weights,
        int(minute_starts[-1]),
        int(reading_counts[-1]),
        product_sums[-1].tolist(),
    )
    return (
        joined.withColumns({name: _prediction_expr(name) for name in weights_before}),
        next_state,
    )


def report_errors(predictions: DataFrame, *columns: str) -> dict[str, float | None]:
    """Log and return the root mean squared error of each prediction column."""
    errors = (
        predictions.agg(
            *(rmse(name, "actual_congestion").alias(name) for name in columns)
        )
        .first()
        .asDict()
    )
    _log.info("RMSE in index points: %s", errors)
    return errors


def compute_weight_history(
    stats_df: DataFrame, start: Sequence[float] = ZERO_WEIGHTS
) -> DataFrame:
    """Add the pre- and post-update weights and the pre-update RMSE to the output of ``aggregate_minute_stats``."""
    by_day = checkpoint(
        stats_df.withColumn("day", unix_date(clock.utc_date("batch_start")))
    ).groupBy("day")
    state = np.array([*start, -1.0])
    initial_state_by_day = {}
    for day, daily_matrix in sorted(
        by_day.applyInArrow(
            _compute_daily_update_matrix, "day int, matrix array<double>"
        ).collect()
    ):
        initial_state_by_day[day], state = (
            state,
            np.reshape(daily_matrix, (len(state), -1)) @ state,
        )

    def replay_day(minutes: pa.Table) -> pa.Table:
        return _replay_gradient_steps(
            minutes.sort_by("batch_start"),
            initial_state_by_day[minutes["day"][0].as_py()],
        )

    return checkpoint(by_day.applyInArrow(replay_day, HISTORY_SCHEMA))


def get_latest_minute(history: DataFrame) -> DataFrame:
    """Return the latest row of the weight history, if any."""
    return history.orderBy(desc("batch_start")).limit(1)


def train(readings: DataFrame, avenue_links: DataFrame, model_path: str) -> DataFrame:
    """Train on stored readings minute by minute, save the final weights, and return the full weight history."""
    examples = build_examples(
        NeighborFeatureBuilder(avenue_links).describe(readings), "event_time"
    )
    history = compute_weight_history(aggregate_minute_stats(examples))
    latest = get_latest_minute(history).first()
    save_parameters(
        readings.sparkSession,
        model_path,
        dict(zip(FEATURES, latest.weights if latest else ZERO_WEIGHTS)),
    )
    return history


def load_weights(spark: SparkSession, model_path: str) -> list[float]:
    """Load the weights saved by ``train``, in ``FEATURES`` order."""
    params = load_parameters(spark, model_path)
    return [params[name] for name in FEATURES]


def add_shadow_predictions(examples: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``actual_congestion`` and ``predicted_congestion``, scoring with each minute's pre-update weights."""
    joined = lookup_join(
        examples, history.select("batch_start", "weights_before"), "batch_start"
    )
    prediction = _prediction_expr("weights_before")
    return joined.withColumns(
        {
            "actual_congestion": col("congestion_index"),
            "predicted_congestion": prediction,
        }
    )


def compute_shadow_errors(predictions: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest actual and predicted congestion and the cumulative RMSE for each avenue."""
    latest = F.max(struct(*order_by, "actual_congestion", "predicted_congestion"))
    return predictions.groupBy("avenue").agg(
        count("*").alias("messages"),
        latest["actual_congestion"].alias("actual_congestion"),
        latest["predicted_congestion"].alias("shadow_congestion"),
        rmse("predicted_congestion", "actual_congestion").alias("rmse"),
    )


def _scaled_term_sql(name: str) -> str:
    return f"({name} / {_SCALES[name]})"


def _prediction_expr(weights_col: str) -> Column:
    score_sql = " + ".join(
        f"{weights_col}[{i}] * {_scaled_term_sql(name)}"
        for i, name in enumerate(FEATURES)
    )
    return expr(score_sql) * _SCALES["congestion_index"]


def _steps(minutes: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each minute's second-moment matrix and update matrix, both over the state vector (weights, -1)."""
    product_sums = lists_to_matrix(minutes["products"].combine_chunks())
    moments = np.empty((len(minutes), len(_TERMS), len(_TERMS)))
    moments[:, *_UPPER_TRIANGLE_INDICES] = moments[
        :, *_UPPER_TRIANGLE_INDICES[::-1]
    ] = (product_sums / minutes["readings"].to_numpy()[:, None])
    learning_rates = np.array([STEP_SIZE] * len(FEATURES) + [0.0])
    return zip(moments, np.eye(len(_TERMS)) - learning_rates[:, None] * moments)


def _compute_daily_update_matrix(minutes: pa.Table) -> pa.Table:
    daily_matrix = np.eye(len(_TERMS))
    for _, update_matrix in _steps(minutes.sort_by("batch_start")):
        daily_matrix = update_matrix @ daily_matrix
    return pa.table(
        {"day": minutes["day"].slice(0, 1), "matrix": [daily_matrix.ravel()]}
    )


def _replay_gradient_steps(minutes: pa.Table, state: np.ndarray) -> pa.Table:
    weights, errors = [state[:-1]], []
    for moments, update_matrix in _steps(minutes):
        errors.append(max(state @ moments @ state, 0.0) ** 0.5)
        state = update_matrix @ state
        weights.append(state[:-1])
    return pa.table(
        {
            "batch_start": minutes["batch_start"].cast(pa.timestamp("us", "UTC")),
            "readings": minutes["readings"],
            "products": minutes["products"],
            "weights_before": weights[:-1],
            "weights": weights[1:],
            "rmse_before": errors,
        }
    )
