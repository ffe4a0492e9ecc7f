"""Online learning on the stream, with a shadow prediction for every message."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest
from pyspark.sql.streaming import StreamingQuery

from roadpulse.analytics.readings import CORE_FIELDS
from roadpulse.functions import clock
from roadpulse.models import online
from roadpulse.sources.feeds import ARRIVAL_ORDER, Feed
from roadpulse.sources.sinks import Sink
from roadpulse.streaming.dashboard import AvenueView
from roadpulse.streaming.enrichment import StreamingNeighborhoodFeatures
from roadpulse.streaming.runtime import MicroBatch, StreamConfig, start_foreach_batch

SCHEMA = "message_id bigint, avenue string, batch_start timestamp, actual_congestion double, predicted_congestion double"
COMPARISON_SCHEMA = "message_id bigint, avenue string, actual_congestion double, cold_prediction double, warm_prediction double"
SHADOW_VIEW = "shadow"
_SHADOW_SCHEMA = (
    "avenue string, message_id bigint, coords string, current_speed double, actual_congestion double, "
    "shadow_congestion double, timestamp double"
)


class OnlineLearner:
    """Scores each message with the weights from before its one-minute arrival window, then trains on that window.

    ``initial_weights`` maps each prediction column to its starting weights; all models train on the same sums. A
    micro-batch may end mid-window, so the open window's sums and starting weights are saved as state and
    combined with any rows the next micro-batch adds before the weights are updated.
    """

    def __init__(
        self, avenue_links: DataFrame, initial_weights: Mapping[str, Sequence[float]]
    ):
        self._neighborhoods = StreamingNeighborhoodFeatures(avenue_links)
        self._starts = initial_weights

    def predict(self, batch: MicroBatch, *passthrough_cols: str) -> DataFrame:
        """Return the batch's valid messages with ``actual_congestion``, the predictions and ``passthrough_cols``."""
        state = online.OpenMinuteState(
            *batch.recall_note("open_minute", [self._starts])
        )
        readings = batch.ordered_readings(
            list(dict.fromkeys([*CORE_FIELDS, *passthrough_cols]))
        )
        # A topic partition may deliver a message after its window has closed; assign it to the open window.
        train_time = greatest("arrived_at", clock.timestamp_literal(state.micros))
        features = self._neighborhoods.describe(
            batch, readings, *passthrough_cols
        ).withColumn("learnt_at", train_time)
        predictions, new_state = online.predict_and_update(
            batch.cache(online.build_examples(features, "learnt_at")), state
        )
        batch.note("open_minute", new_state)
        return predictions


def start(
    source: Feed,
    avenue_links: DataFrame,
    sink: Sink,
    config: StreamConfig,
    initial_weights: Sequence[float] = online.ZERO_WEIGHTS,
) -> StreamingQuery:
    """Emit every valid message with its predicted congestion."""
    return _start_prediction_stream(
        source, avenue_links, sink, config, {"predicted_congestion": initial_weights}
    )


def start_comparison(
    source: Feed,
    avenue_links: DataFrame,
    model_path: str,
    sink: Sink,
    config: StreamConfig,
) -> StreamingQuery:
    """Emit predictions from both a cold-start model (zero weights) and a warm-start model (saved weights)."""
    saved_weights = online.load_weights(avenue_links.sparkSession, model_path)
    initial_weights = {
        "cold_prediction": online.ZERO_WEIGHTS,
        "warm_prediction": saved_weights,
    }
    return _start_prediction_stream(source, avenue_links, sink, config, initial_weights)


def start_shadow_view(
    source: Feed, avenue_links: DataFrame, views_path: str, config: StreamConfig
) -> StreamingQuery:
    """Maintain the dashboard view of each avenue's latest actual and predicted congestion."""
    spark = avenue_links.sparkSession
    learner = OnlineLearner(avenue_links, {"shadow_congestion": online.ZERO_WEIGHTS})
    view = AvenueView(spark, views_path, SHADOW_VIEW, _SHADOW_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        view.update(learner.predict(batch, "coords", "current_speed", "timestamp"))

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )


def _start_prediction_stream(
    source: Feed,
    avenue_links: DataFrame,
    sink: Sink,
    config: StreamConfig,
    initial_weights: Mapping[str, Sequence[float]],
) -> StreamingQuery:
    spark = avenue_links.sparkSession
    learner = OnlineLearner(avenue_links, initial_weights)

    def process_batch(batch: MicroBatch) -> None:
        predictions = learner.predict(batch).select(
            *ARRIVAL_ORDER,
            "avenue",
            "batch_start",
            "actual_congestion",
            *initial_weights,
        )
        sink.append(predictions, batch.change)

    return start_foreach_batch(
        source.stream(spark, config.checkpoint), process_batch, config
    )
