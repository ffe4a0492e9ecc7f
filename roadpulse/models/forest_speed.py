"""Random forest model that forecasts speed 30 minutes ahead from a single reading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct

from roadpulse.analytics.features import build_offset_span
from roadpulse.analytics.readings import TIME_ORDER, build_avenue_series
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.models.evaluation import rmse
from roadpulse.models.trees import fit_on_binned_features
from roadpulse.workspace import checkpoint_and_aggregate

HORIZON_MINUTES = 30
FEATURES = ("hour", "day_of_week", "current_speed", "free_flow_speed")
# Columns that must be non-null to compute the features.
REQUIRED_COLUMNS = ("event_time", "current_speed", "free_flow_speed")
PREDICTION_COLUMN = "predicted_speed_30_min"
TREES, DEPTH, SEED = 20, 7, 42


def fit(readings: DataFrame) -> PipelineModel:
    """Fit on the speeds observed 30 minutes later. With no labels, fall back to predicting the current speed."""
    labeled = _add_future_speed_label(readings, TIME_ORDER).withColumns(
        clock.calendar_parts("event_time")
    )
    examples, (min_speed, max_speed) = checkpoint_and_aggregate(
        labeled.select("reading_id", *FEATURES, "later_speed"),
        struct(F.min("later_speed"), F.max("later_speed")),
    )
    stages, forecast_sql = [], "current_speed"
    if min_speed is not None:
        estimator = RandomForestRegressor(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
        stages = fit_on_binned_features(estimator, examples, FEATURES, "later_speed")
        # Clamp to the observed label range, which floating-point error in the averages could otherwise exceed.
        forecast_sql = f"least(greatest(prediction, {min_speed!r}D), {max_speed!r}D)"
    return PipelineModel(
        [
            *stages,
            SQLTransformer(
                statement=f"SELECT *, {forecast_sql} AS {PREDICTION_COLUMN} FROM __THIS__"
            ),
        ]
    )


def train(readings: DataFrame, model_path: str) -> None:
    """Fit and save the random forest, overwriting any existing model."""
    fit(readings).write().overwrite().save(model_path)


def predict(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Add the forecast column. Readings must have no nulls in ``REQUIRED_COLUMNS``."""
    return model.transform(
        readings.withColumns(clock.calendar_parts("event_time"))
    ).select(*readings.columns, PREDICTION_COLUMN)


def compute_hourly_errors(
    model: PipelineModel, readings: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Compute hourly mean forecast and actual speeds, and the RMSE of the model and the last-speed baseline."""
    scored = predict(model, _add_future_speed_label(readings, order_by))
    return scored.groupBy(
        clock.slot_start("event_time", clock.HOUR).alias("hour_start")
    ).agg(
        count("*").alias("forecasts"),
        avg(PREDICTION_COLUMN).alias("mean_forecast_speed"),
        avg("later_speed").alias("mean_actual_speed"),
        rmse(PREDICTION_COLUMN, "later_speed").alias("model_rmse"),
        rmse("current_speed", "later_speed").alias("last_speed_rmse"),
    )


def _add_future_speed_label(readings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``later_speed``, the speed observed at the horizon, and drop rows where it or a required column is null."""
    label_lookup = build_offset_span(HORIZON_MINUTES, "current_speed")
    labeled = (
        build_avenue_series(readings, order_by)
        .with_earliest_after(later_speed=label_lookup)
        .rows
    )
    return labeled.filter(all_not_null("later_speed", *REQUIRED_COLUMNS))
