"""Speed and congestion forecasting models, trained on the values observed at each forecast horizon.

The models predict the change in load relative to the last few readings, so with no training data
they forecast no change.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, greatest, lead, lit, when

from roadpulse.analytics.features import build_offset_span
from roadpulse.analytics.readings import TIME_ORDER, build_avenue_series
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.functions.congestion import ELEVATION_PER_POINT, traffic_status
from roadpulse.models import signals
from roadpulse.models.evaluation import rmse, split_last_week
from roadpulse.models.linear import LinearModel
from roadpulse.models.parameters import load_parameters, save_parameters
from roadpulse.models.signals import PRESENT, RECENT
from roadpulse.operators.ranking import last_n_per_group
from roadpulse.workspace import checkpoint

GHOST_HORIZON_MINUTES = 15

_log = logging.getLogger(__name__)


def forecast_last_week(
    readings: DataFrame, model_path: str, horizons: Sequence[int] = (15, 30)
) -> tuple[DataFrame, dict[int, float]]:
    """Train speed models with the last week held out; return that week's forecasts and the RMSE per horizon.

    One model is fitted per horizon. The models are saved together with their test RMSE.
    """
    train_df, test_df = split_last_week(readings)
    horizon = col("horizon_minutes")
    # These sample weights make the squared error in load equal to the squared error in speed.
    load_change = "1 - actual_speed / road_speed - steady_load"
    sample_weight = "road_speed * road_speed"
    bin_groups = RECENT.pool(
        _add_horizon_labels(train_df, horizons),
        load_change,
        sample_weight,
        by=["horizon_minutes"],
    )
    models = {
        minutes: RECENT.fit_regression(bin_groups.filter(horizon == minutes))
        for minutes in horizons
    }

    predicted_change = coalesce(
        *(when(horizon == minutes, model.score()) for minutes, model in models.items())
    )
    predicted_speed = col("road_speed") * (1 - col("steady_load") - predicted_change)
    test_predictions = checkpoint(
        _add_horizon_labels(test_df, horizons)
        .withColumn(
            "predicted_speed",
            greatest(coalesce(predicted_speed, "steady_speed"), lit(0.0)),
        )
        .select(
            "reading_id",
            "horizon_minutes",
            "avenue",
            "current_speed",
            "actual_speed",
            "predicted_speed",
        )
    )
    rmse_by_horizon = dict(
        test_predictions.groupBy(horizon)
        .agg(rmse("predicted_speed", "actual_speed"))
        .collect()
    )
    _log.info("RMSE in km/h on the last week, by minutes ahead: %s", rmse_by_horizon)
    params = {
        "models": {minutes: asdict(model) for minutes, model in models.items()},
        "test_rmse": rmse_by_horizon,
    }
    save_parameters(readings.sparkSession, model_path, params)
    return test_predictions, rmse_by_horizon


def _add_horizon_labels(readings: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return one example per reading and horizon with an observed ``actual_speed``."""
    label_lookups = {
        f"after_{minutes}": build_offset_span(minutes, "current_speed")
        for minutes in horizons
    }
    stack_args = ", ".join(f"{minutes}, after_{minutes}" for minutes in horizons)
    unpivot_sql = (
        f"stack({len(horizons)}, {stack_args}) AS (horizon_minutes, actual_speed)"
    )
    return (
        signals.examples(readings, **label_lookups)
        .selectExpr("*", unpivot_sql)
        .filter(all_not_null("actual_speed"))
    )


def build_ghost_layer(readings: DataFrame) -> DataFrame:
    """Return each avenue's latest reading with its 15-minute congestion forecast."""
    examples = signals.examples(
        readings,
        later_index=build_offset_span(GHOST_HORIZON_MINUTES, "congestion_index"),
    )
    model = RECENT.fit_regression(
        RECENT.pool(examples, f"{signals.load_of('later_index')} - steady_load")
    )
    avenue_window = Window.partitionBy("avenue").orderBy(*TIME_ORDER)
    latest = (
        last_n_per_group(readings, ["avenue"], TIME_ORDER, signals.RECENT_READINGS)
        .withColumns(
            {
                **signals.recent_past(avenue_window),
                "is_latest": lead("reading_id").over(avenue_window).isNull(),
            }
        )
        .filter("is_latest")
    )
    return (
        signals.with_recent_inputs(latest)
        .withColumn("predicted_congestion", 100 * (col("steady_load") + model.score()))
        .select(
            "avenue",
            "reading_id",
            "coords",
            "congestion_index",
            clock.add_seconds("event_time", GHOST_HORIZON_MINUTES * clock.MINUTE).alias(
                "forecast_time"
            ),
            "predicted_congestion",
            (col("predicted_congestion") * ELEVATION_PER_POINT).alias(
                "ghost_elevation"
            ),
            traffic_status("predicted_congestion").alias("predicted_status"),
        )
    )


@dataclass(frozen=True)
class CongestionForecastModel:
    """Forecasts congestion 15 minutes ahead from a single reading, so batch boundaries and late data have no effect."""

    change: LinearModel

    @classmethod
    def fit(cls, readings: DataFrame) -> CongestionForecastModel:
        label_lookup = build_offset_span(GHOST_HORIZON_MINUTES, "congestion_index")
        examples = signals.with_present_inputs(
            build_avenue_series(readings)
            .with_earliest_after(later_index=label_lookup)
            .rows
        )
        return cls(
            PRESENT.fit_regression(
                PRESENT.pool(examples, f"{signals.load_of('later_index')} - load")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CongestionForecastModel:
        return cls(LinearModel(**load_parameters(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, asdict(self.change))

    def apply(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_congestion`` and the ``ghost_elevation`` used to render it on the map."""
        prediction = 100 * (col("load") + self.change.score())
        forecast_cols = [
            prediction.alias("predicted_congestion"),
            (prediction * ELEVATION_PER_POINT).alias("ghost_elevation"),
        ]
        return signals.with_present_inputs(readings).select(
            *readings.columns, *forecast_cols
        )
