"""Commands that train a model on historical readings and save it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.readings import filter_valid_readings
from roadpulse.models import (
    boosted_speed,
    forest_speed,
    graph_network,
    jam_risk,
    online,
    outlook,
)
from roadpulse.sources.dataset import read_with_schema, read_history


def train_boosted(spark: SparkSession, *, history: str, model: str) -> None:
    """Fit gradient-boosted trees for speed, and report their error on held-out readings."""
    boosted_speed.train(read_history(spark, history), model)


def train_forest(spark: SparkSession, *, history: str, model: str) -> None:
    """Fit the random forest that forecasts speed 30 minutes ahead from a single reading."""
    forest_speed.train(_load_valid_readings(spark, history), model)


def train_horizons(spark: SparkSession, *, history: str, model: str) -> None:
    """Fit speed models for the 15- and 30-minute horizons, and report their errors on the last week of data."""
    outlook.forecast_last_week(_load_valid_readings(spark, history), model)


def train_ghosts(spark: SparkSession, *, history: str, model: str) -> None:
    """Fit the model for the forecast map layer, which predicts congestion 15 minutes ahead from a single reading."""
    outlook.CongestionForecastModel.fit(_load_valid_readings(spark, history)).save(
        spark, model
    )


def train_jam_risk(spark: SparkSession, *, history: str, model: str) -> None:
    """Fit a model for the risk of jam onset within 30 minutes, and evaluate it on the last week of data."""
    jam_risk.train_and_evaluate(_load_valid_readings(spark, history), model)


def train_jam_warning(spark: SparkSession, *, history: str, model: str) -> None:
    """Fit the model and decision threshold used for streaming jam warnings."""
    jam_risk.JamRiskModel.fit(_load_valid_readings(spark, history)).save(spark, model)


def train_online(spark: SparkSession, *, history: str, links: str, model: str) -> None:
    """Pretrain the online model by replaying the history, so that the stream can warm-start from its weights."""
    online.train(
        _load_valid_readings(spark, history),
        read_with_schema(spark, links, "avenue_links"),
        model,
    )


def train_graph_network(
    spark: SparkSession, *, history: str, links: str, model: str
) -> None:
    """Fit the spatio-temporal graph network."""
    graph_network.train(
        _load_valid_readings(spark, history),
        read_with_schema(spark, links, "avenue_links"),
        model,
    )


def _load_valid_readings(spark: SparkSession, history: str) -> DataFrame:
    return filter_valid_readings(read_history(spark, history))
