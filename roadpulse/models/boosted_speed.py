"""Gradient-boosted tree model that predicts avenue speed from two speed lags and calendar features."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from roadpulse.analytics.features import with_speed_lags
from roadpulse.functions import clock
from roadpulse.functions.columns import all_not_null
from roadpulse.models.avenue_encoding import AvenueEncoding
from roadpulse.models.evaluation import rmse
from roadpulse.models.trees import (
    Histogram,
    draw,
    fit_on_binned_features,
    compute_histograms,
)
from roadpulse.sources.table import create_empty_df
from roadpulse.workspace import checkpoint, store

FEATURE_COLUMNS = (
    "avenue_index",
    "hour",
    "day_of_week",
    "speed_lag1",
    "speed_lag2",
    "trend",
)
NUM_TREES = 20
TRAIN_FRACTION = 0.8
SEED = 42

BACKTEST_SCHEMA = (
    "week_start date, train_rows bigint, test_rows bigint, "
    "model_rmse double, last_speed_rmse double, mean_speed_rmse double"
)
_CONCURRENT_FITS = 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostedSpeedModel:
    """A fitted tree pipeline and the avenue encoding used to train it."""

    encoding: AvenueEncoding
    trees: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> BoostedSpeedModel:
        """Fit on the output of ``build_training_set``. If it is empty, fall back to predicting the last speed."""
        avenue_counts = checkpoint(train_df.groupBy("avenue").count())
        encoding = AvenueEncoding.from_counts(
            avenue_counts.filter(all_not_null("avenue")), "count"
        )
        if encoding.known_avenues:
            estimator = GBTRegressor(maxIter=NUM_TREES, seed=SEED)
            histograms = _compute_feature_histograms(
                train_df, encoding.apply(avenue_counts)
            )
            stages = fit_on_binned_features(
                estimator,
                add_features(train_df, encoding),
                FEATURE_COLUMNS,
                "current_speed",
                histograms,
            )
        else:
            stages = [
                SQLTransformer(
                    statement="SELECT *, speed_lag1 AS prediction FROM __THIS__"
                )
            ]
        return cls(encoding, PipelineModel(stages))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedSpeedModel:
        return cls(
            AvenueEncoding.load(spark, f"{path}/avenues"),
            PipelineModel.load(f"{path}/trees"),
        )

    def save(self, path: str) -> None:
        self.encoding.save(f"{path}/avenues")
        self.trees.write().overwrite().save(f"{path}/trees")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_speed``. Rows must have an avenue, an event time, both speed lags and the trend."""
        predictions = self.trees.transform(add_features(df, self.encoding))
        return predictions.select(
            *df.columns, col("prediction").alias("predicted_speed")
        )


def add_features(df: DataFrame, encoding: AvenueEncoding) -> DataFrame:
    """Add the avenue index and calendar features to readings that already have speed lags."""
    return encoding.apply(df).withColumns(clock.calendar_parts("event_time"))


def _compute_feature_histograms(
    df: DataFrame, encoded_avenues: DataFrame
) -> dict[str, Histogram]:
    """Compute ``FEATURE_COLUMNS`` histograms without the encoding join, which shuffles when there are many avenues."""
    avenue_histograms = compute_histograms(encoded_avenues, ["avenue_index"], "count")
    remaining_features = [
        name for name in FEATURE_COLUMNS if name not in avenue_histograms
    ]
    return avenue_histograms | compute_histograms(
        df.withColumns(clock.calendar_parts("event_time")), remaining_features
    )


def build_training_set(history: DataFrame) -> DataFrame:
    """Return readings with both speed lags and no nulls. Incomplete readings still supply lags for other rows.

    The result is materialized as Parquet so that each training pass reads only the columns it needs.
    """
    series = history.filter(all_not_null("avenue", "event_time")).select(
        "reading_id",
        "avenue",
        "event_time",
        "current_speed",
        all_not_null(*history.columns).alias("complete"),
    )
    complete_df = (
        with_speed_lags(series)
        .filter(col("complete") & all_not_null("trend"))
        .drop("complete")
    )
    return store(complete_df, "training-rows")


def build_feature_table(history: DataFrame) -> DataFrame:
    """Return the training set with a ``features`` array in ``FEATURE_COLUMNS`` order."""
    examples = build_training_set(history)
    features = array(*(col(name).cast("double") for name in FEATURE_COLUMNS))
    return add_features(examples, AvenueEncoding.fit(examples)).select(
        "reading_id",
        "avenue",
        "avenue_index",
        features.alias("features"),
        col("current_speed").alias("label"),
    )


def train(history: DataFrame, model_path: str) -> tuple[DataFrame, float | None]:
    """Fit on a random 80% split and save the model; return predictions for all rows and the held-out RMSE."""
    examples = build_training_set(history).withColumn(
        "split", when(draw(SEED) < TRAIN_FRACTION, "train").otherwise("test")
    )
    model = BoostedSpeedModel.fit(examples.filter("split = 'train'"))
    # Saving runs a sequence of tiny jobs, so the executors are free to evaluate the test set concurrently.
    with ThreadPoolExecutor(1) as pool:
        save_future = pool.submit(
            inheritable_thread_target(history.sparkSession)(model.save), model_path
        )
        test_rmse = (
            model.predict(examples.filter("split = 'test'"))
            .agg(rmse("predicted_speed", "current_speed"))
            .first()[0]
        )
    save_future.result()
    _log.info("RMSE in km/h on the held-out readings: %s", test_rmse)
    return model.predict(examples), test_rmse


def compute_baseline_errors(history: DataFrame) -> DataFrame:
    """Compute per-avenue error metrics for the last-speed and trend-extrapolation baselines."""
    scored = with_speed_lags(
        history.filter(all_not_null("avenue", "event_time"))
    ).filter(all_not_null("current_speed", "trend"))
    return scored.groupBy("avenue").agg(
        count("*").alias("scored"),
        rmse("speed_lag1", "current_speed").alias("rmse_last"),
        avg(F.abs(col("speed_lag1") - col("current_speed"))).alias("mae_last"),
        rmse(col("speed_lag1") + col("trend"), "current_speed").alias("rmse_trend"),
    )


def backtest(history: DataFrame) -> DataFrame:
    """Run an expanding-window backtest; return the RMSE of the model and two baselines for each week after the first."""
    spark = history.sparkSession
    examples = build_training_set(history).withColumn(
        "week_start", clock.week_start("event_time")
    )
    weekly_totals = examples.groupBy("week_start").agg(
        count("*").alias("rows"), F.sum("current_speed").alias("speeds")
    )
    weeks = sorted(weekly_totals.collect())

    def evaluate_week(index: int) -> DataFrame:
        test_week = weeks[index].week_start
        train_count = sum(week.rows for week in weeks[:index])
        mean_speed = sum(week.speeds for week in weeks[:index]) / train_count
        model = BoostedSpeedModel.fit(examples.filter(col("week_start") < test_week))
        rmse_exprs = (
            rmse(prediction, "current_speed")
            for prediction in ("predicted_speed", "speed_lag1", lit(mean_speed))
        )
        test_predictions = model.predict(
            examples.filter(col("week_start") == test_week)
        )
        return test_predictions.groupBy("week_start").agg(
            lit(train_count), count("*"), *rmse_exprs
        )

    # Boosting runs many short sequential jobs; fit several models concurrently to keep the executors busy.
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(evaluate_week), index)
            for index in range(1, len(weeks))
        ]
    return reduce(
        DataFrame.union,
        (future.result() for future in futures),
        create_empty_df(spark, BACKTEST_SCHEMA),
    )
