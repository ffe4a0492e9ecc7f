"""Tests for model components and model persistence."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import avg, count, lit, udf
from roadpulse.models import boosted_speed, online, trees
from roadpulse.models.avenue_encoding import AvenueEncoding
from roadpulse.models.least_squares import LeastSquares
from roadpulse.models.linear import FeatureSpec
from roadpulse.models.trees import fit_on_binned_features
from roadpulse.plans.inputs import load_readings
from roadpulse.sources.dataset import load
from tests.comparison import assert_same_rows
from tests.helpers import timestamp_at, make_df


def test_avenue_encoding_matches_string_indexer(spark):
    train_df = make_df(spark, zip("bbbaaacCCé"), "avenue string")
    test_df = make_df(spark, zip("abcCéxy"), "avenue string")
    indexer = StringIndexer(
        inputCol="avenue", outputCol="avenue_index", handleInvalid="keep"
    ).fit(train_df)
    assert dict(AvenueEncoding.fit(train_df).apply(test_df).collect()) == dict(
        indexer.transform(test_df).collect()
    )


def test_pre_aggregation_does_not_change_tree_predictions(spark):
    rng = Random(0)
    points = [(rng.randrange(9), rng.randrange(5)) for _ in range(2_000)]
    rows = [
        (reading_id, x, z, 7, x * z + rng.gauss(0, 3))
        for reading_id, (x, z) in enumerate(points)
    ]
    train_df = make_df(
        spark, rows, "reading_id bigint, x int, z int, constant int, label double"
    )
    gbt = GBTRegressor(maxIter=3, maxDepth=3)
    feature_cols = ["x", "z", "constant"]
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    result_df = PipelineModel(
        fit_on_binned_features(gbt, train_df, feature_cols, "label")
    ).transform(train_df)
    expected_df = gbt.fit(assembled_df).transform(assembled_df)
    assert_same_rows(
        result_df.select("reading_id", "prediction"),
        expected_df.select("reading_id", "prediction"),
    )


def test_saved_speed_model_overwrites_previous_model_and_preserves_predictions(
    spark, odd_town, tmp_path
):
    train_df = boosted_speed.build_training_set(load(spark, odd_town, "speed_history"))
    boosted_speed.BoostedSpeedModel.fit(train_df.limit(0)).save(str(tmp_path))
    model = boosted_speed.BoostedSpeedModel.fit(train_df.filter("avenue != 'Rue_B'"))
    model.save(str(tmp_path))
    loaded_model = boosted_speed.BoostedSpeedModel.load(spark, str(tmp_path))
    assert loaded_model.trees.stages[-1].getNumTrees == 20
    assert_same_rows(
        loaded_model.predict(train_df.drop("current_speed")),
        model.predict(train_df).drop("current_speed"),
    )


def test_regression_on_aggregated_bins_recovers_true_coefficients(spark):
    feature_spec = FeatureSpec({"x": 0.1, "z": 0.1}, ("x", "z"))
    train_df = spark.range(20_000).selectExpr("rand(1) AS x", "rand(1000) AS z")
    aggregated_df = feature_spec.pool(train_df, "3 + 2 * x - z")
    model = feature_spec.fit_regression(aggregated_df)
    assert aggregated_df.count() == 100
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [3, 2, -1], abs=0.01
    )


def test_least_squares_returns_minimum_norm_solution(spark):
    df = spark.range(0, 100, numPartitions=7).selectExpr(
        "id AS x", "id AS same", "0 AS zero", "1 + 4 * id AS y"
    )
    solver = LeastSquares(df, ["x", "same", "zero"], "y")
    coefficients, error = solver.solve(["x", "same", "zero"])
    assert [solver.rows, *coefficients, error] == pytest.approx(
        [100, 1, 2, 2, 0, 0], abs=1e-9
    )


def test_gradient_step_matches_manual_calculation(spark):
    rows = [(100, 200, 300), (300, 100, 500), (0, 100, 100)]
    schema = "event_time timestamp, lag1 int, lag2 int, congestion_index int"
    train_df = online.build_examples(
        make_df(spark, [(timestamp_at(0), *row) for row in rows], schema), "event_time"
    )
    train_df = train_df.withColumns(dict.fromkeys(online.FEATURES[2:], lit(0.0)))
    (update,) = online.compute_weight_history(
        online.aggregate_minute_stats(train_df), start=[0.1, 0.2, 0, 0, 0, 0]
    ).collect()
    assert update.weights == pytest.approx(
        [0.1 + 0.16 / 3, 0.2 + 0.103 / 3, 0, 0, 0, 0]
    )
    assert update.rmse_before == pytest.approx(np.sqrt((2.5**2 + 4.5**2 + 0.8**2) / 3))


def test_online_training_saves_latest_weights(spark, odd_town, tmp_path):
    history = online.train(
        load_readings(spark, odd_town),
        load(spark, odd_town, "avenue_links"),
        str(tmp_path),
    )
    assert online.load_weights(spark, str(tmp_path)) == max(history.collect()).weights


def test_tree_bins_are_computed_from_all_rows(spark):
    train_df = spark.range(100_000).selectExpr(
        "id AS x", "int(id = 77) AS rare", "1.0D AS label"
    )
    uniform_splits, rare_splits = fit_on_binned_features(
        GBTRegressor(maxIter=1), train_df, ["x", "rare"], "label"
    )[0].getSplitsArray()
    assert uniform_splits[1:-1] == pytest.approx(
        np.arange(1, 32) * 100_000 / 32, rel=0.002
    )
    assert rare_splits[1:-1] == [1]


def test_speed_model_joins_encoding_once_and_computes_bins_from_all_rows(
    as_if_large, monkeypatch
):
    train_df = as_if_large.range(3_000).selectExpr(
        *(
            "string(int(sqrt(id))) AS avenue",
            "timestamp_seconds(id * 500) AS event_time",
            "id % 50D AS current_speed",
        ),
        *(
            "id % 71 / 3 AS speed_lag1",
            "id % 53 / 7 AS speed_lag2",
            "speed_lag1 - speed_lag2 AS trend",
        ),
    )
    row_counter = as_if_large.sparkContext.accumulator(0)
    original_apply = AvenueEncoding.apply

    @udf("bigint")
    def count_row(index):
        row_counter.add(1)
        return index

    def apply_spy(encoding, fact_df):
        return original_apply(encoding, fact_df).withColumn(
            "avenue_index", count_row("avenue_index")
        )

    monkeypatch.setattr(AvenueEncoding, "apply", apply_spy)
    model = boosted_speed.BoostedSpeedModel.fit(train_df)
    assert row_counter.value == 3_000 + model.encoding.known_avenues
    features_df = boosted_speed.add_features(train_df, model.encoding)
    bucketizer, *_ = fit_on_binned_features(
        GBTRegressor(maxIter=1),
        features_df,
        boosted_speed.FEATURE_COLUMNS,
        "current_speed",
    )
    assert model.trees.stages[0].getSplitsArray() == bucketizer.getSplitsArray()


def test_histograms_bucket_values_by_leading_bits(spark):
    values = [sign * n / 2 for n in range(2_500) for sign in (1, -1)]
    bin_widths = [2.0 ** (math.frexp(abs(value) + 1)[1] - 10) for value in values]
    histogram = trees.compute_histograms(
        make_df(spark, zip(values), "x double"), ["x"]
    )["x"]
    assert dict(zip(*histogram)) == Counter(
        value // width * width for value, width in zip(values, bin_widths)
    )


def test_aggregate_by_bins_handles_more_bins_than_fit_in_one_packed_key(spark):
    bin_cols = [f"bin{i}" for i in range(14)]
    bin_exprs = (
        f"int(pmod(xxhash64(id % 100, '{name}'), {trees.MAX_BINS})) AS {name}"
        for name in bin_cols
    )
    binned_df = spark.range(1_000).selectExpr(*bin_exprs, "double(id) AS y")
    expected_df = binned_df.groupBy(*bin_cols).agg(
        avg("y").alias("label"), count("*").alias("weight")
    )
    assert_same_rows(trees._aggregate_by_bins(binned_df, bin_cols, "y"), expected_df)
