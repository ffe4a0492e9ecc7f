"""Compare linear congestion models with and without road graph features."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.analytics.neighbors import build_neighbor_features
from roadpulse.models.least_squares import LeastSquares

FEATURE_SETS = {
    "lags": ("lag1", "lag2"),
    "lags_graph": ("lag1", "lag2", "neighbor_1hop", "neighbor_2hop", "centrality"),
}


def compare_feature_sets(readings: DataFrame, avenue_links: DataFrame) -> DataFrame:
    """Return one row per feature set with its least-squares ``coefficients`` (intercept first) and RMSE."""
    solver = LeastSquares(
        build_neighbor_features(readings, avenue_links),
        FEATURE_SETS["lags_graph"],
        "congestion_index",
    )
    coefficients, errors = zip(
        *(solver.solve(features) for features in FEATURE_SETS.values())
    )
    results = {
        "feature_set": list(FEATURE_SETS),
        "readings": [solver.rows] * len(FEATURE_SETS),
        "coefficients": coefficients,
        "rmse": pa.array(errors, pa.float64()),
    }
    return readings.sparkSession.createDataFrame(pa.table(results))
