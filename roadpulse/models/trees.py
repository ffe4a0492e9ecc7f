"""Fit Spark tree ensembles on examples aggregated by feature bin.

Trees only split on each feature's ``MAX_BINS`` quantile bins, so under squared error, examples that share all bins
(a bin group) are equivalent to one weighted example with their mean label. The number of groups is bounded by the
product of the per-feature bin counts. The random forest's four features reach that bound quickly, but it is about
180 million for the boosted model's six, so its group count grows with the input for all but the longest histories.
Note that a random forest bootstraps bin groups rather than individual examples.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, lit, when, xxhash64

from roadpulse.workspace import checkpoint

MAX_BINS = 32
# Values are quantized to this many significant bits, which bounds histogram size and keeps small integers distinct.
_HISTOGRAM_BITS = 10
_BIN_GROUPS_PER_TASK = 110_000
_BIN_BITS = (MAX_BINS - 1).bit_length()

Histogram = tuple[np.ndarray, np.ndarray]


def draw(seed: int) -> Column:
    """Return a pseudorandom value from 0 to 1, hashed from ``reading_id`` so it is independent of partitioning."""
    return xxhash64("reading_id", lit(seed)) / 2.0**64 + 0.5


def fit_on_binned_features(
    estimator: GBTRegressor | RandomForestRegressor,
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    histograms: Mapping[str, Histogram] | None = None,
) -> list[Transformer]:
    """Fit the estimator and return the pipeline stages that add a ``prediction`` column from the features.

    ``examples`` must be non-empty and have no nulls. It is scanned twice, or once if ``histograms`` is provided.
    """
    bin_cols, histograms = [
        f"{name}_bin" for name in features
    ], histograms or compute_histograms(examples, features)
    splits = [_compute_bin_edges(*histograms[name]) for name in features]
    bucketizer = Bucketizer(
        inputCols=list(features), outputCols=bin_cols, splitsArray=splits
    )
    assembler = VectorAssembler(inputCols=bin_cols, outputCol="features")

    bin_groups = _aggregate_by_bins(bucketizer.transform(examples), bin_cols, label)
    # Each training pass is a short job, so small partitions or more partitions than cores would only add overhead.
    max_groups = min(
        int(histograms[features[0]][1].sum()),
        math.prod(len(edges) - 1 for edges in splits),
    )
    num_partitions = min(
        math.ceil(max_groups / _BIN_GROUPS_PER_TASK),
        examples.sparkSession.sparkContext.defaultParallelism,
    )
    bin_groups = checkpoint(
        bin_groups.repartition(
            num_partitions, xxhash64(*bin_cols)
        ).sortWithinPartitions(xxhash64(*bin_cols))
    )
    fit_params = {estimator.weightCol: "weight", estimator.maxBins: MAX_BINS}
    return [
        bucketizer,
        assembler,
        estimator.fit(assembler.transform(bin_groups), fit_params),
    ]


def compute_histograms(
    df: DataFrame, features: Sequence[str], weight: str = "1"
) -> dict[str, Histogram]:
    """Return each feature's sorted quantized values and their counts. Unlike a sketch, this is deterministic."""
    stack_args = ", ".join(
        f"{index}, double(`{name}`)" for index, name in enumerate(features)
    )
    unpivoted = df.selectExpr(
        f"{weight} AS weight",
        f"stack({len(features)}, {stack_args}) AS (feature, value)",
    )
    step = expr(f"pow(2, floor(log2(abs(value) + 1)) + 1 - {_HISTOGRAM_BITS})")
    # Quantizing costs more than counting, so skip it for small integers, which it would not change.
    is_small_integer = expr(
        f"abs(value) < {2 ** (_HISTOGRAM_BITS - 1)} AND value = rint(value)"
    )
    quantized = when(is_small_integer, col("value")).otherwise(
        floor(col("value") / step) * step
    )
    value_counts = (
        unpivoted.groupBy("feature", quantized.alias("value")).sum("weight").toArrow()
    )
    feature_indices, values, counts = (
        column.to_numpy() for column in value_counts.sort_by("value").columns
    )
    return {
        name: (values[feature_indices == index], counts[feature_indices == index])
        for index, name in enumerate(features)
    }


def _aggregate_by_bins(
    binned_df: DataFrame, bin_cols: Sequence[str], label: str
) -> DataFrame:
    """Return the mean ``label`` and the row count (``weight``) for each combination of bins.

    Bin indices are bit-packed into as few grouping keys as possible to keep each task's aggregation hash table small.
    Packing also drops the nominal column metadata that would make the trees treat bins as unordered categories.
    """
    key_parts, unpack_exprs = {}, []
    for index, name in enumerate(bin_cols):
        key_index, slot = divmod(index, 63 // _BIN_BITS)
        key_parts.setdefault(f"key{key_index}", []).append(
            f"shiftleft(bigint(`{name}`), {slot * _BIN_BITS})"
        )
        unpack_exprs.append(
            f"int(shiftright(key{key_index}, {slot * _BIN_BITS}) & {2**_BIN_BITS - 1}) AS `{name}`"
        )
    grouped = binned_df.groupBy(
        *(expr(" | ".join(parts)).alias(key) for key, parts in key_parts.items())
    )
    bin_groups = grouped.agg(avg(label).alias("label"), count("*").alias("weight"))
    return bin_groups.selectExpr(*unpack_exprs, "label", "weight")


def _compute_bin_edges(values: np.ndarray, counts: np.ndarray) -> list[float]:
    """Return edges for at least two bins: one per distinct value up to ``MAX_BINS``, otherwise quantile bins."""
    if len(values) > MAX_BINS:
        ranks = np.arange(MAX_BINS) / MAX_BINS * counts.sum()
        values = np.unique(values[np.searchsorted(counts.cumsum(), ranks, "right")])
    return [-math.inf, *(values[1:] if len(values) > 1 else values).tolist(), math.inf]
