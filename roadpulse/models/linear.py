"""Linear and logistic models fitted on examples aggregated by bin and applied as native column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr

from roadpulse.workspace import checkpoint

# Minimal L2 regularization to keep the fit well defined when features are collinear.
_RIDGE_PENALTY = 1e-4
# Floating-point sums across partitions vary slightly between runs; round the weights for reproducibility.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and per-feature weights. The default model, used when there is no training data, scores 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        terms = (
            f"{weight!r}D * ({feature})" for feature, weight in self.weights.items()
        )
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))


@dataclass(frozen=True)
class FeatureSpec:
    """Model ``features`` as SQL expressions over a few bounded input columns, with each input's bin width in ``steps``.

    Examples whose inputs fall in the same bins are aggregated into one weighted row, a bin group. This takes a
    single pass, and training then iterates over a table whose size is bounded regardless of the example count.
    """

    steps: Mapping[str, float]
    features: Sequence[str]

    def pool(
        self, examples: DataFrame, label: str, weight: str = "1", by: Sequence[str] = ()
    ) -> DataFrame:
        """Group by input bins and ``by`` columns; return the weighted mean inputs and ``label``, and total ``weight``."""
        weighted = examples.selectExpr(
            *by, *self.steps, f"double({label}) AS label", f"double({weight}) AS weight"
        )
        bin_exprs = {
            f"{name}_step": expr(f"floor({name} / {bin_width!r}D)")
            for name, bin_width in self.steps.items()
        }
        weighted_means = (
            expr(f"sum({name} * weight) / sum(weight) AS {name}")
            for name in (*self.steps, "label")
        )
        grouped = (
            weighted.filter("label IS NOT NULL AND weight > 0")
            .withColumns(bin_exprs)
            .groupBy(*by, *bin_exprs)
        )
        return checkpoint(
            grouped.agg(*weighted_means, F.sum("weight").alias("weight")).drop(
                *bin_exprs
            )
        )

    def fit_regression(self, bin_groups: DataFrame) -> LinearModel:
        return self._fit("gaussian", bin_groups)

    def fit_classifier(self, bin_groups: DataFrame) -> LinearModel:
        return self._fit("binomial", bin_groups)

    def _fit(self, family: str, bin_groups: DataFrame) -> LinearModel:
        if bin_groups.isEmpty():
            return LinearModel()
        feature_vector = array_to_vector(expr(f"array({', '.join(self.features)})"))
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_RIDGE_PENALTY
        )
        model = estimator.fit(bin_groups.withColumn("features", feature_vector))
        weights = np.round(model.coefficients.toArray(), _WEIGHT_DECIMALS).tolist()
        return LinearModel(
            round(model.intercept, _WEIGHT_DECIMALS), dict(zip(self.features, weights))
        )
