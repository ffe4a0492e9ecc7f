"""Single-pass ordinary least squares with an intercept, solvable for any subset of the features.

Each task reduces its rows to the small R factor of a QR decomposition, and the factors are merged the same way.
Unlike the normal equations, this stays accurate when features are collinear or the fit is perfect.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

# Singular values below this fraction of the largest singular value are treated as zero.
_RANK_TOLERANCE = 1e-11
_MERGE_PARTITIONS = 8


class LeastSquares:
    """Solver that regresses ``label`` on ``features`` over all rows of ``df``. Inputs must be non-null."""

    def __init__(self, df: DataFrame, features: Sequence[str], label: str):
        self._features = list(features)
        matrix_df = df.select(
            lit(1.0).alias("intercept"),
            *(col(name).cast("double") for name in (*features, label)),
        )
        partial_factors = matrix_df.mapInArrow(
            _compute_r_factor, matrix_df.schema
        ).repartition(_MERGE_PARTITIONS, spark_partition_id())
        merged_factors = partial_factors.mapInArrow(_compute_r_factor, matrix_df.schema)
        self._factor = np.array(merged_factors.collect(), dtype=float).reshape(
            -1, len(matrix_df.columns)
        )
        # QR preserves column norms, so the squared norm of the all-ones intercept column is the row count.
        self.rows = round(float(np.sum(self._factor[:, 0] ** 2)))

    def solve(self, features: Sequence[str]) -> tuple[list[float], float | None]:
        """Return the minimum-norm least-squares coefficients (intercept first) and the RMSE of the fit."""
        design = self._factor[
            :, [0, *(1 + self._features.index(name) for name in features)]
        ]
        label = self._factor[:, -1]
        coefficients = np.linalg.lstsq(design, label, rcond=_RANK_TOLERANCE)[0]
        residual_norm = float(np.linalg.norm(design @ coefficients - label))
        return coefficients.tolist(), (
            residual_norm / self.rows**0.5 if self.rows else None
        )


def _compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    r_factor = None
    for batch in batches:
        block = np.column_stack([column.to_numpy() for column in batch.columns])
        r_factor = np.linalg.qr(
            block if r_factor is None else np.vstack([r_factor, block]), mode="r"
        )
    if r_factor is not None:
        yield pa.record_batch(list(r_factor.T.copy()), names=batch.schema.names)
