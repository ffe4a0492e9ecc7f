"""Helpers for processing Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        while len(pending) >= batch_size:
            yield pending.slice(0, batch_size)
            pending = pending.slice(batch_size)
    if pending:
        yield pending


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists of doubles to matrix rows, mapping nulls to NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(
    matrix: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    values = pa.array(
        matrix.ravel(), mask=None if null_mask is None else null_mask.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], values
    )
