"""Windowed nearest-neighbour search within a vector block, using int8-quantized distance bounds or exact distances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from roadpulse.llm.words import to_binary_array, to_byte_buffer
from roadpulse.operators.batches import lists_to_matrix

QUANTIZED_SCHEMA = "code binary, step double, error double"
# Rounding error in distances computed from dot products is far below this fraction of the vector norms.
_ROUNDING_TOLERANCE = 1e-6


def column_to_matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    return lists_to_matrix(batch[column]).astype(np.float64)


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(((left - right) ** 2).sum(axis=1))


def quantize_vectors(batch: pa.RecordBatch, centre: np.ndarray) -> pa.RecordBatch:
    """Replace ``vector`` with ``QUANTIZED_SCHEMA`` columns. The vector is within ``error`` of centre + code * step."""
    vectors = column_to_matrix(batch) - centre
    steps = np.maximum(
        np.abs(vectors).max(axis=1) / np.iinfo(np.int8).max, np.finfo(np.float64).tiny
    )
    codes = np.rint(vectors / steps[:, None]).astype(np.int8)
    errors = euclidean_distances(
        vectors, codes * steps[:, None]
    ) + _ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1)
    packed_codes = to_binary_array(
        codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
    )
    quantized_batch = batch.drop_columns("vector").append_column(
        "code", packed_codes.cast(pa.binary())
    )
    return quantized_batch.append_column("step", pa.array(steps)).append_column(
        "error", pa.array(errors)
    )


class QuantizedBlock:
    """Finds all candidates for a query's ``count`` nearest neighbours in a window, using the triangle inequality.

    Each output row bounds the distance to vector ``id`` between ``least`` and ``most``. If more than ``shortlist``
    candidates remain, only ``count`` are returned, plus an overflow row with a null id representing the whole window.
    Dot products of codes are integers and therefore exact, so a pair gets identical bounds in every block.
    """

    SCHEMA = "search long, curve long, block long, id long, least double, most double"

    def __init__(self, batch: pa.RecordBatch, count: int, shortlist: int):
        self._count = count
        self._shortlist = max(shortlist, count)
        self._ids, (self._codes, self._steps, self._squares, self._errors) = batch[
            "id"
        ], self._unpacked(batch)

    def search(
        self, queries: pa.RecordBatch, windows: Sequence[slice]
    ) -> pa.RecordBatch:
        results = list(map(self._bounded, *self._unpacked(queries), windows))
        query_indices = np.repeat(
            np.arange(len(results)), [len(positions) for positions, _, _ in results]
        )
        positions, lower, upper = map(np.concatenate, zip(*results))
        query_keys = queries.select(["id", "curve", "block"]).take(query_indices)
        ids = self._ids.take(pa.array(positions, mask=positions < 0))
        return pa.record_batch(
            [*query_keys.columns, ids, lower, upper],
            ["search", "curve", "block", "id", "least", "most"],
        )

    def _bounded(
        self,
        code: np.ndarray,
        step: float,
        squared_norm: float,
        error: float,
        window: slice,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dot_products = (self._codes[window] @ code) * self._steps[window] * step
        estimates = np.sqrt(
            np.abs(self._squares[window] - 2 * dot_products + squared_norm)
        )
        margins = self._errors[window] + error
        is_finite = np.isfinite(estimates + margins)
        lower = np.where(is_finite, estimates - margins, 0)
        upper = np.where(is_finite, estimates + margins, np.inf)
        top_k = np.argpartition(upper, min(self._count, len(upper)) - 1)[: self._count]
        candidates = np.flatnonzero(lower <= upper[top_k].max())
        if len(candidates) <= self._shortlist:
            return window.start + candidates, lower[candidates], upper[candidates]
        return (
            np.append(window.start + top_k, -1),
            np.append(lower[top_k], lower.min()),
            np.append(upper[top_k], np.inf),
        )

    @staticmethod
    def _unpacked(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the codes, quantization steps, squared norms of the dequantized vectors, and error bounds."""
        (data, _), steps = to_byte_buffer(batch["code"]), batch["step"].to_numpy()
        codes = data.view(np.int8).reshape(len(batch), -1).astype(np.float64)
        return (
            codes,
            steps,
            np.einsum("ij,ij->i", codes, codes) * steps**2,
            batch["error"].to_numpy(),
        )


class ExactBlock:
    """Finds the ``count`` nearest vectors in a window, with their distance as ``score``; ties go to the smaller id."""

    SCHEMA = "search long, id long, score double"

    def __init__(self, batch: pa.RecordBatch, count: int):
        self._count = count
        self._ids = batch["id"].to_numpy()
        self._vectors = column_to_matrix(batch)
        self._squares = (self._vectors**2).sum(axis=1)

    def search(
        self, queries: pa.RecordBatch, windows: Sequence[slice]
    ) -> pa.RecordBatch:
        ids, scores = zip(*map(self._nearest, column_to_matrix(queries), windows))
        query_ids = np.repeat(
            queries["id"].to_numpy(), [len(neighbor_ids) for neighbor_ids in ids]
        )
        return pa.record_batch(
            {
                "search": query_ids,
                "id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def _nearest(
        self, query: np.ndarray, window: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids[window]
        vectors = self._vectors[window]
        squared_norms = self._squares[window]
        # Dot products are fast but imprecise, so compute exact distances for anything within rounding of the top k.
        estimates = squared_norms - 2 * (vectors @ query)
        kth = min(self._count, len(ids)) - 1
        candidates = np.flatnonzero(
            ~(
                estimates
                > np.partition(estimates, kth)[kth]
                + 1e-9 * (squared_norms + query @ query)
            )
        )
        distances = euclidean_distances(vectors[candidates], query)
        top_k = np.lexsort((ids[candidates], distances))[: self._count]
        return ids[candidates[top_k]], distances[top_k]
