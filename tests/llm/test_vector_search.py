from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from roadpulse.llm import vector_search
from roadpulse.llm.hilbert import hilbert_keys
from roadpulse.llm.vector_blocks import QuantizedBlock, quantize_vectors
from roadpulse.llm.vector_search import CurveIndex, find_nearest_neighbors


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["id", "vector", "score", "rank", "search"], lit("extra"))
    )


def validate_and_compute_recall(
    neighbors: list, points: np.ndarray, query_ids: range
) -> float:
    """Return recall@10, asserting that each query has 10 distinct, sorted neighbors with exact distances."""
    neighbors_by_query, hits = defaultdict(list), 0
    for row in sorted(neighbors):
        neighbors_by_query[row.query_id].append((row.score, row.vec_id))
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        scores, ids = zip(*neighbors_by_query[query_id])
        assert len(set(ids)) == 10 and neighbors_by_query[query_id] == sorted(
            neighbors_by_query[query_id]
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("clusters", "widest"), [(200, 100), (1, 2_000)], ids=["clusters", "noise"]
)
def test_meets_recall_target_outside_calibration_sample(
    spark, monkeypatch, clusters, widest
):
    rng = np.random.default_rng(0)
    window_sizes = []
    calibrate = vector_search._calibrated_window

    def record_window_size(*args) -> int:
        window_sizes.append(calibrate(*args))
        return window_sizes[-1]

    monkeypatch.setattr(vector_search, "_calibrated_window", record_window_size)
    points = rng.normal(size=(clusters, 24))[np.arange(8_000) % clusters] + rng.normal(
        0, 0.05, (8_000, 24)
    )
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = CurveIndex(sample_queries=80, block_rows=500)
    neighbors_df = find_nearest_neighbors(
        vectors_df, vectors_df.where("vec_id % 13 = 0"), 10, index
    )
    assert (
        validate_and_compute_recall(neighbors_df.collect(), points, range(0, 8_000, 13))
        >= 0.9
    )
    assert window_sizes[0] < widest


def test_duplicate_vectors_break_ties_by_smallest_id(cramped):
    points = np.random.default_rng(0).normal(size=(600, 6)) + 1e6
    points[::3] = points[0]
    vectors_df = make_vectors_df(cramped, enumerate(points.tolist()))
    index = CurveIndex(curves=3, block_rows=40)
    neighbors = find_nearest_neighbors(
        vectors_df, vectors_df.where("vec_id % 5 = 0"), 10, index
    ).collect()
    assert validate_and_compute_recall(neighbors, points, range(0, 600, 15)) == 1
    assert validate_and_compute_recall(neighbors, points, range(0, 600, 5)) >= 0.9


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_quantized_search_bounds_distances_and_retains_nearest_neighbors(scale):
    rng = np.random.default_rng(1)
    points = scale * rng.normal(size=(500, 16)) * rng.lognormal(size=(500, 1))
    batch = pa.record_batch(
        {
            "id": range(500),
            "curve": [0] * 500,
            "block": [0] * 500,
            "vector": list(points),
        }
    )
    quantized = quantize_vectors(batch, centre=points[7])
    candidates_pdf = (
        QuantizedBlock(quantized, count=5, shortlist=500)
        .search(quantized[5:45], [slice(100, 400)] * 40)
        .to_pandas()
    )
    exact_distances = np.linalg.norm(
        points[candidates_pdf.search] - points[candidates_pdf.id], axis=1
    )
    assert (
        (candidates_pdf.least <= exact_distances)
        & (exact_distances <= candidates_pdf.most)
    ).all() and len(candidates_pdf) < 40 * 60
    for query_id, candidate_ids in candidates_pdf.groupby("search").id:
        assert set(
            100
            + np.argsort(np.linalg.norm(points[100:400] - points[query_id], axis=1))[:5]
        ) <= set(candidate_ids)


def test_vectors_within_quantization_error_are_ranked_exactly(cramped, monkeypatch):
    monkeypatch.setattr(vector_search, "_calibrated_window", lambda *_: 450)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(450, 8))
    points[::3] = points[0] + rng.normal(0, 1e-7, (150, 8))
    vectors_df = make_vectors_df(cramped, enumerate(points.tolist()))
    index = CurveIndex(curves=2, block_rows=60, shortlist=20)
    neighbors = find_nearest_neighbors(
        vectors_df, vectors_df.where("vec_id % 5 = 0"), 10, index
    ).collect()
    assert validate_and_compute_recall(neighbors, points, range(0, 450, 5)) == 1


def test_ignores_invalid_vectors_and_returns_all_neighbors_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (2, [7.0, 7.0]),
        (3, [4.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    neighbors_df = find_nearest_neighbors(
        vectors_df, vectors_df.where("vec_id != 2"), 10
    )
    assert sorted(neighbors_df.collect()) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, 6.0),
    ]
    for corpus_df, queries_df in (
        (vectors_df, vectors_df.limit(0)),
        (vectors_df.limit(0), vectors_df),
        [vectors_df.where("vec_id = 3")] * 2,
    ):
        empty_df = find_nearest_neighbors(corpus_df, queries_df, 10)
        assert empty_df.dtypes == neighbors_df.dtypes and empty_df.isEmpty()
