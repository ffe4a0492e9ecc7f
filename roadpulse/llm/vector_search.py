"""Approximate nearest-neighbour search by Euclidean distance, using several shifted Hilbert curves.

Spark sorts all vectors along each curve and splits them into blocks. Each query scans the blocks that overlap a
window around its position. The top candidates from all its windows are merged and reranked by exact distance.

Vectors are shuffled as quantized codes of one byte per dimension, which give lower and upper distance bounds. Original
vectors are fetched only for candidates the bounds cannot prune, so the result matches an exact scan of the windows.

The required window size depends on the data: a few hundred positions for clustered vectors, or a large fraction of
the table for random ones. It is therefore calibrated against a brute-force search on a bounded sample of the queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm.hilbert import HilbertCurve
from roadpulse.llm.joins import DuplicateKeys, BitmapFilter
from roadpulse.llm.vector_blocks import (
    QUANTIZED_SCHEMA,
    QuantizedBlock,
    ExactBlock,
    euclidean_distances,
    column_to_matrix,
    quantize_vectors,
)
from roadpulse.llm.words import lengths_to_offsets
from roadpulse.operators.ranking import first_n_per_group
from roadpulse.workspace import ScratchSpace, store

_POINT = ["is_vector", "id"]
_BLOCK = ["curve", "block"]


@dataclass(frozen=True)
class CurveIndex:
    """Index settings: ``curves`` orderings over ``axes`` projected dimensions, in blocks of ``block_rows`` vectors.

    The curves are fitted on at most ``sample_rows`` vectors. The search window is the smallest that achieves the
    target ``recall`` on at most ``sample_queries`` queries. If the quantized search leaves a query with more than
    ``shortlist`` candidates in a block, its original vectors are rescanned, which affects cost but not the result.
    """

    curves: int = 8
    axes: int = 12
    recall: float = 0.96
    sample_rows: int = 4096
    sample_queries: int = 256
    block_rows: int = 4096
    shortlist: int = 64
    seed: int = 0


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    index: CurveIndex = CurveIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, id and distance (``score``) for the ``count`` nearest vectors found per query.

    Both tables must have integer ids, and a query never matches the vector with its own id. Ties go to the smaller id.
    If there are fewer than ``count`` vectors, all are returned. Rows are dropped if the id is null, or if the vector is
    null, all zeros, contains a null or non-finite value, or does not have the most common dimension. Rows are
    deduplicated by id, keeping the vector that sorts first. If either table is empty, so is the result. ``vectors``
    is read several times, so it should be materialized.
    """
    spark = vectors.sparkSession
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    most_common_dim = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    has_expected_dim = F.size("vector") == (
        most_common_dim.length if most_common_dim else -1
    )
    with ScratchSpace(spark, "vector-search") as scratch:
        queries, query_count = scratch.store_and_count(
            first_n_per_group(queries.filter(has_expected_dim), ["id"], ["vector"], 1)
        )
        if not query_count:
            return spark.createDataFrame(
                [], f"query_id long, rank int, `{id_column}` long, score double"
            )
        # Search once per distinct query vector, with one extra neighbour because self-matches are removed later.
        duplicates = DuplicateKeys(
            scratch, queries, ["vector"], F.min("id").alias("search")
        )
        queries = duplicates.join(queries, salt="id", how="left").withColumn(
            "search", coalesce("search", "id")
        )
        queries, vectors = scratch.store(queries), _deduplicate_by_id(
            scratch, vectors.filter(has_expected_dim)
        )
        searches = queries.filter("id = search").select("id", "vector")
        neighbors = _search(scratch, vectors, searches, count + 1, index)

        query_mapping = queries.select(col("id").alias("query_id"), "search")
        results = DuplicateKeys(scratch, query_mapping, ["search"]).join(
            query_mapping, salt="query_id", table=neighbors
        )
        ranked_df = first_n_per_group(
            results.filter("id != query_id"),
            ["query_id"],
            ["score", "id"],
            count,
            rank="rank",
        )
        return store(
            ranked_df.select("query_id", "rank", col("id").alias(id_column), "score"),
            "neighbors",
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    # Spark sorts NaN above infinity.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = F.size(array_compact("vector")) == F.size("vector")
    return df.filter(
        col("id").isNotNull() & (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls
    )


def _sample(df: DataFrame, size: int, seed: int) -> pa.RecordBatch:
    return (
        df.orderBy(xxhash64(lit(seed), "id"))
        .limit(size)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def _deduplicate_by_id(scratch: ScratchSpace, vectors: DataFrame) -> DataFrame:
    """Keep the vector that sorts first for each id, avoiding a shuffle of rows with unique ids."""
    duplicates = DuplicateKeys(scratch, vectors, ["id"])
    if not duplicates.count:
        return vectors
    id_filter = BitmapFilter(duplicates.table.select("id"), duplicates.count)
    return id_filter.missed(vectors, "id").unionByName(
        first_n_per_group(id_filter.caught(vectors, "id"), ["id"], ["vector"], 1)
    )


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    deduplicated_df = candidates.groupBy("search", "id").agg(
        F.min("score").alias("score")
    )
    return first_n_per_group(deduplicated_df, ["search"], ["score", "id"], count)


def _search(
    scratch: ScratchSpace,
    vectors: DataFrame,
    searches: DataFrame,
    count: int,
    index: CurveIndex,
) -> DataFrame:
    sample = column_to_matrix(_sample(vectors, index.sample_rows, index.seed))
    rng = np.random.default_rng(index.seed)
    curves = [HilbertCurve.fit(sample, index.axes, rng) for _ in range(index.curves)]
    centre = np.median(sample, axis=0)
    points = vectors.withColumn("is_vector", lit(True)).unionByName(
        searches.withColumn("is_vector", lit(False))
    )
    positions, vector_count = _compute_curve_positions(scratch, points, curves)
    window_radius = _calibrated_window(vectors, searches, positions, count, index)

    radius = when(col("is_vector"), 0).otherwise(window_radius)
    first = greatest(col("place") - radius, lit(0))
    last = least(col("place") + radius, lit(vector_count - 1))
    blocks = explode(
        sequence(floor(first / index.block_rows), floor(last / index.block_rows))
    )

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (quantize_vectors(batch, centre) for batch in batches)

    quantized_df = positions.join(
        points.mapInArrow(
            quantize_batches, f"id long, is_vector boolean, {QUANTIZED_SCHEMA}"
        ),
        _POINT,
    )
    make_quantized_block = partial(
        QuantizedBlock, count=count, shortlist=index.shortlist
    )
    bounds_df = scratch.store(
        _search_blocks(
            quantized_df.withColumn("block", blocks),
            window_radius,
            make_quantized_block,
            QuantizedBlock.SCHEMA,
        )
    )
    has_id = col("id").isNotNull()
    counts = struct(count_if(has_id), count_if(~has_id))
    candidates, (pair_count, overflow_count) = scratch.store_and_measure(
        _prune_candidates(scratch, bounds_df, count), counts
    )
    scored_df = _compute_exact_distances(
        scratch,
        candidates.filter(has_id).select("search", "id"),
        pair_count,
        vectors,
        searches,
    )
    if overflow_count:
        rescan_df = _select_visits_to_rescan(
            positions.withColumn("block", blocks), candidates.filter(~has_id)
        )
        make_exact_block = partial(ExactBlock, count=count)
        scored_df = scored_df.union(
            _search_blocks(
                rescan_df.join(points, _POINT),
                window_radius,
                make_exact_block,
                ExactBlock.SCHEMA,
            )
        )
    return _select_top_k(scored_df, count)


def _prune_candidates(
    scratch: ScratchSpace, bounds_df: DataFrame, count: int
) -> DataFrame:
    """Return the distinct ``QuantizedBlock`` candidates and overflow rows that may be in a search's top ``count``."""
    rank = dense_rank().over(Window.partitionBy("search").orderBy("most", "id"))
    top_k = (
        bounds_df.filter("id IS NOT NULL")
        .withColumn("rank", rank)
        .filter(col("rank") <= count)
    )
    radii = scratch.store(top_k.groupBy("search").agg(F.max("most").alias("radius")))
    overflow_keys = (when(col("id").isNull(), col(name)).alias(name) for name in _BLOCK)
    return (
        bounds_df.join(radii, "search")
        .filter("least <= radius")
        .select("search", "id", *overflow_keys)
        .distinct()
    )


def _compute_exact_distances(
    scratch: ScratchSpace,
    pairs: DataFrame,
    count: int,
    vectors: DataFrame,
    searches: DataFrame,
) -> DataFrame:
    """Compute exact distances for ``count`` (``search``, ``id``) pairs, salting the join for skewed vector ids."""

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = euclidean_distances(
                column_to_matrix(batch), column_to_matrix(batch, "query")
            )
            yield batch.select(["search", "id"]).append_column(
                "score", pa.array(scores)
            )

    candidate_vectors = BitmapFilter(pairs.select("id"), count).caught(vectors, "id")
    joined_df = DuplicateKeys(scratch, pairs, ["id"]).join(
        pairs, salt="search", table=candidate_vectors
    )
    return joined_df.join(searches.toDF("search", "query"), "search").mapInArrow(
        compute_distances, ExactBlock.SCHEMA
    )


def _select_visits_to_rescan(
    block_assignments: DataFrame, overflow_windows: DataFrame
) -> DataFrame:
    """Return block assignments for the searches in ``overflow_windows`` and all vectors in the affected blocks."""
    vectors = block_assignments.filter("is_vector").join(
        overflow_windows.select(_BLOCK).distinct(), _BLOCK
    )
    search_keys = overflow_windows.select(*_BLOCK, col("search").alias("id"))
    return vectors.unionByName(
        block_assignments.filter("NOT is_vector").join(search_keys, [*_BLOCK, "id"])
    )


def _search_blocks(
    block_assignments: DataFrame,
    window_radius: int,
    make_block: Callable[[pa.RecordBatch], QuantizedBlock | ExactBlock],
    schema: str,
) -> DataFrame:
    """Search each block by buffering its vectors first, then streaming any number of queries against them."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        vector_batches = []
        block = None
        for block_key, is_vector, batch in _split_batches_by_group(batches):
            if block_key != current_key:
                current_key = block_key
                vector_batches = []
                block = None
            if is_vector:
                vector_batches.append(batch)
                continue
            block = block or make_block(pa.concat_batches(vector_batches))
            offsets = batch["place"].to_numpy() - vector_batches[0]["place"][0].as_py()
            yield block.search(
                batch,
                [
                    slice(max(0, offset - window_radius), offset + window_radius + 1)
                    for offset in offsets
                ],
            )

    sorted_df = block_assignments.repartition(*_BLOCK).sortWithinPartitions(
        *_BLOCK, desc("is_vector"), "place"
    )
    return sorted_df.mapInArrow(search_partition, schema)


def _compute_curve_positions(
    scratch: ScratchSpace, points: DataFrame, curves: Sequence[HilbertCurve]
) -> tuple[DataFrame, int]:
    """Return each point's ``place`` (the number of preceding vectors) on each ``curve``, and the total vector count.

    A query sorts before vectors with the same key, which are ordered by id. If its vector has many duplicates, the
    query is therefore adjacent to the ones that win the tie-break.
    """

    def add_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = column_to_matrix(batch)
            id_batch = batch.drop_columns("vector")
            for curve_id, curve in enumerate(curves):
                curve_batch = id_batch.append_column(
                    "curve", pa.repeat(curve_id, len(id_batch))
                )
                yield curve_batch.append_column("key", pa.array(curve.keys(matrix)))

    def count_preceding_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = [0]
        for batch in batches:
            running_counts = running_counts[-1] + lengths_to_offsets(
                batch["is_vector"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("passed", pa.array(running_counts[:-1]))

    sort_keys = ["curve", "key", "is_vector", "id"]
    base_schema = "id long, is_vector boolean, curve long"
    keyed_df = points.mapInArrow(add_curve_keys, f"{base_schema}, key long")
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.drop("key").withColumn("part", spark_partition_id())
    counted_df = scratch.store(
        sorted_df.mapInArrow(
            count_preceding_vectors, f"{base_schema}, part int, passed long"
        ),
        compression="zstd",
    )
    partition_sizes = dict(
        counted_df.groupBy("part").agg(count_if("is_vector")).collect()
    )
    partition_offsets = lengths_to_offsets(
        np.array([partition_sizes.get(i, 0) for i in range(max(partition_sizes) + 1)])
    )
    vector_count = int(partition_offsets[-1]) // len(curves)
    position = (
        lit(partition_offsets)[col("part")]
        + col("passed")
        - vector_count * col("curve")
    )
    return (
        counted_df.select("id", "is_vector", "curve", position.alias("place")),
        vector_count,
    )


def _calibrated_window(
    vectors: DataFrame,
    searches: DataFrame,
    places: DataFrame,
    count: int,
    index: CurveIndex,
) -> int:
    """Return the window radius that achieves the target recall on a query sample, using each neighbour's best curve."""
    sample = _sample(searches, index.sample_queries, index.seed)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield ExactBlock(batch, count).search(
                sample, [slice(0, None)] * len(sample)
            )

    ground_truth = broadcast(
        _select_top_k(vectors.mapInArrow(search_brute_force, ExactBlock.SCHEMA), count)
    )
    neighbors = (
        places.filter("is_vector")
        .join(ground_truth, "id")
        .select("search", "id", "curve", "place")
    )
    query_positions = places.filter("NOT is_vector").select(
        col("id").alias("search"), "curve", col("place").alias("origin")
    )
    pairs = query_positions.join(broadcast(neighbors), ["search", "curve"])
    gaps = (
        pairs.groupBy("search", "id")
        .agg(F.min(F.abs(col("place") - col("origin"))).alias("gap"))
        .toArrow()
    )
    return max(
        count, int(np.quantile(gaps["gap"].to_numpy(), index.recall, method="higher"))
    )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Split batches into contiguous slices with the same ``curve``, ``block`` and ``is_vector``."""
    for batch in batches:
        keys = np.array(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("curve", "block", "is_vector")
            ]
        )
        boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            curve, block, is_vector = keys[:, start]
            yield (curve, block), bool(is_vector), batch[start:stop]
