"""Near-duplicate clustering using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are collapsed into one node. Nodes with a matching signature band share a bucket.
Instead of enumerating all pairs in a bucket, its members are compared with a pivot and verified edges are merged into
connected components. Only buckets that still span multiple components get further pivots, so a cluster of
near-duplicates costs about one comparison per member.

This would be slow for large buckets of dissimilar texts that share boilerplate. Members of oversized buckets are
therefore re-bucketed by their rarest shingles (prefix filtering), which introduces no false negatives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm.joins import DuplicateKeys, BitmapFilter
from roadpulse.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from roadpulse.llm.words import chunk_texts, limit_arrow_batch_size
from roadpulse.operators.components import compute_endpoint_components
from roadpulse.operators.ranking import first_n_per_group
from roadpulse.workspace import ScratchSpace, store

_MEMBER = ["bucket", "node", "size", "reach", "earlier"]
# Largest per-group limit that Spark pushes down before the shuffle.
_MOST_PIVOTS = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Texts match if the Jaccard similarity of their word shingles is at least ``threshold``.

    With the defaults, the LSH false negative rate is about 5e-6 for a pair exactly at the threshold and 5e-8 at a
    similarity of 0.8. Buckets with more than ``crowded`` members are split by prefix filtering.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    crowded: int = 16
    seed: int = 0

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Words are compared after ASCII lowercasing, and shingles by their 64-bit hashes. A text shorter than a shingle
    counts as one shingle. Null and blank texts have no shingles, never match and are kept. Rows with the same id are
    evaluated separately by their text. A row with a null id is kept only if all ids in its component are null.
    Texts are never truncated, and empty input returns an empty result.
    """
    return (
        _assign_duplicate_clusters(docs, id_column, text_column, similarity)
        .drop("text_hash")
        .withColumnRenamed("id", id_column)
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the full rows kept by ``find_near_duplicates``, including any repeats with the same id and text."""
    duplicates = _assign_duplicate_clusters(
        docs, id_column, text_column, similarity
    ).filter("NOT kept")
    duplicates = duplicates.select(struct("id", "text_hash").alias("key"))
    rows = docs.select(
        struct("*").alias("row"),
        struct(*_document_key_columns(id_column, text_column)).alias("key"),
    )
    bitmap_filter = BitmapFilter(duplicates, duplicates.count())
    false_positives = bitmap_filter.caught(rows, "key").join(
        duplicates.distinct(), "key", "left_anti"
    )
    return (
        bitmap_filter.missed(rows, "key")
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def _document_key_columns(id_column: str, text_column: str) -> list[Column]:
    return [
        col(id_column).cast("long").alias("id"),
        xxhash64(text_column).alias("text_hash"),
    ]


def _assign_duplicate_clusters(
    docs: DataFrame, id_column: str, text_column: str, similarity: SimilarityConfig
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        *_document_key_columns(id_column, text_column), col(text_column).alias("text")
    )
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(_compute_sketches(texts, similarity))
        distinct_sets = first_n_per_group(
            sketches.filter("size > 0"), ["digest"], [asc_nulls_last("id")], 1
        )
        nodes = scratch.store(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        labels = _find_components(scratch, texts, nodes, similarity).select(
            "node", "component"
        )

        labelled_nodes = nodes.join(labels, "node").select("digest", "id", "component")
        components = DuplicateKeys(
            scratch, labelled_nodes, ["component"], F.min("id").alias("linked_id")
        )
        component_min_ids = components.join(labelled_nodes, salt="digest").select(
            "digest", "linked_id"
        )
        exact_duplicates = DuplicateKeys(
            scratch, sketches, ["digest"], F.min("id").alias("copied_id")
        )
        min_ids = exact_duplicates.table.join(component_min_ids, "digest", "full")
        docs_with_min_ids = exact_duplicates.join(
            sketches.drop("buckets"), salt="id", how="left", table=min_ids
        )
        component_id = coalesce(
            when(col("size") > 0, least("linked_id", "copied_id")), "id"
        )
        result = docs_with_min_ids.select(
            "id",
            "text_hash",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
        return store(result, "near-duplicates")


def _iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, shingles, offsets) per chunk, replacing each row's text with a ``digest`` of its shingle set."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            shingles, offsets = build_shingle_sets(batch["text"][chunk], shingle_words)
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            yield batch[chunk].drop_columns("text").append_column(
                "digest", pa.array(digests)
            ), shingles, offsets


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = similarity.bands
        for rows, shingles, offsets in _iter_shingled_batches(
            batches, similarity.shingle_words
        ):
            band_keys = compute_band_keys(
                compute_signatures(
                    shingles, offsets, bands * similarity.band_rows, similarity.seed
                ),
                bands,
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(len(offsets)) * bands, band_keys.ravel()
            )
            yield rows.append_column("size", pa.array(np.diff(offsets))).append_column(
                "buckets", buckets
            )

    return texts.mapInArrow(
        sketch_batches,
        "id long, text_hash long, digest binary, size long, buckets array<long>",
    )


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, count: int, shingle_words: int
) -> DataFrame:
    """Recompute ``shingles`` for the given nodes, which is cheaper than storing them for every document."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingles, offsets in _iter_shingled_batches(batches, shingle_words):
            yield rows.append_column(
                "shingles", pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            )

    key = xxhash64("id", "text_hash").alias("key")
    candidate_texts = BitmapFilter(nodes.select(key), count).caught(
        texts.select(key, "text"), "key"
    )
    sets = candidate_texts.mapInArrow(
        shingle_batches, "key long, digest binary, shingles array<long>"
    )
    distinct_sets = first_n_per_group(sets, ["digest"], ["key"], 1)
    return distinct_sets.join(nodes, "digest").select("node", "size", "shingles")


def _find_components(
    scratch: ScratchSpace,
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one edge.

    Each bucket member has a ``node``, its ``size`` and its ``reach``: an upper bound on its overlap with any node it
    must be compared with in this bucket. Members with the same ``earlier`` bucket are compared there instead.
    """
    banded = nodes.select(explode("buckets").alias("bucket"), "node", "size")
    buckets = DuplicateKeys(scratch, banded, ["bucket"])
    members = scratch.store(buckets.join(banded, salt="node"))
    candidates, count = scratch.store_and_count(
        nodes.drop("buckets").join(members, "node", "left_semi")
    )
    sets = scratch.store(
        _recompute_shingle_sets(texts, candidates, count, similarity.shingle_words)
    )

    is_oversized = col("members") > similarity.crowded
    pending = members.filter(~is_oversized).withColumns(
        {"reach": col("size"), "earlier": lit(None).cast("long")}
    )
    pending = pending.select(_MEMBER)
    if buckets.largest > similarity.crowded:
        sets_to_rebucket = sets.join(members.filter(is_oversized), "node", "left_semi")
        pending = scratch.store(
            pending.unionByName(
                _build_prefix_buckets(scratch, sets_to_rebucket, similarity)
            )
        )
    return _link_by_pivots(scratch, pending, sets, similarity)


def _build_prefix_buckets(
    scratch: ScratchSpace, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set to the buckets of its rarest shingles.

    Two sets only need comparing in the bucket of their rarest shared shingle, so their overlap is limited to that
    shingle and more frequent ones. A set skips buckets where too few of its shingles remain to meet the threshold.
    """
    shingles = sets.select(explode("shingles").alias("bucket"), "node", "size")
    shared_shingles = DuplicateKeys(scratch, shingles, ["bucket"]).join(
        shingles, salt="node"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("members"), "bucket")
    max_overlap = row_number().over(frequency_window).cast("long")
    next_rarer_bucket = lead("bucket").over(frequency_window)
    members = shared_shingles.withColumns(
        {"reach": max_overlap, "earlier": next_rarer_bucket}
    ).select(_MEMBER)
    return members.filter(
        similarity.is_reached(col("reach"), col("size"), col("reach"))
    )


def _link_by_pivots(
    scratch: ScratchSpace,
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare pivots with their bucket's members and remove them, repeating until no bucket can merge components.

    The first pivot is the set with the fewest rare shingles, as it is closest to the shared content (typically the
    original document). Later pivots come from the smallest components, since a bucket is done once only one remains.
    """
    size = col("size")
    max_overlap = col("reach")
    pivot_count = 1
    pivot_order = ["component_size", size - max_overlap, "size", "node"]
    edges = sets.select(col("node").alias("src"), col("node").alias("dst")).limit(0)
    members = members.withColumns({"component": col("node"), "component_size": lit(1)})
    while True:
        buckets = DuplicateKeys(
            scratch,
            members,
            ["bucket"],
            F.min("size").alias("least_size"),
            (F.min("component") != F.max("component")).alias("is_divided"),
            bool_or(similarity.is_reached(max_overlap, size, size)).alias("can_link"),
            having="is_divided AND can_link",
        )
        if not buckets.count:
            return edges.toDF("node", "component")
        candidates = buckets.join(members, salt="node").filter(
            similarity.is_reached(max_overlap, size, col("least_size"))
        )
        members = scratch.store(candidates.select(members.columns))
        pivots = scratch.store(
            first_n_per_group(members, ["bucket"], pivot_order, pivot_count)
        )

        members_with_pivots = buckets.join(
            members,
            salt="node",
            table=pivots.select("bucket", struct("*").alias("pivot")),
        )
        can_meet_threshold = similarity.is_reached(
            least(max_overlap, "pivot.reach"), size, col("pivot.size")
        )
        needs_comparison = expr(
            "component != pivot.component AND (earlier = pivot.earlier) IS NOT TRUE"
        )
        pairs = members_with_pivots.filter(
            can_meet_threshold & needs_comparison
        ).select(
            least("node", "pivot.node").alias("src"),
            greatest("node", "pivot.node").alias("dst"),
        )
        labels = compute_endpoint_components(
            edges.union(_confirmed(scratch, pairs.distinct(), sets, similarity))
        )
        edges = labels.toDF("src", "dst")

        remaining_members = members.select(_MEMBER).join(
            pivots, ["bucket", "node"], "left_anti"
        )
        labels_with_sizes = DuplicateKeys(scratch, labels, ["component"]).join(
            labels, salt="node"
        )
        members = remaining_members.join(labels_with_sizes, "node", "left").select(
            *remaining_members.columns,
            coalesce("component", "node").alias("component"),
            coalesce("members", lit(1)).alias("component_size"),
        )
        pivot_count = min(pivot_count * max(similarity.crowded, 2), _MOST_PIVOTS)


def _confirmed(
    scratch: ScratchSpace,
    pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the (``src``, ``dst``) pairs whose exact similarity meets the threshold. Skewed pivots are salted."""
    pairs, count = scratch.store_and_count(pairs)
    if not count:
        return pairs
    endpoints = DuplicateKeys(
        scratch, pairs.select(explode(array("src", "dst")).alias("node")), ["node"]
    )
    pairs_with_sets = pairs
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        candidate_sets = BitmapFilter(pairs.select(endpoint), count).caught(
            sets, "node"
        )
        endpoint_sets = candidate_sets.select(
            "node", struct("size", "shingles").alias(f"{endpoint}_set")
        )
        pairs_with_sets = endpoints.join(
            pairs_with_sets.withColumn("node", col(endpoint)),
            salt=other_endpoint,
            table=endpoint_sets,
        ).drop("node")
    overlap = F.size(array_intersect("src_set.shingles", "dst_set.shingles")).cast(
        "long"
    )
    meets_threshold = similarity.is_reached(
        overlap, col("src_set.size"), col("dst_set.size")
    )
    return pairs_with_sets.filter(meets_threshold).select("src", "dst")
