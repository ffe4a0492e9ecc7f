"""Multi-stage exact deduplication using only native Spark expressions.

Texts are duplicates if they match after removing ASCII whitespace. Candidates are narrowed by length and then by
prefix hash. Only texts that match another on both are re-read and hashed in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from roadpulse.llm.joins import DuplicateKeys, BitmapFilter
from roadpulse.llm.words import WHITE_SPACE, text_or_empty
from roadpulse.operators.ranking import first_n_per_group
from roadpulse.workspace import ScratchSpace, store


def content_digest(text_column: str) -> Column:
    """Return the SHA-256 hex digest of the text with whitespace removed."""
    return sha2(_strip_whitespace(text_column), 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = 256,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's id, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    The ``carried`` columns are passed through. Each group keeps the text with the most code points, breaking ties
    by smallest id (nulls last). Null, empty and blank texts are treated as equal. Repeated input rows each count
    towards ``group_size`` and produce identical output rows. Texts of any length are compared in full, and empty
    input returns an empty result.
    """
    row = struct(id_column, *carried).alias("row")
    texts = docs.select(
        row, col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    with ScratchSpace(docs.sparkSession, "exact-duplicates") as scratch:
        candidates = _find_duplicate_candidates(scratch, texts, prefix_chars)
        digest = unhex(content_digest("text")).alias("digest")
        sort_key = _dedup_sort_key().alias("precedence")
        hashed = scratch.store(
            candidates.caught(texts, "id").select("row", "id", sort_key, digest)
        )
        groups = DuplicateKeys(
            scratch, hashed, ["digest"], F.min("precedence").alias("first")
        )
        joined = groups.join(hashed, salt="id", how="left").select(
            "row", "id", "first", "members"
        )
        all_rows = joined.unionByName(
            candidates.missed(texts.drop("text"), "id"), allowMissingColumns=True
        )
        keep_id = when(col("members").isNull(), col("id")).otherwise(col("first.id"))
        doc_id, *passthrough = (
            col("row")[name].alias(name) for name in texts.schema["row"].dataType.names
        )
        result = all_rows.select(
            doc_id,
            keep_id.alias("keep_id"),
            coalesce("members", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("id")).alias("kept"),
            *passthrough,
        )
        return store(result, "exact-duplicates")


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = 256,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns. Repeated rows are returned once."""
    texts = docs.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    with ScratchSpace(docs.sparkSession, "exact-duplicates") as scratch:
        candidates = _find_duplicate_candidates(scratch, texts, prefix_chars)
    hashed = candidates.caught(texts, "id").select(
        "row",
        _dedup_sort_key().alias("precedence"),
        content_digest("text").alias("digest"),
    )
    deduplicated = first_n_per_group(hashed, ["digest"], ["precedence"], 1)
    return (
        candidates.missed(texts, "id")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _strip_whitespace(text_column: str) -> Column:
    return regexp_replace(text_or_empty(text_column), WHITE_SPACE, "")


def _dedup_sort_key() -> Column:
    """Build a sort key that puts the row to keep first. The text hash breaks ties between rows with the same id."""
    neg_length = -length("text")
    id_is_null = col("id").isNull()
    return struct(
        neg_length.alias("shortness"),
        id_is_null.alias("has_no_id"),
        "id",
        xxhash64("text").alias("hash"),
    )


def _find_duplicate_candidates(
    scratch: ScratchSpace, texts: DataFrame, prefix_chars: int
) -> BitmapFilter:
    """Build a bitmap filter over the ids of texts whose length and prefix hash both match another text."""
    stripped = texts.select("id", _strip_whitespace("text").alias("content"))
    prefix = xxhash64(substring("content", 1, prefix_chars))
    signatures = scratch.store(
        stripped.select(
            "id", octet_length("content").alias("length"), prefix.alias("prefix")
        )
    )
    same_length = scratch.store(
        DuplicateKeys(scratch, signatures, ["length"]).join(
            signatures, "id", "left_semi"
        )
    )
    prefix_groups = DuplicateKeys(scratch, same_length, ["length", "prefix"])
    candidate_ids = store(
        prefix_groups.join(same_length, "id", "left_semi").select("id"),
        "suspected-copies",
    )
    return BitmapFilter(candidate_ids, prefix_groups.member_count)
