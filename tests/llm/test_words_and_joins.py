"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from roadpulse.llm.joins import DuplicateKeys, BitmapFilter
from roadpulse.llm.words import hash_words, chunk_by_size, limit_arrow_batch_size
from roadpulse.workspace import ScratchSpace
from tests.helpers import make_session
from tests.llm.corpora import split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé\x00\x1f\u00a0 \n\x0b", max_size=60), min_size=2)
)
def test_hashes_match_iff_words_are_equal_ignoring_ascii_case(texts):
    actual = hash_words(pa.array(texts, pa.string())[1:])
    expected = [
        word.encode().lower() for text in texts[1:] for word in split_words(text)
    ]
    assert np.diff(actual.bounds).tolist() == [
        len(split_words(text)) for text in texts[1:]
    ]
    assert actual.lengths.tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_chunks_cover_all_items_and_isolate_oversized_items():
    assert list(chunk_by_size(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_arrow_batch_limit_applies_only_when_unset(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    for config, expected in (({}, "2m"), ({key: "9m"}, "9m")):
        limit_arrow_batch_size(session := make_session(spark, config))
        assert session.conf.get(key) == expected


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    is_member = "id IS NULL OR id % 10 = 0"
    bitmap_filter = BitmapFilter(df.filter(is_member), 2_000)
    matched_df = bitmap_filter.caught(df, "id")
    unmatched_df = bitmap_filter.missed(df, "id")
    assert unmatched_df.filter(is_member).isEmpty()
    assert 20_000 - unmatched_df.count() == matched_df.count() < 2_500


def test_skewed_join_key_is_salted_across_partitions(cramped):
    skewed_df = cramped.range(900).selectExpr("id", "if(id < 600, 0, id div 2) AS key")
    with ScratchSpace(cramped, "test") as scratch:
        joined_df = DuplicateKeys(
            scratch, skewed_df, ["key"], F.min("id").alias("first")
        ).join(skewed_df, salt="id")
        actual = joined_df.select(
            "id", "first", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, 0 if n < 600 else n - n % 2) for n in range(900)
    ]
    assert len({row.task for row in actual if row.first == 0}) > 2
