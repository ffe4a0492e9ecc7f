from __future__ import annotations

import math
from datetime import timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from roadpulse import settings
from roadpulse.operators.lookup import LookupTable
from roadpulse.operators.ranking import (
    add_global_row_number,
    compute_timestamp_quantile,
)
from tests.comparison import assert_same_rows
from tests.helpers import timestamp_at, make_df, make_session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_lookup_join_matches_standard_join(request, session, how):
    spark = request.getfixturevalue(session)
    keys = ["hot"] * 90 + ["hot and unknown"] * 60 + [None] * 40 + list("abcdef")
    fact_df = make_df(
        spark, [(key, i % 50) for i, key in enumerate(keys)], "key string, fact bigint"
    )
    dim_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)],
        "key string, value bigint",
    )
    lookup = LookupTable(dim_df, "key")
    assert (lookup.row_count, lookup.fits_broadcast) == (5, session == "spark")
    assert_same_rows(lookup.join(fact_df, how), fact_df.join(dim_df, "key", how))


def test_broadcast_threshold_is_compared_with_size_in_bytes(spark):
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"})
    assert settings.get_broadcast_threshold(session) == 2_048
    assert LookupTable(make_df(session, [("x",)], "key string"), "key").fits_broadcast
    assert not LookupTable(
        make_df(session, [("x" * 3_000,)], "key string"), "key"
    ).fits_broadcast


def test_skewed_join_key_is_spread_across_partitions(spark):
    config = {
        settings.MIN_SPLIT_ROWS.key: "8",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = make_session(spark, config)
    fact_df = session.range(4_000).selectExpr("id", "id * 0 AS key")
    joined_df = LookupTable(make_df(session, [(0,)], "key bigint"), "key").join(fact_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000
    assert max(partition_sizes) < 2_000


def test_global_row_number_spans_partitions(spark):
    session = make_session(spark, {"spark.sql.adaptive.enabled": "false"})
    numbered_df = add_global_row_number(session.range(1_000), [desc("id")], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {n: 1_000 - n for n in range(1_000)}


@pytest.mark.parametrize("spread_micros", [1, 700, 10**6, 10**12])
@pytest.mark.parametrize("count", [1, 5, 203])
def test_timestamp_quantile_is_exact(spark, count, spread_micros):
    rng = Random(count)
    timestamps = [
        timestamp_at(0) + timedelta(microseconds=rng.randrange(spread_micros))
        for _ in range(count)
    ]
    df = make_df(spark, zip([*timestamps, None]), "time timestamp")
    actual = (
        df.select(compute_timestamp_quantile(df, "time", Fraction(4, 5)))
        .toArrow()[0][0]
        .as_py()
    )
    assert actual == sorted(timestamps)[math.ceil(Fraction(4, 5) * count) - 1]
