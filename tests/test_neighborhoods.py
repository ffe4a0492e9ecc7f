"""Tests for neighbourhood features against a sequential reference implementation."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from roadpulse import settings
from roadpulse.analytics.neighbors import NeighborFeatureBuilder, find_reachable_avenues
from roadpulse.operators import asof
from tests.brute_force import compute_shortest_path_costs
from tests.helpers import timestamp_at, make_df, make_session

SCHEMA = (
    "event_time timestamp, reading_id bigint, avenue string, congestion_index double"
)
FEATURES = (
    "lag1",
    "lag2",
    "lag3",
    "neighbor_congestion",
    "worst_congestion",
    "avenues_seen",
    "neighbor_2hop",
)
AVENUES = ["", "é", *"abcdefghijklmn"]


def generate_links(rng: Random) -> list[tuple]:
    hub_links = [("a", avenue) for avenue in AVENUES] + [
        (avenue, "b") for avenue in AVENUES[::2]
    ]
    return hub_links + [
        tuple(rng.choices([*AVENUES, "silent", None], k=2)) for _ in range(25)
    ]


def generate_readings(rng: Random) -> list[tuple]:
    """Generate skewed readings: a third are on the hub, one avenue stops reporting early, and one has no links."""
    events = [
        (rng.randrange(60), rng.choice([*AVENUES[:-1], "unlinked"])) for _ in range(700)
    ]
    events += [(30, "a")] * 350 + [(0, AVENUES[-1])] * 2
    ids = rng.sample(range(-(10**6), 10**6), len(events))
    return [
        (timestamp_at(minute), row_id, avenue, rng.uniform(-20, 100))
        for (minute, avenue), row_id in zip(events, ids)
    ]


def compute_hop_distances(
    avenue: str, links: list[tuple], max_hops: int
) -> dict[str, float]:
    return compute_shortest_path_costs(
        [(src, dst, 1) for src, dst in links if None not in (src, dst)],
        avenue,
        max_hops,
    )


def compute_expected_features(
    readings: list[tuple], links: list[tuple]
) -> dict[int, tuple]:
    history, features = defaultdict(list), {}
    for _, reading_id, avenue, congestion in sorted(readings):
        lags = (history[avenue][::-1] + [0.0] * 3)[:3]
        neighbor_hops = {
            neighbor: hops
            for neighbor, hops in compute_hop_distances(avenue, links, 2).items()
            if hops and history[neighbor]
        }
        values = [lags[0], *(history[neighbor][-1] for neighbor in neighbor_hops)]
        two_hop_values = [
            history[neighbor][-1]
            for neighbor, hops in neighbor_hops.items()
            if hops == 2
        ]
        features[reading_id] = (
            *lags,
            fmean(values),
            max(values),
            len(values),
            fmean(two_hop_values or [0.0]),
        )
        history[avenue].append(congestion)
    return features


def assert_features(actual_df, expected: dict[int, tuple]) -> None:
    rows = actual_df.select("reading_id", *FEATURES).collect()
    assert sorted(row.reading_id for row in rows) == sorted(expected)
    for row in rows:
        assert row[1:] == pytest.approx(expected[row.reading_id], abs=1e-10)


@pytest.mark.parametrize(
    ("piece_rows", "block_pairs"),
    [(10**6, 10**6), (8, 10**6), (10**6, 40), (8, 15)],
    ids=["one task", "spans of time", "blocks and chunks", "all at once"],
)
def test_features_are_independent_of_partitioning(spark, piece_rows, block_pairs):
    config = {
        settings.MIN_SPLIT_ROWS.key: str(piece_rows),
        settings.BLOCK_PAIRS.key: str(block_pairs),
    }
    session = make_session(spark, config)
    rng = Random(piece_rows + block_pairs)
    links = generate_links(rng)
    readings = generate_readings(rng)
    features_df = NeighborFeatureBuilder(
        make_df(session, links, "avenue_links")
    ).describe(make_df(session, readings, SCHEMA))
    assert (features_df.rdd.getNumPartitions() == 1) == (piece_rows == block_pairs)
    assert_features(features_df, compute_expected_features(readings, links))


def test_historical_readings_affect_features_but_are_not_emitted(splitting):
    rng = Random(1)
    links = generate_links(rng)
    readings = sorted(generate_readings(rng))
    history = readings[:500]
    new_readings = readings[500:]
    builder = NeighborFeatureBuilder(make_df(splitting, links, "avenue_links"))
    expected = compute_expected_features(readings, links)
    features_df = builder.describe(
        make_df(splitting, new_readings, SCHEMA), make_df(splitting, history, SCHEMA)
    )
    assert_features(
        features_df,
        {reading_id: expected[reading_id] for _, reading_id, _, _ in new_readings},
    )


def test_features_with_no_links(spark):
    readings = generate_readings(Random(2))
    features_df = NeighborFeatureBuilder(make_df(spark, [], "avenue_links")).describe(
        make_df(spark, readings, SCHEMA)
    )
    assert_features(features_df, compute_expected_features(readings, []))


def test_linked_avenues_share_a_block_to_limit_replication(spark):
    session = make_session(spark, {settings.BLOCK_PAIRS.key: "200"})
    links = [
        (f"{town}-{n}", f"{town}-{(n + step) % 8}")
        for town in range(50)
        for n in range(8)
        for step in (1, 2)
    ]
    avenues_df = make_df(
        session, {(src,) for src, _ in links}, "avenue string"
    ).withColumn("_asks", lit(True))
    assignments_df = NeighborFeatureBuilder(
        make_df(session, links, "avenue_links")
    )._graph._filed_by_block(avenues_df)
    assert assignments_df.select("_block").distinct().count() == 8
    assert assignments_df.count() < 1.15 * avenues_df.count()


def test_skewed_avenue_is_spread_across_partitions(splitting):
    skewed_df = splitting.range(20_000).selectExpr(
        "timestamp_seconds(0) AS event_time",
        "id AS reading_id",
        "'a' AS avenue",
        "1D AS congestion_index",
    )
    features_df = NeighborFeatureBuilder(
        make_df(splitting, [("a", "b")], "avenue_links")
    ).describe(skewed_df)
    partition_sizes = [
        row["count"]
        for row in features_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 4


@pytest.mark.parametrize("hops", [1, 3])
def test_reachable_avenues_respect_hop_limit(spark, hops):
    links = generate_links(Random(hops))
    avenues = {endpoint for link in links for endpoint in link} - {None}
    expected = [
        (avenue, *entry)
        for avenue in avenues
        for entry in compute_hop_distances(avenue, links, hops).items()
    ]
    assert sorted(
        find_reachable_avenues(make_df(spark, links, "avenue_links"), hops).collect()
    ) == sorted(expected)


def create_ring_network(spark, num_avenues: int, num_readings: int):
    """Return links forming a directed ring of avenues, and readings assigned to them round-robin."""
    links_df = spark.range(num_avenues).selectExpr(
        "string(id) AS src", f"string((id + 1) % {num_avenues}) AS dst"
    )
    columns = (
        "timestamp_seconds(id) AS event_time",
        "id AS reading_id",
        f"string(id % {num_avenues}) AS avenue",
    )
    return links_df, spark.range(num_readings).selectExpr(
        *columns, "double(id) AS congestion_index"
    )


def test_long_time_span_uses_bounded_memory(spark, monkeypatch):
    peak_bytes = spark.sparkContext.accumulator(0)
    original_answer_span = asof._answer_span

    def track_peak_memory(*args):
        tracemalloc.start()
        yield from original_answer_span(*args)
        peak_bytes.add(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()

    monkeypatch.setattr(asof, "_answer_span", track_peak_memory)
    links_df, readings_df = create_ring_network(
        make_session(spark, {settings.MIN_SPLIT_ROWS.key: "1000000"}), 1_000, 400_000
    )
    features_df = NeighborFeatureBuilder(links_df).describe(readings_df)
    assert (
        features_df.filter("lag3 = greatest(reading_id - 3000, 0)").count() == 400_000
    )
    assert 0 < peak_bytes.value < 25_000_000


def test_many_neighbor_pairs_do_not_force_a_single_partition(spark, monkeypatch):
    monkeypatch.setattr(asof, "_AMPLE_ROWS", 2_000)
    links_df, readings_df = create_ring_network(
        make_session(spark, {settings.MIN_SPLIT_ROWS.key: "8"}), 2_000, 20_000
    )
    features_df = (
        NeighborFeatureBuilder(links_df)
        .describe(readings_df)
        .filter("lag3 = greatest(reading_id - 6000, 0)")
    )
    partition_sizes = [
        row["count"]
        for row in features_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 4
