"""Tests for series operators against plain Python reference implementations, with and without range splitting."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from roadpulse import settings
from roadpulse.operators.pieces import SPLIT_ID_COLUMN, RangeSplits
from roadpulse.operators.series import KeyedSeries, RangeLookup
from tests.helpers import timestamp_at, make_df, make_session

KEYS, ORDER = ["key"], ["time", "id"]
SCHEMA = "time timestamp, id bigint, key string, value double"


class Point(NamedTuple):
    time: datetime
    id: int
    key: str
    value: float | None


@pytest.fixture(scope="module")
def points() -> list[Point]:
    """Two large series and some small ones; a third of all rows share one key and one instant."""
    rng = Random(3)
    keys = ["", "a", "m", "é"] + ["hot"] * 4 + ["warm"] * 9
    events = [
        (timestamp_at(rng.randrange(200)), rng.choice(keys)) for _ in range(800)
    ] + [(timestamp_at(90), "hot")] * 400
    ids = rng.sample(range(-(2**61), 2**61), len(events) - 2) + [-(2**63), 2**63 - 1]
    values = [None if rng.random() < 0.2 else rng.random() for _ in events]
    return [
        Point(time, row_id, key, value)
        for (time, key), row_id, value in zip(events, ids, values)
    ]


@pytest.fixture(scope="module", params=["spark", "splitting"])
def series(request, points) -> KeyedSeries:
    return KeyedSeries(
        make_df(request.getfixturevalue(request.param), points, SCHEMA), KEYS, ORDER
    )


def iter_points_with_context(points: list[Point]):
    """Yield (preceding points, point, following points) for each point within its series."""
    for key in {point.key for point in points}:
        ordered = sorted(point for point in points if point.key == key)
        yield from (
            (ordered[:i], point, ordered[i + 1 :]) for i, point in enumerate(ordered)
        )


def collect_by_id(series: KeyedSeries, *columns: str) -> dict[int, tuple]:
    rows = series.rows.select("id", *columns).collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: row[1:] for row in rows}


def find_nearest_value(
    point: Point, candidates: list[Point], lookup: RangeLookup
) -> float | None:
    values = (
        other.value
        for other in candidates
        if lookup.near <= abs(other.time - point.time) <= lookup.far
    )
    return next((value for value in values if value is not None), None)


def test_points_are_split_only_when_configured(spark, splitting, points):
    assert RangeSplits(make_df(spark, points, SCHEMA), KEYS, ORDER).cut_count == 0
    assert RangeSplits(make_df(splitting, points, SCHEMA), KEYS, ORDER).cut_count >= 8


def test_lags(series, points):
    expected = {
        point.id: tuple(
            before[-offset].value if len(before) >= offset else None
            for offset in (1, 3)
        )
        for before, point, _ in iter_points_with_context(points)
    }
    assert (
        collect_by_id(
            series.with_lags(one=("value", 1), three=("value", 3)), "one", "three"
        )
        == expected
    )


def test_max_over_preceding_rows(series, points):
    expected = {
        point.id: (
            max(
                (other.value for other in before if other.value is not None),
                default=None,
            ),
        )
        for before, point, _ in iter_points_with_context(points)
    }
    assert (
        collect_by_id(series.with_earlier_max("record", "value"), "record") == expected
    )


def test_position_and_series_size(series, points):
    expected = {
        point.id: (len(before) + 1, len(before + after) + 1)
        for before, point, after in iter_points_with_context(points)
    }
    assert collect_by_id(series.with_position(), "position", "series_size") == expected


@pytest.mark.parametrize("ahead", [False, True])
def test_range_lookup_returns_nearest_non_null_value(series, points, ahead):
    lookups = {
        "soon": RangeLookup(timedelta.resolution, timedelta(minutes=2), "value"),
        "late": RangeLookup(timedelta(minutes=30), timedelta(minutes=35), "value"),
    }
    expected = {
        point.id: tuple(
            find_nearest_value(point, after if ahead else before[::-1], lookup)
            for lookup in lookups.values()
        )
        for before, point, after in iter_points_with_context(points)
    }
    actual = (
        series.with_earliest_after(**lookups)
        if ahead
        else series.with_latest_before(**lookups)
    )
    assert collect_by_id(actual, *lookups) == expected


def test_operators_can_be_chained(series):
    lookup = RangeLookup(timedelta(minutes=5), timedelta(minutes=10), "value")
    lags = series.with_lags(lag=("value", 1))
    lookahead = series.with_earliest_after(later=lookup)
    chained = lags.with_earliest_after(later=lookup)
    assert chained.rows.columns == [*series.rows.columns, "lag", "later"]
    assert (collect_by_id(chained, "lag"), collect_by_id(chained, "later")) == (
        collect_by_id(lags, "lag"),
        collect_by_id(lookahead, "later"),
    )


def test_rejects_lag_beyond_declared_lookback(series):
    with pytest.raises(ValueError, match="lookback"):
        series.with_lags(distant=("value", 100))


def test_rows_with_same_key_and_timestamp_are_split_evenly(spark):
    session = make_session(
        spark,
        {settings.MIN_SPLIT_ROWS.key: "500", "spark.sql.shuffle.partitions": "16"},
    )
    df = session.range(120_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS key", "timestamp_seconds(0) AS time"
    )
    split_sizes_df = (
        RangeSplits(df, KEYS, ORDER)
        .numbered(df)
        .groupBy("key", SPLIT_ID_COLUMN)
        .count()
    )
    total_rows, max_split_rows = split_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 120_000
    assert max_split_rows < total_rows / 16 / 2
