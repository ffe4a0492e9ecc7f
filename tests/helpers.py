"""Helpers for building small test inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadpulse.plans.catalog import QUERIES
from roadpulse.sources.dataset import SCHEMAS

# Late on a Sunday, so that small offsets cross the day, weekend and week boundaries at once.
START_TIME = datetime(2025, 12, 28, 22, 0, tzinfo=UTC)

_CONCURRENT_QUERIES = 6
_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is either a DDL string or the name of an input table."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_reading(
    reading_id: int,
    avenue: str | None,
    minutes: float | None,
    speed: float | None = 40.0,
) -> tuple:
    """Build a historical reading with a free-flow speed of 50."""
    return (
        reading_id,
        avenue,
        "10.0,20.0",
        None if minutes is None else timestamp_at(minutes),
        speed,
        50.0,
        1.0,
    )


def make_message(
    message_id: int,
    avenue: str | None,
    minutes: float,
    speed: float | None = 40.0,
    arrival: float | None = None,
) -> tuple:
    """Build a message with a free-flow speed of 50. The arrival time defaults to the event time."""
    payload = {
        "avenue": avenue,
        "coords": "10.0,20.0",
        "timestamp": timestamp_at(minutes).timestamp(),
        "current_speed": speed,
        "free_flow_speed": 50,
        "confidence": 1,
    }
    return (
        message_id,
        timestamp_at(minutes if arrival is None else arrival),
        json.dumps(payload).encode(),
    )


def make_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


@contextmanager
def side_by_side(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run queries concurrently, since a single query on small inputs leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(_CONCURRENT_QUERIES)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files under ``directory`` that are visible to readers."""
    relative_paths = (
        path.relative_to(directory) for path in Path(directory).rglob("*.parquet")
    )
    return {
        str(path)
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
