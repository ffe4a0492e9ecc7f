"""Fault injection helpers for crash recovery tests."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.sources.files import Files
from roadpulse.streaming.runtime import await_all_queries


class PowerCut(Exception):
    pass


def run_with_fault_injection(update_table: Callable[[], object], steps: int) -> bool:
    """Run a table update, crashing if it exceeds ``steps`` touches, renames or deletes. Return whether it completed."""
    call_counter = itertools.count()

    def inject_fault(operation: Callable) -> Callable:
        def wrapper(*args):
            if next(call_counter) >= steps:
                raise PowerCut
            return operation(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("touch", "rename", "discard_own"):
            patch.setattr(Files, name, inject_fault(getattr(Files, name)))
        try:
            update_table()
        except PowerCut:
            return False
    return True


@contextmanager
def crashing_before_each_commit() -> Iterator[None]:
    """Fail each micro-batch once, after all its writes but before Spark commits it."""
    crashed_batches = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(
        writer: DataStreamWriter, process: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_and_crash(batch_df: DataFrame, batch_id: int) -> None:
            process(batch_df, batch_id)
            batch_key = (
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            )
            if batch_key not in crashed_batches:
                crashed_batches.add(batch_key)
                raise PowerCut

        return original_foreach_batch(writer, process_and_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        yield


def run_until_caught_up(start_query: Callable[[], StreamingQuery]) -> int:
    """Run a query to completion, restarting after each ``PowerCut``, and return the number of attempts."""
    for attempt in itertools.count(1):
        try:
            await_all_queries(start_query())
            return attempt
        except StreamingQueryException as error:
            if PowerCut.__name__ not in str(error):
                raise
