"""Tests that tables recover to the correct state when a write is interrupted at any step."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit
from roadpulse.sources.table import IdempotencyKey, Table
from roadpulse.sources.views import VersionedView
from tests.helpers import list_data_files, make_df
from tests.interruption import run_with_fault_injection

SCHEMA = "id bigint, day int"
FIRST = [(1, 1), (2, 2), (3, None)]
SECOND = [(4, 2), (5, 3)]


@pytest.mark.parametrize(
    ("partition_by", "apply"),
    [
        ((), Table.append),
        (("day",), Table.append),
        (
            ("day",),
            lambda table, df, idempotency_key: table.merge(
                df,
                lambda existing_df, new_df: existing_df.union(new_df),
                idempotency_key,
            ),
        ),
    ],
    ids=["append", "partitioned append", "merge"],
)
def test_write_is_idempotent_after_failure_at_any_step(
    spark, tmp_path, partition_by, apply
):
    def write_batch() -> None:
        apply(table, make_df(spark, SECOND, SCHEMA), IdempotencyKey("job", "1"))

    for steps in itertools.count():
        table = Table(str(tmp_path / str(steps)), SCHEMA, partition_by)
        table.append(make_df(spark, FIRST, SCHEMA), IdempotencyKey("job", "0"))
        finished = run_with_fault_injection(write_batch, steps)
        write_batch()
        assert sorted(table.read(spark).collect()) == FIRST + SECOND
        if finished:
            break
    assert steps >= 3


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(str(tmp_path / "nothing"), SCHEMA, ("day",)).read(spark)
    assert (df.columns, df.count()) == (["id", "day"], 0)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(str(tmp_path), SCHEMA, ("day",))
    table.overwrite(make_df(spark, FIRST, SCHEMA))
    files_before = list_data_files(tmp_path)
    table.merge(make_df(spark, SECOND, SCHEMA), lambda existing_df, new_df: new_df)
    assert sorted(table.read(spark).collect()) == [(1, 1), (3, None), *SECOND]
    assert [
        name.partition("/")[0] for name in files_before - list_data_files(tmp_path)
    ] == ["day=2"]


def test_replace_partitions_aborts_on_row_count_mismatch(spark, tmp_path):
    table = Table(str(tmp_path), SCHEMA, ("day",))
    table.overwrite(make_df(spark, FIRST, SCHEMA))
    with pytest.raises(RuntimeError, match="2 rows instead of 3"):
        table.replace_partitions(make_df(spark, SECOND, SCHEMA), expected_rows=3)
    assert sorted(table.recover(spark).read(spark).collect()) == FIRST


def test_view_publish_is_atomic_for_concurrent_readers(spark, tmp_path):
    view, versions = VersionedView(str(tmp_path)), []

    def publish(version: int) -> None:
        view.publish(
            spark.range(0, 6, numPartitions=3).select(lit(version).alias("version"))
        )

    publish(0)
    assert not run_with_fault_injection(lambda: publish(-1), steps=0)
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(publish, version) for version in range(1, 25)]
        while not futures[-1].done():
            (version,), *other_rows = view.read(spark).collect()
            assert other_rows == [(version,)] * 5
            versions.append(version)
    assert versions == sorted(versions) and versions[0] >= 0
    assert view.read(spark).first().version == 24
