"""Plain Parquet tables with crash-safe, idempotent appends and partition overwrites.

Spark's built-in append duplicates rows on retry, and its partition overwrite loses data if it fails
midway. Each change is therefore staged first and recorded in a journal; the next writer commits any
pending change before starting its own. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, inline, lit, to_json
from pyspark.sql.types import ArrayType, StructType

from roadpulse.sources.files import Files
from roadpulse.workspace import checkpoint_and_aggregate

_APPEND = "append"
_REPLACE = "replace"
_DONE = "done"


class IdempotencyKey(NamedTuple):
    """Identifies a write so that it is applied exactly once across retries."""

    writer: str
    sequence: str


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared ``schema``, which includes the partition columns.

    With ``keeps_order``, a file stream, which sorts by modification time, reads the rows in append order.
    With ``keeps_layout``, rows are written without rebalancing, so each task should hold few table partitions.
    """

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    keeps_order: bool = False
    keeps_layout: bool = False

    @classmethod
    def found_at(
        cls, spark: SparkSession, path: str, partition_by: tuple[str, ...]
    ) -> Table:
        """Open an existing table, inferring the schema from its files."""
        return cls(path, spark.read.parquet(path).schema.toDDL(), partition_by)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        return self._scan(spark, self.path).select(self._columns)

    def read_with_files(self, spark: SparkSession) -> DataFrame:
        """Read the table with the ``file_path`` and ``file_size`` of each row's source file."""
        return self._scan(spark, self.path)

    def overwrite(self, df: DataFrame) -> None:
        self._writer(self._gathered(df)).parquet(self.path)

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append rows without modifying existing files."""
        self._apply(_APPEND, self._gathered(df), idempotency_key)

    def append_missing(self, df: DataFrame, key: str) -> None:
        """Append the rows whose unique ``key`` is not already in the table."""
        self.append(
            df.join(
                self.recover(df.sparkSession).read(df.sparkSession), key, "left_anti"
            )
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing rows, updates)``."""
        self._apply(
            _REPLACE,
            self._gathered(merge_fn(*self.beside_stored(updates))),
            idempotency_key,
        )

    def beside_stored(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the affected partitions' existing rows and ``updates``, checkpointed to avoid recomputation."""
        (column,) = self.partition_by
        spark = updates.sparkSession
        partition = col(column).cast("string")
        updates, partitions_json = checkpoint_and_aggregate(
            updates, to_json(collect_set(partition))
        )
        return (
            self.recover(spark)
            .read(spark)
            .filter(partition.isin(json.loads(partitions_json))),
            updates,
        )

    def replace_partitions(self, df: DataFrame, expected_rows: int) -> None:
        """Overwrite the partitions present in ``df``, without rebalancing, after validating the row count."""
        self._apply(_REPLACE, df, None, expected_rows)

    def recover(self, spark: SparkSession) -> Table:
        """Commit any write that was interrupted after staging."""
        fs = Files(spark, self.path)
        for entry in fs.names(self._journal):
            writer, sequence, action = entry.split(".")
            if action != _DONE:
                self._publish(spark, fs, action, IdempotencyKey(writer, sequence))
        return self

    def _apply(
        self,
        action: str,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None,
        expected_rows: int | None = None,
    ) -> None:
        spark = df.sparkSession
        self.recover(spark)
        fs = Files(spark, self.path)
        idempotency_key = idempotency_key or IdempotencyKey("batch", uuid.uuid4().hex)
        if fs.exists(self._entry(idempotency_key, _DONE)):
            return
        staging_dir = self._staging(idempotency_key)
        # Stage an unpartitioned append as a single directory so that consumers see it atomically.
        output_dir = (
            staging_dir
            if self.partition_by
            else f"{staging_dir}/change={'-'.join(idempotency_key)}"
        )
        self._writer(df).parquet(output_dir)
        if self.keeps_order:
            fs.stamp_in_order(output_dir)
        if (
            expected_rows is not None
            and (row_count := self._scan(spark, staging_dir).count()) != expected_rows
        ):
            raise RuntimeError(
                f"{staging_dir} holds {row_count} rows instead of {expected_rows}; nothing was replaced"
            )
        self._note(fs, action, idempotency_key)
        self._publish(spark, fs, action, idempotency_key)
        fs.discard_own(staging_dir)

    def _note(self, fs: Files, action: str, idempotency_key: IdempotencyKey) -> None:
        """Journal a pending write. Each writer has one entry, an empty file renamed on every state transition."""
        for entry in fs.names(self._journal):
            if entry.startswith(f"{idempotency_key.writer}."):
                fs.rename(
                    f"{self._journal}/{entry}", self._entry(idempotency_key, action)
                )
                return
        fs.touch(self._entry(idempotency_key, action))

    def _publish(
        self,
        spark: SparkSession,
        fs: Files,
        action: str,
        idempotency_key: IdempotencyKey,
    ) -> None:
        if action == _APPEND:
            fs.move_data(self._staging(idempotency_key), self.path)
        else:
            staged = self._scan(spark, self._staging(idempotency_key)).select(
                self._columns
            )
            self._writer(staged).option("partitionOverwriteMode", "dynamic").parquet(
                self.path
            )
        fs.rename(
            self._entry(idempotency_key, action), self._entry(idempotency_key, _DONE)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files; unlike ``repartition``, this also splits skewed partitions."""
        df = df.select(self._columns)
        return (
            df.hint("rebalance", *self.partition_by)
            if self.partition_by and not self.keeps_layout
            else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        return writer.partitionBy(*self.partition_by)

    def _scan(self, spark: SparkSession, path: str) -> DataFrame:
        if not Files(spark, path).exists(path):
            return create_empty_df(
                spark, f"{self.schema}, file_path string, file_size bigint"
            )
        reader = spark.read.schema(self.schema).option(
            "recursiveFileLookup", not self.partition_by
        )
        return reader.parquet(path).select(
            *self._columns, "_metadata.file_path", "_metadata.file_size"
        )

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    def _entry(self, idempotency_key: IdempotencyKey, state: str) -> str:
        return f"{self._journal}/{idempotency_key.writer}.{idempotency_key.sequence}.{state}"

    def _staging(self, idempotency_key: IdempotencyKey) -> str:
        return f"{self.path}/_staging/{'-'.join(idempotency_key)}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(ArrayType(StructType.fromDDL(schema)))))
        .limit(0)
    )
