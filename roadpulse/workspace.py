"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from roadpulse.sources.files import Files


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="roadpulse-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a reliable checkpoint of it."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and evaluate ``agg_expr`` over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, agg_expr.alias("value")))
    return checkpointed_df, observation.get["value"]


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    return checkpoint_and_aggregate(df, count("*"))


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, giving Spark accurate size statistics.

    The files are deleted when the application exits.
    """
    return _materialize_to_parquet(
        df, f"{_create_temp_dir(df.sparkSession, prefix)}/rows"
    )


def _create_temp_dir(spark: SparkSession, prefix: str) -> str:
    temp_dir = new_folder(spark, prefix)
    fs = Files(spark, temp_dir)
    fs.make_folder(temp_dir)
    fs.discard_own_at_exit(temp_dir)
    return temp_dir


class ScratchSpace:
    """Temporary storage for an operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = new_folder(spark, prefix)
        self._files = Files(spark, self._folder)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._files.discard_own(self._folder)

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        return _materialize_to_parquet(
            df, f"{self._folder}/{next(self._numbers)}", **options
        )

    def store_and_measure(
        self, df: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, Any]:
        """Materialize ``df`` and evaluate ``agg_expr`` over it in the same pass."""
        observation = Observation()
        stored_df = self.store(df.observe(observation, agg_expr.alias("value")))
        return stored_df, observation.get["value"]

    def store_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        return self.store_and_measure(df, count("*"))


def _materialize_to_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LoopState:
    """State carried between loop iterations, stored in two alternating temporary directories.

    Unlike a checkpoint, a Parquet table has accurate size statistics. Every self-join squares Spark's
    size estimate for a checkpoint, until computing the estimate takes longer than the iteration itself.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = _create_temp_dir(spark, prefix)
        self._side = 0

    def save(self, df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
        """Overwrite the older of the two states with ``df``, evaluating ``agg_expr`` in the same pass."""
        self._side = 1 - self._side
        path = f"{self._folder}/{self._side}"
        observation = Observation()
        df.observe(observation, agg_expr.alias("value")).write.mode(
            "overwrite"
        ).parquet(path)
        return (
            df.sparkSession.read.schema(df.schema).parquet(path),
            observation.get["value"],
        )
