"""Small materialized views that are replaced atomically and support concurrent readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.files import Files

# A reader must finish within _VERSION_SLOTS - 1 refreshes, after which its version is overwritten.
_VERSION_SLOTS = 16
_VERSION_MARKER_PREFIX = "_version-"


@dataclass(frozen=True)
class VersionedView:
    """A view that rotates through numbered Parquet directories. The highest ``_version-<n>`` marker is current.

    The marker is written last and the current directory is never modified, so a view is never missing or partial.
    """

    path: str

    def exists(self, spark: SparkSession) -> bool:
        return self._version(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        version = self._version(spark)
        if version is None:
            raise FileNotFoundError(f"No view has been published at {self.path}")
        return spark.read.parquet(self._folder(version))

    def publish(self, df: DataFrame) -> None:
        spark = df.sparkSession
        version = (self._version(spark) or 0) + 1
        df.write.mode("overwrite").parquet(self._folder(version))
        Files(spark, self.path).touch(
            f"{self._folder(version)}/{_VERSION_MARKER_PREFIX}{version}"
        )

    def _version(self, spark: SparkSession) -> int | None:
        markers = Files(spark, self.path).matching(
            f"{self.path}/*/{_VERSION_MARKER_PREFIX}*"
        )
        return max(
            (int(marker.removeprefix(_VERSION_MARKER_PREFIX)) for marker in markers),
            default=None,
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version % _VERSION_SLOTS}"
