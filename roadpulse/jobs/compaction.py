"""Compaction of the small files that frequent appends leave in a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnull, pmod, struct, xxhash64

from roadpulse.sources.table import Table
from roadpulse.workspace import checkpoint

# Smaller than the Parquet row group size, so that a compacted file is never split again when it is copied.
TARGET_FILE_BYTES = 96 * 2**20


def get_partition_file_stats(spark: SparkSession, table: Table) -> DataFrame:
    """Return the number of data ``files``, ``bytes`` and ``rows`` in each partition."""
    file_stats = (
        table.read_with_files(spark)
        .groupBy(*table.partition_by, "file_path", "file_size")
        .count()
    )
    return file_stats.groupBy(*table.partition_by).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact(
    spark: SparkSession, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite partitions that would fit in fewer files, and return the file statistics from before compaction.

    Old files are replaced only after the new ones are fully written and the row counts match.
    """
    partition_stats = checkpoint(get_partition_file_stats(spark, table.recover(spark)))
    # Struct equality treats null fields as equal, so the null-date partition also matches in the join.
    partition_key = struct(*table.partition_by).alias("_partition")
    target_file_count = ceil(col("bytes") / target_file_bytes)
    fragmented = partition_stats.filter(target_file_count < col("files")).select(
        partition_key, target_file_count.alias("_files"), "rows"
    )
    # Safe to collect to the driver: there is at most one row per date.
    plan = fragmented.toArrow()
    if not plan:
        return partition_stats

    df = table.read(spark)
    file_counts = plan["_files"].to_numpy()
    for column, values in zip(table.partition_by, plan["_partition"].flatten()):
        df = df.filter(col(column).isin(values.unique().to_pylist()) | isnull(column))
    file_offsets = spark.createDataFrame(
        plan.drop_columns("rows").append_column(
            "_first_file", [file_counts.cumsum() - file_counts]
        )
    )
    file_id = col("_first_file") + pmod(xxhash64(*df.columns), "_files")
    rows_to_compact = df.select("*", partition_key).join(file_offsets, "_partition")
    repartitioned = rows_to_compact.repartitionById(
        int(file_counts.sum()), file_id.cast("int")
    )
    table.replace_partitions(
        repartitioned.select(df.columns), sum(plan["rows"].to_pylist())
    )
    return partition_stats
