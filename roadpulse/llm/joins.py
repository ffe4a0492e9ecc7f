"""Join helpers that avoid shuffling text columns and mitigate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from roadpulse.operators.pieces import get_target_split_rows
from roadpulse.settings import Setting
from roadpulse.workspace import ScratchSpace

# Maximum number of narrow rows (a few numeric columns) to broadcast in order to avoid shuffling text.
BROADCAST_ROWS = Setting("spark.roadpulse.llm.broadcastRows", 2_000_000)


class DuplicateKeys:
    """A materialised ``table`` of duplicate keys, with their row counts (``members``) and other aggregates.

    ``having`` is an additional filter on the aggregated rows. Keys must not be null.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        df: DataFrame,
        keys: Sequence[str],
        *aggregates: Column,
        having: str = "true",
    ):
        self._keys = list(keys)
        groups = (
            df.groupBy(*keys)
            .agg(F.count("*").alias("members"), *aggregates)
            .filter("members > 1")
            .filter(having)
        )
        group_stats = struct(F.count("*"), F.sum("members"), F.max("members"))
        self.table, (self.count, total_rows, max_group_size) = (
            scratch.store_and_measure(groups, group_stats)
        )
        self.member_count = total_rows or 0
        self.largest = max_group_size or 0
        self._share = get_target_split_rows(df.sparkSession, self.member_count)

    def join(
        self,
        df: DataFrame,
        salt: str,
        how: str = "inner",
        table: DataFrame | None = None,
    ) -> DataFrame:
        """Join the source rows ``df`` to the duplicate-key table, or to another ``table`` with few rows per key.

        Hot keys, which exceed the target row count per task, are salted using the ``salt`` column. The target is
        a fixed fraction of ``member_count``, so the set of hot keys is bounded and safe to broadcast.
        """
        table = self.table if table is None else table
        if self.largest <= self._share:
            return df.join(table, self._keys, how)
        shards = ceil(col("members") / self._share).alias("_shards")
        hot_keys = broadcast(
            self.table.filter(col("members") > self._share).select(*self._keys, shards)
        )
        shards = coalesce("_shards", lit(1))
        salted = df.join(hot_keys, self._keys, "left").withColumn(
            "_shards", pmod(xxhash64(salt), shards)
        )
        replicated = table.join(hot_keys, self._keys, "left").withColumn(
            "_shards", explode(sequence(lit(0), shards - 1))
        )
        return salted.join(replicated, [*self._keys, "_shards"], how).drop("_shards")


class BitmapFilter:
    """A single-hash Bloom filter sized for about ``count`` keys, used to filter wide rows without a shuffle.

    It has no false negatives and a false positive rate of 1-2%. The bitmap is capped at ``BROADCAST_ROWS``
    64-bit words so it can always be broadcast; with more keys than that, the false positive rate increases.
    Keys may be null, but must have the same type on both sides.
    """

    def __init__(self, keys: DataFrame, count: int):
        self._words = min(count + 1, BROADCAST_ROWS.of(keys.sparkSession))
        word_index, bit_mask = self._place(keys.columns[0])
        self._bitmap = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )

    def caught(self, df: DataFrame, key: str) -> DataFrame:
        return self._join(df, key, "left_semi")

    def missed(self, df: DataFrame, key: str) -> DataFrame:
        return self._join(df, key, "left_anti")

    def _place(self, key: str) -> tuple[Column, Column]:
        index = pmod(xxhash64(key), lit(64 * self._words))
        return shiftright(index, 6), call_function(
            "shiftleft", lit(1).cast("long"), (index % 64).cast("int")
        )

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        word_index, bit_mask = self._place(key)
        is_bit_set = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(bit_mask) != 0
        )
        return df.join(broadcast(self._bitmap), is_bit_set, how)
