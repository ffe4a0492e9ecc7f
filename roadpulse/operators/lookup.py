"""Equi-joins for fact tables with potentially skewed join keys."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from roadpulse import settings
from roadpulse.operators.pieces import get_target_split_rows
from roadpulse.workspace import checkpoint, checkpoint_and_aggregate

_SHARD, _SHARDS = "_shard", "_shards"
_SCAN_PLAN_NODES = frozenset({"Filter", "Project", "SubqueryAlias", "Union"})


class LookupTable:
    """A lookup table that is checkpointed and sized once, then joined to any number of fact tables.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise both sides are shuffled, and
    hot keys whose output would exceed the target rows per task are salted across several tasks.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.keys = list(keys)
        row_bytes = octet_length(to_json(struct("*"))) + 8 * len(table.columns)
        self.table, (self.row_count, size_bytes) = checkpoint_and_aggregate(
            table, struct(count("*"), F.sum(row_bytes))
        )
        self.fits_broadcast = (size_bytes or 0) <= settings.get_broadcast_threshold(
            table.sparkSession
        )

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if it fits. Use for plain joins on keys known not to be skewed."""
        return broadcast(self.table) if self.fits_broadcast else self.table

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to the table. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.fits_broadcast:
            return facts.join(self.hinted, self.keys, how)
        # The facts are read twice, first only for their keys. That is cheap for a scan; checkpoint anything else.
        facts = (
            facts
            if _is_scan(facts._jdf.queryExecution().withCachedData())
            else checkpoint(facts)
        )
        hot_keys = broadcast(self._hot_keys(facts))
        num_shards = coalesce(_SHARDS, lit(1))
        # Use a deterministic salt so that a row goes to the same partition when its stage is retried.
        salt = pmod(xxhash64(*facts.columns), num_shards)
        salted = facts.join(hot_keys, self.keys, "left").withColumn(_SHARD, salt)
        replicated = self.table.join(hot_keys, self.keys, "left").withColumn(
            _SHARD, explode(sequence(lit(0), num_shards - 1))
        )
        return (
            salted.drop(_SHARDS)
            .join(replicated.drop(_SHARDS), [*self.keys, _SHARD], how)
            .drop(_SHARD)
        )

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return the keys to salt and their shard counts. Fewer than ``MAX_SPLITS`` keys can be large enough."""
        fact_counts = facts.groupBy(*self.keys).agg(count("*").alias("_facts"))
        match_counts = self.table.groupBy(*self.keys).agg(
            count("*").cast("double").alias("_matches")
        )
        output_rows = col("_facts") * coalesce("_matches", lit(1.0))
        counts, total_rows = checkpoint_and_aggregate(
            fact_counts.join(match_counts, self.keys, "left"), F.sum(output_rows)
        )
        num_shards = least(
            ceil(
                output_rows / get_target_split_rows(facts.sparkSession, total_rows or 0)
            ),
            "_facts",
        )
        return checkpoint(
            counts.select(*self.keys, num_shards.alias(_SHARDS)).filter(
                col(_SHARDS) > 1
            )
        )


def lookup_join(
    facts: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table, *keys).join(facts, how)


def _is_scan(plan: JavaObject) -> bool:
    """Return whether a logical plan contains only scans, filters, projections and unions."""
    children = plan.children()
    is_cheap = children.isEmpty() or plan.nodeName() in _SCAN_PLAN_NODES
    return is_cheap and all(_is_scan(children.apply(i)) for i in range(children.size()))
