"""URL allowlists and blocklists, applied as sort-merge range joins. Neither URLs nor rules need to fit in memory.

Strings that share a prefix form a contiguous range in sort order, and any two such ranges are nested or disjoint.
A single scan over rules and URLs sorted together can therefore find all matches using a stack of active prefixes.
Reversing a host's labels makes it a prefix of its subdomains. The first pass finds the rule hosts that match each
URL, and the second finds the longest matching rule path for each of those hosts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    length,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    replace,
    reverse,
    spark_partition_id,
    split,
    struct,
    translate,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadpulse.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MATCHES_ARROW_TYPE = pa.list_(pa.struct({"key": pa.string(), "value": pa.string()}))
_MATCHES_DDL = "matches array<struct<key: string, value: string>>"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if the URL's
    path starts with the rule's path. The longest rule takes precedence, with ties broken by the longer host. Hosts
    are ASCII-lowercased and otherwise compared verbatim, including ports.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host or verdict are ignored, and
    rules without a path match all paths. Conflicting verdicts for the same rule resolve to block. Duplicate rows and
    rows with a null id are preserved. With no rules, every verdict is ``default``; empty ``pages`` returns no rows.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules = rules.filter("host != '' AND verdict IS NOT NULL")
    host, path = (
        regexp_extract(coalesce(url_column, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    url = struct(
        col(id_column).alias("id"), _ascii_lower(host).alias("host"), path.alias("path")
    )

    urls = pages.select(url.alias("probe")).withColumn(
        "key", _reversed_host_key(col("probe.host"))
    )
    host_matches = match_prefixes(
        urls,
        rules.select(
            _reversed_host_key(col("host")).alias("key"), col("host").alias("value")
        ),
    )
    # The outer explode keeps URLs with no matching host, so counting rows with place = 0 gives each URL's row count.
    exploded_df = host_matches.select(
        "probe.*", posexplode_outer("matches.value").alias("place", "listed")
    )
    exploded_df = exploded_df.fillna({"place": 0, "listed": ""})
    # Hosts and paths never contain a question mark, so it is a safe separator for the join key.
    probes = exploded_df.select(
        struct("*").alias("probe"), concat_ws("?", "listed", "path").alias("key")
    )
    path_prefixes = rules.select(
        concat_ws("?", "host", "path").alias("key"), col("verdict").alias("value")
    )
    path_matches = match_prefixes(probes, path_prefixes).select(
        "probe.*", try_element_at("matches", lit(-1)).alias("fit")
    )

    precedence = struct(length("fit.key"), length("listed"))
    best_matches = path_matches.groupBy("id", "host", "path").agg(
        max_by("fit", precedence).alias("fit"),
        count_if(col("place") == 0).cast("int").alias("repeats"),
    )
    return best_matches.withColumn(
        "repeat", explode(array_repeat(lit(0), "repeats"))
    ).select(
        col("id").alias(id_column),
        "host",
        "path",
        replace("fit.key", lit("?")).alias("rule"),
        coalesce("fit.value", lit(default)).alias("verdict"),
    )


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``probe`` with ``matches``: the (``key``, ``value``) of every prefix of its ``key``, shortest first.

    Duplicate prefixes keep the maximum value. Equal keys are salted so that they can span several partitions. Each
    partition needs the prefixes that are active at its start. These are derived from the final stacks of the
    preceding partitions, with one stack per partition collected to the driver.
    """
    unique_prefixes = prefixes.groupBy("key").agg(F.max("value").alias("value"))
    combined_df = unique_prefixes.unionByName(
        probes, allowMissingColumns=True
    ).withColumn("is_probe", col("probe").isNotNull())
    partitioned_df = combined_df.repartitionByRange(
        "key", "is_probe", xxhash64("probe")
    )
    sorted_df = checkpoint(
        partitioned_df.sortWithinPartitions("key", "is_probe").withColumn(
            "part", spark_partition_id()
        )
    )

    def compute_final_stack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stack = []
        for batch in batches:
            for partition_id, key, value in zip(*batch.to_pydict().values()):
                _pop_unmatched_prefixes(stack, key).append((key, value))
        if stack:
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "matches": pa.array([stack], _MATCHES_ARROW_TYPE),
                }
            )

    sorted_prefixes = sorted_df.filter("NOT is_probe").select("part", "key", "value")
    final_stacks = sorted_prefixes.mapInArrow(
        compute_final_stack, f"part long, {_MATCHES_DDL}"
    )
    cumulative_stacks, stack = {-1: []}, []
    for partition_id, partition_stack in sorted(final_stacks.collect()):
        for key, value in partition_stack:
            _pop_unmatched_prefixes(stack, key).append((key, value))
        cumulative_stacks[partition_id] = list(stack)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            if stack is None:
                current_partition_id = batch["part"][0].as_py()
                stack = list(
                    cumulative_stacks[
                        max(i for i in cumulative_stacks if i < current_partition_id)
                    ]
                )
            matches = []
            for key, value, is_probe in zip(
                *batch.select(["key", "value", "is_probe"]).to_pydict().values()
            ):
                if is_probe:
                    matches.append(list(_pop_unmatched_prefixes(stack, key)))
                else:
                    _pop_unmatched_prefixes(stack, key).append((key, value))
            columns = {
                "probe": batch["probe"].filter(batch["is_probe"]),
                "matches": pa.array(matches, _MATCHES_ARROW_TYPE),
            }
            yield pa.record_batch(columns)

    return sorted_df.mapInArrow(
        match_partition,
        StructType([sorted_df.schema["probe"], *StructType.fromDDL(_MATCHES_DDL)]),
    )


def _pop_unmatched_prefixes(
    stack: list[tuple[str, str]], key: str
) -> list[tuple[str, str]]:
    """Pop entries that are not prefixes of ``key`` in place, and return the stack."""
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()
    return stack


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    """Map ``www.example.org`` to ``org.example.www.``; the trailing dot stops ``example`` matching ``examples``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
