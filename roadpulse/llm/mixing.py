"""Mix sources by weight, matching token targets exactly where possible.

Each source gets a token target based on its weight and is repeated for as many full epochs as fit. The remainder is
sampled: documents are stratified by exact length, a bounded knapsack sets a quota for each stratum, and the documents
with the lowest seeded hashes (``draw``) get one extra copy. Only lengths and hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm.joins import BROADCAST_ROWS
from roadpulse.operators.lookup import lookup_join
from roadpulse.workspace import ScratchSpace, store

_STRATUM_COLUMNS = ["source", "size"]
# Number of leading hash bits used to split each stratum into buckets (``lane``) for ranking.
_BUCKET_BITS = 12
# Tokens of each source's budget reserved for the knapsack; the rest is allocated proportionally.
_KNAPSACK_TOKENS = 1 << 14


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    size: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is a document's token count, and ``budget`` is the total for the mix, defaulting to the corpus size.
    For each source, ``size * copies`` sums to the closest total to its target that the knapsack finds. No document
    has more than ``max_epochs`` copies. Sampling depends on ``seed`` and the ids, not on partitioning.

    Null is treated as a regular source, and sources without a weight get no copies. Null and negative sizes count
    as 0; these documents are only included in full epochs. Rows with the same source, length and id (including null)
    are sampled together, which may exceed the target. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        struct("*").alias("row"),
        array(col(source_column).cast("string")).alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), id_column).alias("draw"),
    )
    with ScratchSpace(spark, "mixing") as scratch:
        hashes = scratch.store(
            rows.select(
                *_STRATUM_COLUMNS,
                "draw",
                shiftright("draw", 64 - _BUCKET_BITS).alias("lane"),
            )
        )
        bucket_counts = scratch.store(
            hashes.groupBy(*_STRATUM_COLUMNS, "lane").agg(
                F.count("*").alias("documents")
            )
        )
        token_totals = bucket_counts.groupBy(col("source")[0]).agg(
            F.sum(col("size") * col("documents"))
        )
        source_sizes = dict(token_totals.collect())
        quotas = scratch.store(
            _compute_quotas(
                bucket_counts,
                compute_source_targets(source_sizes, weights, budget, max_epochs),
                seed,
            )
        )
        sampling_rules = store(
            quotas.join(
                _compute_sampling_cutoffs(hashes, bucket_counts, quotas),
                _STRATUM_COLUMNS,
                "left",
            ),
            "mixing-rules",
        )
    if sampling_rules.count() <= BROADCAST_ROWS.of(spark):
        joined = rows.join(broadcast(sampling_rules), _STRATUM_COLUMNS, "left")
    else:
        joined = lookup_join(rows, sampling_rules, *_STRATUM_COLUMNS, how="left")
    copies = col("epochs") + when(col("draw") <= col("cutoff"), 1).otherwise(0)
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def repeat_rows(mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document from ``mix_sources`` ``copies`` times."""
    return mix.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def compute_source_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    budget: int | None,
    max_epochs: int,
) -> dict[str | None, Fraction]:
    """Allocate the budget by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()) or (budget or 0) < 0:
        raise ValueError("Weights and the budget must not be negative.")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_budget = sum(sizes.values()) if budget is None else budget
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the sample count per length for a total of ``budget`` tokens. ``lengths`` must be positive and ascending.

    Most of the budget is filled by sampling every length at the same rate, to preserve the length distribution.
    """
    proportional_budget = max(0, budget - _KNAPSACK_TOKENS)
    cumulative_quotas = (
        np.cumsum(counts) * (proportional_budget / max(1, lengths @ counts))
        + rng.random()
    )
    sample_counts = np.minimum(
        np.diff(cumulative_quotas.astype(np.int64), prepend=0), counts
    )
    excess = lengths @ sample_counts - proportional_budget
    for index in rng.permutation(np.flatnonzero(sample_counts)):
        if excess <= 0:
            break
        sample_counts[index] -= 1
        excess -= lengths[index]
    return sample_counts + bounded_knapsack(
        lengths, counts - sample_counts, budget - lengths @ sample_counts, rng
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``counts`` documents per length for the total closest to ``budget``; ties go to the lower total.

    Binary splitting turns each count into bundles of 1, 2, 4, ... documents, which can sum to any number up to it.
    Only the first bundle to reach each total is stored for backtracking, so memory is proportional to the budget.
    """
    bundles = []
    for index, count in enumerate(np.minimum(counts, 2 * budget // lengths).tolist()):
        num_powers = (count + 1).bit_length() - 1
        bundles += [(index, 1 << power) for power in range(num_powers)] + [
            (index, count + 1 - (1 << num_powers))
        ]
    bundles = rng.permutation([bundle for bundle in bundles if bundle[1]])
    is_reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(2 * budget + 1, np.int32)
    for bundle_index, (index, count) in enumerate(bundles):
        if is_reachable[budget]:
            break
        weight = lengths[index] * count
        new_totals = (
            np.flatnonzero(is_reachable[:-weight] & ~is_reachable[weight:]) + weight
        )
        is_reachable[new_totals], backpointers[new_totals] = True, bundle_index
    totals = np.flatnonzero(is_reachable)
    sample_counts = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        index, count = bundles[backpointers[total]]
        sample_counts[index] += count
        total -= lengths[index] * count
    return sample_counts


def _compute_quotas(
    bucket_counts: DataFrame, targets: Mapping[str | None, Fraction], seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of documents that get an extra copy, per source and length.

    Each task receives one row per distinct length in a source: fewer than sqrt(2n) + 1 rows for n tokens.
    """

    def compute_source_quotas(strata: pa.Table) -> pa.Table:
        strata = strata.sort_by("size")
        lengths = strata["size"].to_numpy()
        counts = strata["documents"].to_numpy()
        source_size = int(lengths @ counts)
        target = targets[strata["source"][0][0].as_py()]
        epochs, remainder = divmod(round(target), max(source_size, 1))
        quotas = np.zeros_like(counts)
        has_tokens = lengths > 0
        rng = np.random.default_rng([abs(seed), source_size])
        quotas[has_tokens] = fit_budget(
            lengths[has_tokens], counts[has_tokens], remainder, rng
        )
        constants = {
            "source_size": source_size,
            "target": float(target),
            "epochs": epochs,
        }
        constant_columns = {
            name: np.full(len(strata), value) for name, value in constants.items()
        }
        return pa.table(
            {
                "source": strata["source"],
                "size": lengths,
                **constant_columns,
                "quota": quotas,
            }
        )

    strata = bucket_counts.groupBy(*_STRATUM_COLUMNS).agg(
        F.sum("documents").alias("documents")
    )
    schema = "source array<string>, size long, source_size long, target double, epochs long, quota long"
    return strata.groupBy("source").applyInArrow(compute_source_quotas, schema)


def _compute_sampling_cutoffs(
    hashes: DataFrame, bucket_counts: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return the ``quota``-th lowest hash for each source and length, sorting only the bucket that contains it."""
    preceding_count = F.sum("documents").over(
        Window.partitionBy(*_STRATUM_COLUMNS).orderBy("lane")
    ) - col("documents")
    bucket_quotas = bucket_counts.join(
        quotas.filter("quota > 0"), _STRATUM_COLUMNS
    ).withColumn("wanted", col("quota") - preceding_count)
    cutoff_buckets = bucket_quotas.filter("wanted BETWEEN 1 AND documents").select(
        *_STRATUM_COLUMNS, "lane", "wanted"
    )
    rank = row_number().over(
        Window.partitionBy(*_STRATUM_COLUMNS, "lane").orderBy("draw")
    )
    ranked = hashes.join(cutoff_buckets, [*_STRATUM_COLUMNS, "lane"]).withColumn(
        "place", rank
    )
    return ranked.filter("place = wanted").select(
        *_STRATUM_COLUMNS, col("draw").alias("cutoff")
    )
