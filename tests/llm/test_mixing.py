from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadpulse.llm.mixing import (
    bounded_knapsack,
    fit_budget,
    mix_sources,
    repeat_rows,
    compute_source_targets,
)
from roadpulse.llm.queries import assign_round_robin_weights
from roadpulse.llm.words import word_count
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"hot": 1, "tiny": 5, "": 2, None: 3}


def make_corpus() -> list[tuple]:
    rng = Random(0)
    sources = (
        ["hot"] * 100 + ["tiny"] * 3 + [""] * 80 + [None] * 80 + ["unweighted"] * 5
    )
    rows = [("word " * rng.randrange(1, 60), source) for source in sources]
    rows += [("all as long", "hot")] * 150 + [(text, "") for text in EDGE_CASE_TEXTS]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 150),
)
def test_knapsack_finds_total_closest_to_budget(counts_by_length, budget):
    lengths, counts = (
        np.array(list(values), np.int64)
        for values in (counts_by_length, counts_by_length.values())
    )
    totals = {
        int(lengths @ np.array(choice))
        for choice in itertools.product(*(range(n + 1) for n in counts))
    }
    selected_counts = bounded_knapsack(
        lengths, counts, budget, np.random.default_rng(0)
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


@pytest.mark.parametrize("share", [0.05, 0.4, 0.9999])
def test_meets_large_budget_exactly_without_length_bias(share):
    rng = np.random.default_rng(0)
    lengths, counts = np.unique(
        rng.lognormal(6, 1, 200_000).astype(np.int64) + 1, return_counts=True
    )
    selected_counts = fit_budget(
        lengths, counts, budget := int(share * (lengths @ counts)), rng
    )
    assert lengths @ selected_counts == budget and (selected_counts <= counts).all()
    assert selected_counts[counts == 1].mean() == pytest.approx(share, abs=0.03)


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 1, "b": 1, "c": 2, "d": 9}
    assert compute_source_targets(sizes, weights, None, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert compute_source_targets(sizes, weights, 10**6, 2) == {
        source: 2 * size for source, size in sizes.items()
    }
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets(sizes, {"a": -1}, None, 3)


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", source) for source in ("é", None, "a", "B", "")], SCHEMA
    )
    assert list(assign_round_robin_weights(docs).items()) == [
        ("", 1),
        ("B", 2),
        ("a", 3),
        ("é", 1),
        (None, 2),
    ]


def test_every_source_meets_its_target(either):
    docs = documents(either, make_corpus(), SCHEMA)
    input_sizes = Counter()
    output_sizes = Counter()
    mix_df = mix_sources(docs, WEIGHTS, word_count("text"))
    for _, text, source in make_corpus():
        input_sizes[source] += len(split_words(text))
    for row in (resampled_df := repeat_rows(mix_df)).collect():
        output_sizes[row.source] += len(split_words(row.text))
    targets = compute_source_targets(input_sizes, WEIGHTS, None, 3)
    mix_rows = mix_df.collect()
    assert resampled_df.columns == docs.columns and len(mix_rows) == len(make_corpus())
    assert output_sizes == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    for row in mix_rows:
        assert (row.source_size, row.target) == (
            input_sizes[row.row.source],
            float(targets[row.row.source]),
        )
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3


def test_sampling_depends_on_seed_but_not_partitioning(spark, cramped):
    def get_copy_counts(session, num_partitions: int, seed: int) -> dict:
        docs = documents(session, make_corpus(), SCHEMA).repartition(num_partitions)
        return dict(
            mix_sources(docs, WEIGHTS, word_count("text"), seed=seed)
            .select("row.doc_id", "copies")
            .collect()
        )

    assert (
        get_copy_counts(cramped, 7, seed=1)
        == get_copy_counts(spark, 1, seed=1)
        != get_copy_counts(spark, 1, seed=2)
    )


def test_samples_duplicate_rows_together_and_skips_oversized_document(spark):
    rows = [
        (None, 5, "a"),
        (None, 5, "a"),
        (1, 3_000_000, "a"),
        (2, None, "a"),
        (3, -4, "a"),
    ]
    docs = documents(spark, rows, "doc_id bigint, tokens bigint, source string")
    mix_df = mix_sources(docs, {"a": 1}, col("tokens"), budget=5).select(
        "row.doc_id", "size", "copies"
    )
    assert Counter(mix_df.collect()) == Counter(
        [(None, 5, 1), (None, 5, 1), (1, 3_000_000, 0), (2, 0, 0), (3, 0, 0)]
    )


def test_empty_input(spark):
    assert repeat_rows(
        mix_sources(documents(spark, [], SCHEMA), WEIGHTS, word_count("text"))
    ).isEmpty()
