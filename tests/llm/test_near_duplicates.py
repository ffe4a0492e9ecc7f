from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import numpy as np
import pytest

from roadpulse.llm import near_duplicates
from roadpulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from roadpulse.llm.superminhash import compute_signatures
from roadpulse.llm.words import GOLDEN, lengths_to_offsets, mix64
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words


def numbered(prefix: str, count: int, start: int = 0) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_corpus() -> list[tuple[int, str | None]]:
    rng = Random(0)
    long_text = generate_text(Random(1), 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "one two",
            "ONE\ttwo",
            "two one",
            "É",
            "é",
            long_text,
            apply_random_edits(rng, long_text, 300),
        ),
        # Sharing 30 of 40 shingles is exactly at the Jaccard threshold; 29 of 39 is just below it.
        *(
            numbered("at", 44),
            numbered("at", 34),
            numbered("below", 43),
            numbered("below", 33),
        ),
        *(numbered("chain", 60, start) for start in range(0, 70, 7)),
        *(
            apply_random_edits(rng, numbered("crowd", 90), rng.randrange(1, 5))
            for _ in range(70)
        ),
        *(
            f"{numbered('boilerplate', 70)} {numbered(f'own{n}-', n)}"
            for n in range(6, 40)
        ),
        *[numbered("copy", 20)] * 60,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


@pytest.mark.parametrize(
    ("session", "crowded"),
    [("spark", 16), ("cramped", 16), ("spark", 1), ("spark", 999)],
)
def test_components_match_brute_force(request, session, crowded):
    docs = documents(request.getfixturevalue(session), make_corpus())
    assert sorted(
        find_near_duplicates(
            docs, similarity=SimilarityConfig(crowded=crowded)
        ).collect()
    ) == deduplicate_brute_force(make_corpus())


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    rng = Random(0)
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(scratch, pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(scratch, pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    similar_texts = [
        apply_random_edits(rng, numbered("crowd", 150), 1) for _ in range(1_500)
    ]
    distinct_texts = [
        f"{numbered('boilerplate', 80)} {numbered(f'own{n}-', 20)}"
        for n in range(1_500)
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(similar_texts + distinct_texts))
    )
    assert result_df.filter("kept").count() == 1 + len(distinct_texts)
    assert sum(pair_counts) < 4 * len(similar_texts)


def test_duplicate_and_null_ids(spark):
    text = numbered("word", 30)
    other_text = numbered("other", 30)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (2, other_text),
        (None, text),
        (None, "alone"),
        (3, None),
        (4, None),
    ]
    docs = documents(spark, rows)
    actual = find_near_duplicates(docs).select("doc_id", "component_id").collect()
    assert Counter(actual) == Counter(
        [(1, 1), (1, 1), (2, 1), (2, 2), (None, 1), (None, None), (3, 3), (4, 4)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(rows) - Counter(
        row[:2] for row in deduplicated_df.collect()
    ) == Counter([(2, text + " more"), (None, text)])


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def compute_reference_signature(elements: np.ndarray, size: int) -> list[int]:
    """Compute a SuperMinHash signature one element at a time, without early termination."""
    signature = [2**64 - 1] * size
    for element in elements:
        permutation = list(range(size))
        for rank, random_bits in enumerate(
            mix64(element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits & 0xFFFFFFFF
            )
    return signature


def test_early_termination_does_not_change_signatures():
    offsets = lengths_to_offsets(np.array([0, 1, 2, 5, 40, 0, 300]))
    elements = np.random.default_rng(0).integers(
        2**64, size=offsets[-1], dtype=np.uint64
    )
    expected = [
        compute_reference_signature(elements[start:end], 16)
        for start, end in itertools.pairwise(offsets)
    ]
    assert compute_signatures(elements, offsets, 16).tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(2_000, 40), dtype=np.uint64)
    left, right = (
        compute_signatures(sets.ravel(), np.arange(2_001) * 30, 128)
        for sets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 128)
