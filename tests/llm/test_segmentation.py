from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from roadpulse.llm.lattice import Vocabulary
from roadpulse.llm.segmentation import SegmentationSampler
from roadpulse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

MODEL, SMOOTHING = "piece_bpe_32k.model", 0.2


@pytest.fixture(scope="module")
def sampler() -> SegmentationSampler:
    return SegmentationSampler(resolve_tokenizer_path(MODEL), SMOOTHING)


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL))


def enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> dict[tuple[int, ...], float]:
    """Return every segmentation of the text with its probability. All characters must be in the vocabulary."""

    def enumerate_paths(suffix: str) -> list[tuple[int, ...]]:
        prefix_ids = {
            length: processor.piece_to_id(suffix[:length])
            for length in range(1, len(suffix) + 1)
        }
        return [
            (head, *tail)
            for length, head in prefix_ids.items()
            if head
            for tail in enumerate_paths(suffix[length:])
        ] or [()]

    log_weights = Vocabulary(
        Path(resolve_tokenizer_path(MODEL)).read_bytes(), SMOOTHING
    ).weights
    path_weights = {
        path: math.exp(log_weights[list(path)].sum())
        for path in enumerate_paths(processor.normalize(text))
    }
    total = sum(path_weights.values())
    return {path: weight / total for path, weight in path_weights.items()}


def test_oversampling_returns_each_segmentation_once(spark, sampler, processor):
    expected = enumerate_segmentations(processor, "there  is 42")
    actual = sampler.encode(
        documents(spark, [(1, "there  is 42")]), samples=len(expected) + 5
    ).collect()
    assert len(actual) == len(expected) > 50
    assert {
        tuple(row.piece_ids): math.exp(row.log_probability) for row in actual
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in actual} == {0}


def test_distribution_matches_sampling_without_replacement(spark, sampler, processor):
    probs = enumerate_segmentations(processor, "at sea")
    num_rows = 20_000
    frequencies, estimates = Counter(), Counter()
    for row in sampler.encode(
        spark.range(num_rows).selectExpr("id AS doc_id", "'at sea' AS text"), samples=3
    ).collect():
        frequencies[row.sample, tuple(row.piece_ids)] += 1 / num_rows
        estimates[tuple(row.piece_ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / num_rows
        )
    for path, prob in probs.items():
        other_probs = {
            other: other_prob for other, other_prob in probs.items() if other != path
        }
        second_draw_prob = sum(p * prob / (1 - p) for p in other_probs.values())
        third_draw_prob = sum(
            p * q / (1 - p) * prob / (1 - p - q)
            for p, q in itertools.permutations(other_probs.values(), 2)
        )
        assert [frequencies[draw, path] for draw in (1, 2, 3)] == pytest.approx(
            [prob, second_draw_prob, third_draw_prob], abs=0.012
        )
        assert estimates[path] == pytest.approx(prob, abs=0.012)


def test_samples_are_distinct_and_decode_to_original_text(either, sampler, processor):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "  two  spaces ",
                "a ▁ sign",
                generate_text(Random(0), 200_000),
            ]
        )
    )
    sampled_df = sampler.encode(documents(either, texts.items()), samples=3)
    paths_by_doc = defaultdict(list)
    for row in sampled_df.withColumn(
        "decoded", sampler.decode(col("piece_ids"))
    ).collect():
        text = texts[row.doc_id] or ""
        assert row.decoded == processor.decode(row.piece_ids) == text.replace("▁", " ")
        assert row.lossless == ("▁" not in text)
        assert (
            -math.inf < row.log_probability <= 0 and -math.inf < row.log_inclusion <= 0
        )
        paths_by_doc[row.doc_id].append(tuple(row.piece_ids))
    assert [len(set(paths_by_doc[doc_id])) for doc_id in texts] == [
        1,
        1,
        2,
        2,
        3,
        3,
        3,
        3,
        3,
        3,
    ]
    assert sum(map(len, paths_by_doc.values())) == 24


def test_sampling_is_deterministic_per_key_and_seed(spark, cramped, sampler):
    def collect_samples(session, rows: list[tuple], seed: int = 0) -> set:
        sampled_rows = (
            sampler.encode(documents(session, rows), 2, seed)
            .filter("doc_id IS NULL OR doc_id < 0")
            .collect()
        )
        return {
            (row.sample, tuple(row.piece_ids), row.log_inclusion)
            for row in sampled_rows
        }

    text = generate_text(Random(0), 50)
    other_rows = [(n, generate_text(Random(n), 20)) for n in range(30)]
    baseline = collect_samples(spark, [(-1, text)])
    assert collect_samples(cramped, [*other_rows, (-1, text), (-1, text)]) == baseline
    for variant in (
        collect_samples(spark, [(None, text)]),
        collect_samples(spark, [(-1, text)], seed=1),
    ):
        assert len(variant) == 2 and variant.isdisjoint(baseline)


def test_decode_handles_null_and_invalid_ids(spark, sampler, processor):
    word_id = processor.piece_to_id("▁road")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, word_id, None, -1, 10**6, 2],), ([lead_byte_id],)],
        "ids array<int>",
    )
    assert [
        text for (text,) in ids_df.select(sampler.decode(col("ids"))).collect()
    ] == [None, "", "road", "\ufffd"]


def test_empty_input_returns_no_rows(spark, sampler):
    assert sampler.encode(documents(spark, []), samples=2).isEmpty()
