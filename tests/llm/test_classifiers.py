"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadpulse.llm.examples import sample_labelled_documents
from roadpulse.llm.factorization import FactorizationMachine, SparseRows
from roadpulse.llm.quality import QualityClassifier
from roadpulse.llm.toxicity import ToxicityClassifier, score_toxicity
from tests.helpers import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
# The toxic words and text corruptions are synthetic test data.
TOXIC_WORDS = ["zorblax", "quux", "snarfhead", "blëgh", "grotz"]
TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word}###" for word in words],
    lambda words: words[:1] * len(words),
]


def inject_toxic_words(rng: Random, text: str) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_labeled_corpus() -> list[tuple[int, str, int, int]]:
    rng, rows = Random(0), []
    for doc_id in range(900):
        text = generate_text(rng, rng.randrange(15, 200))
        kind = doc_id % 6
        text = (
            " ".join(rng.choice(TEXT_CORRUPTIONS)(text.split())) if kind == 0 else text
        )
        rows.append(
            (
                doc_id,
                inject_toxic_words(rng, text) if kind == 1 else text,
                int(kind != 0),
                int(kind == 1),
            )
        )
    return rows


CORPUS = make_labeled_corpus()
TRAINING, HELD_OUT = CORPUS[:600], CORPUS[600:]


@pytest.fixture(scope="module")
def trained(spark):
    docs = documents(spark, [row[:2] for row in CORPUS])
    labels = make_df(
        spark,
        [(doc_id, *doc_labels) for doc_id, _, *doc_labels in TRAINING],
        LABELS_SCHEMA,
    )
    return {
        "quality": QualityClassifier.train(docs, labels),
        "toxic": ToxicityClassifier.train(docs, labels),
    }


def score_texts(session, classifier, texts: list[str | None]) -> list[float]:
    scored_df = documents(session, enumerate(texts)).select(
        "doc_id", classifier.score()
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(("name", "place"), [("quality", 2), ("toxic", 3)])
def test_held_out_accuracy(spark, trained, name, place):
    scores = score_texts(spark, trained[name], [row[1] for row in HELD_OUT])
    assert (
        sum((score >= 0.5) != row[place] for score, row in zip(scores, HELD_OUT)) <= 3
    )


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_edge_case_scores_are_independent_of_batching(spark, cramped, trained, name):
    baseline = score_texts(spark, trained[name], EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in baseline) and baseline[0] == baseline[1]
    assert (
        score_texts(cramped, trained[name], [CORPUS[0][1], *EDGE_CASE_TEXTS * 5])[1:]
        == baseline * 5
    )


def test_detects_toxicity_at_end_of_long_text(spark, trained):
    clean_text = generate_text(Random(1), 100_000)
    texts = [
        clean_text,
        f"{clean_text} {inject_toxic_words(Random(2), generate_text(Random(3), 60)).upper()}",
    ]
    assert [score >= 0.5 for score in score_texts(spark, trained["toxic"], texts)] == [
        False,
        True,
    ]
    assert min(score_texts(spark, trained["quality"], texts)) >= 0.5


def test_labels_outside_dictionary_sample_affect_calibration(spark):
    docs = documents(spark, [row[:2] for row in CORPUS])
    labels = make_df(
        spark,
        [(doc_id, *doc_labels) for doc_id, _, *doc_labels in CORPUS],
        LABELS_SCHEMA,
    )
    sampled_ids = [
        row.doc_id
        for row in sample_labelled_documents(
            docs, labels, "doc_id", "toxic", 450, col("doc_id")
        ).collect()
    ]
    lenient_labels = labels.withColumn(
        "toxic", when(col("doc_id").isin(sampled_ids), col("toxic")).otherwise(0)
    )
    strict_model, lenient_model = (
        ToxicityClassifier.train(docs, df, max_examples=450)
        for df in (labels, lenient_labels)
    )
    toxic_texts = [text for _, text, _, toxic in CORPUS if toxic]
    assert strict_model.dictionaries == lenient_model.dictionaries
    assert (
        np.mean(score_texts(spark, lenient_model, toxic_texts))
        < 0.7
        < 0.9
        < np.mean(score_texts(spark, strict_model, toxic_texts))
    )


def test_score_toxicity_matches_trained_classifier(spark, trained):
    rows = [
        *(row[:2] for row in CORPUS + CORPUS[:9]),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, rows)
    labels = make_df(
        spark,
        [(doc_id, *doc_labels) for doc_id, _, *doc_labels in TRAINING],
        LABELS_SCHEMA,
    )
    expected = docs.select("doc_id", trained["toxic"].score()).collect()
    assert Counter(score_toxicity(docs, labels).collect()) == Counter(expected)
    assert score_toxicity(docs.limit(0), labels).isEmpty()


def test_learns_interactions_between_metadata_and_words(spark):
    rows = [(n, ["ba ba", "de de"][n % 2], ["x", None][n // 2 % 2]) for n in range(200)]
    labels = [int(n % 4 in (0, 3)) for n in range(200)]
    docs = documents(spark, rows, "doc_id bigint, text string, site string")
    classifier = QualityClassifier.train(
        docs,
        make_df(spark, zip(range(200), labels, labels), LABELS_SCHEMA),
        [col("site")],
    )
    assert [
        round(score)
        for _, score in sorted(docs.select("doc_id", classifier.score()).collect())
    ] == labels


@pytest.mark.parametrize(
    "labels", [[], [(0, None, None), (None, 0, 1), (9, 0, 1)], [(0, 1, 0), (1, 1, 0)]]
)
def test_rejects_nothing_without_low_quality_or_toxic_examples(spark, labels):
    docs = documents(spark, [(0, "some words"), (1, None), (None, "no id")])
    labels = make_df(spark, labels, LABELS_SCHEMA)
    assert (
        min(score_texts(spark, QualityClassifier.train(docs, labels), EDGE_CASE_TEXTS))
        >= 0.5
    )
    assert (
        max(score_texts(spark, ToxicityClassifier.train(docs, labels), EDGE_CASE_TEXTS))
        < 0.5
    )


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_empty_input(spark, classifier):
    docs = documents(spark, [])
    assert docs.select(
        classifier.train(docs, make_df(spark, [(0, 0, 1)], LABELS_SCHEMA)).score()
    ).isEmpty()


def test_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = documents(spark, [(n % 50, f"text {n}") for n in range(100)])
    labels = make_df(
        spark, [(n % 500, n // 500, 0) for n in range(1_000)], LABELS_SCHEMA
    )
    sample = sample_labelled_documents(
        docs, labels, "doc_id", "quality", 20, col("doc_id")
    ).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 20
    assert {row.label for row in sample} == {1}


def test_factorization_machine_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=20), rng.normal(size=(4, 20)))
    features = np.array([3, 0, 5, 7, 11, 19])
    values = rng.normal(size=6)
    entries = list(zip(features, values))
    interactions = model.factors.T @ model.factors
    expected = [
        0.3
        + sum(model.weights[i] * x for i, x in row)
        + sum(
            interactions[i, j] * x * y
            for (i, x), (j, y) in itertools.combinations(row, 2)
        )
        for row in (entries[:1], entries[1:])
    ]
    assert model.margins(
        SparseRows(features, values, np.array([0, 1, 6]))
    ) == pytest.approx(expected)
