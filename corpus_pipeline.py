"""Convert raw documents to training tokens: filter by quality, deduplicate, mix sources, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the
last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import queries
from roadpulse.llm.exact_duplicates import drop_exact_duplicates
from roadpulse.llm.mixing import mix_sources, repeat_rows
from roadpulse.llm.near_duplicates import drop_near_duplicates
from roadpulse.llm.words import word_count
from roadpulse.workspace import ScratchSpace, store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.filter(
        queries.quality_score(spark, docs, sf_dir) >= queries.DECISION_SCORE
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears at most three times."""
    weights = queries.assign_round_robin_weights(docs)
    return repeat_rows(
        mix_sources(docs, weights, word_count("text"), max_epochs=queries.EPOCHS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.sample_segmentations(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the workspace."""
    *filter_stages, (_, mix_stage), (_, encode_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        docs = store(mix_stage(spark, docs, sf_dir), "mixed-corpus")
    return encode_stage(spark, docs, sf_dir)
