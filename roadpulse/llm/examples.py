"""Helpers shared by both classifiers for building a bounded training sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from roadpulse.llm.words import limit_arrow_batch_size


def clean_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one ``label`` per non-null ``id``. Labels other than 0 and 1 are dropped; conflicts resolve to 1."""
    int_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    return (
        int_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    label_column: str,
    max_rows: int,
    *inputs: Column,
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``draw`` (the hash), ``label`` and the ``inputs``.

    Duplicate ids are sampled at most once. Sampling shuffles only ids, which are then broadcast-joined to ``docs``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = clean_labels(labels, id_column, label_column)
    doc_inputs = docs.select(
        col(id_column).alias("id"), struct(*inputs).alias("inputs")
    )
    matched_labels = valid_labels.join(
        doc_inputs.select("id"), "id", "left_semi"
    ).withColumn("draw", xxhash64("id"))
    sampled = doc_inputs.join(
        broadcast(matched_labels.orderBy("draw", "id").limit(max_rows)), "id"
    )
    return (
        sampled.groupBy("draw", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select("draw", "label", "inputs.*")
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margins))
