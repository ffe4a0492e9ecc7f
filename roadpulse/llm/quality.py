"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from roadpulse.llm.examples import sample_labelled_documents, sigmoid
from roadpulse.llm.factorization import FactorizationMachine, SparseRows
from roadpulse.llm.words import (
    HashedWords,
    to_byte_buffer,
    hash_words,
    append_trailing_space,
    chunk_texts,
)

_WORD_BITS = 15
_NUM_METADATA_FEATURES = 1 << 10
# Each statistic in [0, 1] is piecewise-linearly encoded into this many bins, so that its effect can be nonlinear.
_NUM_BINS = 8
# Byte classes whose relative frequency in a text is used as a statistic.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
)
_NUM_WORD_STATISTICS = 5
_BIN_FEATURE_OFFSET = (1 << _WORD_BITS) + _NUM_METADATA_FEATURES
NUM_FEATURES = _BIN_FEATURE_OFFSET + _NUM_BINS * (
    len(_BYTE_CLASSES) + _NUM_WORD_STATISTICS
)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores full texts from 0 (low quality) to 1. ``metadata`` expressions are used as categorical features.

    Null text is scored as an empty string, and null metadata is its own category. Scoring is deterministic.
    If trained without labelled documents, every score is 0.5, so no document is filtered out.
    """

    machine: FactorizationMachine
    metadata: Sequence[Column] = ()

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_examples: int = 8192,
        rank: int = 8,
        epochs: int = 3,
        seed: int = 0,
    ) -> QualityClassifier:
        """Extract features in Spark for up to ``max_examples`` labelled documents, then fit on the driver."""

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_texts(batch["text"]):
                    rows = extract_features(
                        batch["text"][chunk], batch["metadata"][chunk]
                    )
                    flat_arrays = (
                        rows.features.astype(np.int32),
                        rows.values.astype(np.float32),
                    )
                    list_arrays = [
                        pa.ListArray.from_arrays(rows.bounds, array)
                        for array in flat_arrays
                    ]
                    columns = [
                        batch["draw"][chunk],
                        batch["label"][chunk],
                        *list_arrays,
                    ]
                    yield pa.record_batch(
                        columns, names=["draw", "label", "features", "values"]
                    )

        inputs = col(text_column).alias("text"), _hash_metadata(metadata).alias(
            "metadata"
        )
        sample = sample_labelled_documents(
            docs, labels, id_column, label_column, max_examples, *inputs
        )
        featurized = sample.mapInArrow(
            featurize_batches,
            "draw long, label int, features array<int>, values array<float>",
        )
        examples = featurized.toArrow().sort_by("draw")
        if not len(examples):
            return cls(
                FactorizationMachine(
                    0.0, np.zeros(NUM_FEATURES), np.zeros((1, NUM_FEATURES))
                ),
                metadata,
            )
        features, values = (
            examples[name].combine_chunks() for name in ("features", "values")
        )
        rows = SparseRows(
            features.values.to_numpy(),
            values.values.to_numpy(),
            features.offsets.to_numpy(),
        )
        model = FactorizationMachine.fit(
            rows, examples["label"].to_numpy(), NUM_FEATURES, rank, epochs, seed
        )
        return cls(model, metadata)

    def score(self, text_column: str = "text") -> Column:
        model = self.machine

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, categories: pa.Array) -> pa.Array:
            margins = [
                model.margins(extract_features(texts[chunk], categories[chunk]))
                for chunk in chunk_texts(texts)
            ]
            return pa.array(sigmoid(np.concatenate(margins)))

        return predict_quality(col(text_column), _hash_metadata(self.metadata))


def extract_features(texts: pa.Array, categories: pa.Array) -> SparseRows:
    """Build sparse feature rows. Word weights are sqrt(term frequency), giving unit L2 norm at any text length."""
    words = hash_words(texts)
    doc_indices = np.arange(len(texts))
    word_counts = np.diff(words.bounds)
    word_doc_indices = np.repeat(doc_indices, word_counts)
    buckets = (words.hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)
    term_keys, term_counts = np.unique(
        word_doc_indices * NUM_FEATURES + buckets, return_counts=True
    )
    term_doc_indices = term_keys // NUM_FEATURES
    term_freqs = term_counts / word_counts[term_doc_indices]

    category_doc_indices = np.repeat(doc_indices, categories.value_lengths().to_numpy())
    category_keys = np.unique(
        category_doc_indices * NUM_FEATURES
        + (1 << _WORD_BITS)
        + categories.flatten().to_numpy()
    )

    statistics = np.column_stack(
        [
            *_compute_byte_class_features(texts),
            *_compute_word_statistics(
                words, word_doc_indices, term_doc_indices, term_freqs
            ),
        ]
    )
    bin_values = np.clip(
        _NUM_BINS * statistics[:, :, None] - np.arange(_NUM_BINS), 0, 1
    )
    bin_keys = doc_indices[:, None] * NUM_FEATURES + np.arange(
        _BIN_FEATURE_OFFSET, NUM_FEATURES
    )

    keys = np.concatenate([term_keys, category_keys, bin_keys.ravel()])
    values = np.concatenate(
        [np.sqrt(term_freqs), np.ones(len(category_keys)), bin_values.ravel()]
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return SparseRows(
        keys % NUM_FEATURES,
        values[order],
        np.searchsorted(keys, np.arange(len(texts) + 1) * NUM_FEATURES),
    )


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [xxhash64(lit(index), value) for index, value in enumerate(metadata)]
    return F.array(
        *(pmod(value, lit(_NUM_METADATA_FEATURES)) for value in hashes)
    ).cast("array<long>")


def _compute_byte_class_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(append_trailing_space(texts))
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return [
        np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / np.diff(offsets))
        for byte_class in _BYTE_CLASSES
    ]


def _compute_word_statistics(
    words: HashedWords,
    word_doc_indices: np.ndarray,
    term_doc_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> list[np.ndarray]:
    """Return scaled word count, mean word length, type-token ratio, top term frequency and consecutive repeat rate."""
    word_counts = np.diff(words.bounds)
    divisor = np.maximum(word_counts, 1)
    max_term_freqs = np.zeros(len(word_counts))
    np.maximum.at(max_term_freqs, term_doc_indices, term_freqs)
    repeat_doc_indices = word_doc_indices[1:][
        (words.hashes[1:] == words.hashes[:-1])
        & (word_doc_indices[1:] == word_doc_indices[:-1])
    ]
    return [
        np.log2(word_counts + 1) / 16,
        np.bincount(word_doc_indices, words.lengths, len(word_counts)) / divisor / 16,
        np.bincount(term_doc_indices, minlength=len(word_counts)) / divisor,
        np.sqrt(max_term_freqs),
        np.sqrt(np.bincount(repeat_doc_indices, minlength=len(word_counts)) / divisor),
    ]
