"""Toxicity scoring by compression distance, comparing a toxic and a non-toxic dictionary over sliding text windows.

Toxic documents consist mostly of non-toxic words, so the difference between dictionaries trained on whole documents
is dominated by noise. Each zstandard dictionary is therefore trained only on discriminative words: the toxic one on
words that are significantly more frequent in toxic documents, and the non-toxic (``ordinary``) one on the most
similar words from non-toxic documents. The non-toxic dictionary is appended to the toxic one, so that non-toxic text
compresses to the same length with both.

A window's *gain* is the number of bytes saved by the toxic dictionary. A text's *evidence* is the log-scaled maximum
rolling sum of the gains that meet a threshold, so surrounding non-toxic text does not dilute a toxic passage. The
threshold and the mapping from evidence to probability are calibrated on all labelled documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from roadpulse.llm.examples import clean_labels, sample_labelled_documents, sigmoid
from roadpulse.llm.joins import BitmapFilter
from roadpulse.llm.words import text_or_empty
from roadpulse.workspace import ScratchSpace, store

# Default maximum number of labelled documents used to train the dictionaries.
MAX_EXAMPLES = 10_000

_WINDOW_BYTES = 64
_STRIDE_BYTES = 50
_STRETCH_WINDOWS = 32
_GAIN_THRESHOLDS = (1, 2, 3, 4, 6)
# Wrap each word in delimiters so that even short words exceed the minimum match length.
_OPENING = "<<"
_CLOSING = ">>"
_SHORTEST_MATCH = 6
# zstandard stores a window uncompressed unless compression saves a few bytes. This padding ensures it always does.
_PADDING = bytes(24)
# Minimum toxic to non-toxic frequency ratio and minimum G-test statistic for a word to count as toxic.
_LEAST_RATIO, _LEAST_SIGNIFICANCE = 20, 20
# Maximum training words per dictionary, dictionary size, and minimum number of samples passed to zstandard.
_DICTIONARY_WORDS = 3_000
_DICTIONARY_BYTES = 64 << 10
_LEAST_SAMPLES = 1_000


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str,
        text_column: str,
        label_column: str,
        max_examples: int,
    ) -> CompressionDictionaries:
        """Train both dictionaries on at most ``max_examples`` labelled documents, counting words in Spark."""
        text = col(text_column).alias("text")
        sample = sample_labelled_documents(
            docs, labels, id_column, label_column, max_examples, text
        )
        with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
            sample = scratch.store(sample.withColumn("text", normalised("text")))
            word_counts, toxic_ratio = scratch.store_and_measure(
                _count_words_by_label(sample), _smoothed_toxic_ratio()
            )
            toxic_words = scratch.store(_select_toxic_words(word_counts, toxic_ratio))
            return cls(
                _train_dictionary(toxic_words),
                _train_dictionary(
                    _find_similar_nontoxic_words(word_counts, toxic_words)
                ),
            )

    def gains(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that computes the gain of each window of a normalised text."""
        compress_toxic = _build_compressor(self.toxic + self.ordinary)
        compress_nontoxic = _build_compressor(self.ordinary)

        def compute_gains(text: bytes) -> np.ndarray:
            starts = range(
                0, max(1, len(text) - _WINDOW_BYTES + _STRIDE_BYTES), _STRIDE_BYTES
            )
            windows = (
                text[start : start + _WINDOW_BYTES] + _PADDING for start in starts
            )
            return np.array(
                [
                    len(compress_nontoxic(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )

        return compute_gains

    def evidence(self, text_column: str) -> Column:
        """Return an array column with the text's evidence at each gain threshold."""

        @arrow_udf("array<double>")
        def evidence_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_gains = self.gains()
            for texts in batches:
                yield pa.array(
                    [_compute_evidence(compute_gains(text.as_py())) for text in texts],
                    pa.list_(pa.float64()),
                )

        return evidence_udf(normalised(text_column).cast("binary")).alias("evidence")


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores whole texts from 0 (non-toxic) to 1 (toxic). Identical texts get identical scores.

    Null and empty texts have zero evidence and score the same as non-toxic text. If the training data has no toxic
    examples, every score is below 0.5.
    """

    dictionaries: CompressionDictionaries
    gain_threshold: int
    intercept: float
    slope: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
    ) -> ToxicityClassifier:
        """Train the dictionaries on at most ``max_examples`` labelled documents, then calibrate on the full set."""
        dictionaries = CompressionDictionaries.train(
            docs, labels, id_column, text_column, label_column, max_examples
        )
        cleaned_labels = clean_labels(labels, id_column, label_column)
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        labelled_ids = cleaned_labels.select(
            col("id").cast(texts.schema["id"].dataType)
        )
        labelled_docs = BitmapFilter(labelled_ids, labels.count()).caught(texts, "id")
        return cls.calibrate(
            dictionaries,
            labelled_docs.select("id", dictionaries.evidence("text")),
            cleaned_labels,
        )

    @classmethod
    def calibrate(
        cls,
        dictionaries: CompressionDictionaries,
        evidence_df: DataFrame,
        labels: DataFrame,
    ) -> ToxicityClassifier:
        """Fit the classifier to the ``evidence`` and ``label`` of each ``id``, counting duplicate ids once.

        Evidence derives from the bytes saved in a fixed number of windows, so it has at most a few thousand distinct
        values. Only the document counts per value are collected to the driver.
        """
        examples = (
            evidence_df.groupBy("id")
            .agg(F.max("evidence").alias("evidence"))
            .join(labels, "id")
        )
        exploded_df = examples.select(
            "label", posexplode("evidence").alias("place", "evidence")
        )
        counts = np.array(
            sorted(exploded_df.groupBy("place", "evidence", "label").count().collect())
        ).reshape(-1, 4)
        fits = [
            _fit_platt_scaling(*counts[counts[:, 0] == index, 1:].T)
            for index in range(len(_GAIN_THRESHOLDS))
        ]
        best_index = int(np.argmin([loss for loss, _ in fits]))
        return cls(
            dictionaries, _GAIN_THRESHOLDS[best_index], *fits[best_index][1].tolist()
        )

    def score(self, text_column: str = "text") -> Column:
        return self.score_evidence(self.dictionaries.evidence(text_column))

    def score_evidence(self, evidence: Column) -> Column:
        return 1 / (
            1
            + exp(
                -(
                    self.intercept
                    + self.slope * evidence[_GAIN_THRESHOLDS.index(self.gain_threshold)]
                )
            )
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train a ``ToxicityClassifier`` and return each row's id and ``score``, compressing each text only once.

    Duplicate rows and rows with a null id are scored like any other. Empty input returns an empty result.
    """
    dictionaries = CompressionDictionaries.train(
        docs, labels, id_column, text_column, label_column, max_examples
    )
    evidence_df = store(
        docs.select(col(id_column).alias("id"), dictionaries.evidence(text_column)),
        "toxic-evidence",
    )
    classifier = ToxicityClassifier.calibrate(
        dictionaries, evidence_df, clean_labels(labels, id_column, label_column)
    )
    return evidence_df.select(
        col("id").alias(id_column),
        classifier.score_evidence(col("evidence")).alias("score"),
    )


def normalised(text_column: str) -> Column:
    """Lowercase the text and wrap each alphanumeric token in delimiters, dropping all other characters."""
    padded = concat(lit(" "), lower(text_or_empty(text_column)), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}\p{N}]+", _CLOSING + _OPENING)


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` documents containing each delimited ``word`` that fits in a window.

    Toxic occurrences are deduplicated by their neighbouring words. Otherwise, every rare word in a heavily
    duplicated toxic document would look toxic.
    """

    def with_context(word: Column, position: Column) -> Column:
        context_hash = xxhash64(get("words", position - 1), get("words", position + 1))
        return struct(word.alias("word"), context_hash.alias("context"))

    words = sample.select(
        "draw", "label", split("text", _CLOSING + _OPENING).alias("words")
    )
    occurrences = words.filter("label = 1").select(
        "draw", inline(transform("words", with_context))
    )
    contexts = (
        occurrences.groupBy("word", "draw")
        .agg(F.min("context"))
        .drop("draw")
        .distinct()
    )
    nontoxic_words = words.filter("label = 0").select(
        explode(array_distinct("words")), lit(False)
    )
    labelled_words = contexts.select("word", lit(True).alias("is_toxic")).union(
        nontoxic_words
    )
    count_exprs = expr("count_if(is_toxic) AS toxic"), expr(
        "count_if(NOT is_toxic) AS ordinary"
    )
    word_counts = labelled_words.groupBy("word").agg(*count_exprs)
    delimited = concat(lit(_OPENING), "word", lit(_CLOSING)).cast("binary")
    return word_counts.withColumn("word", delimited).filter(
        length("word").between(_SHORTEST_MATCH, _WINDOW_BYTES)
    )


def _smoothed_toxic_ratio() -> Column:
    return expr("coalesce((sum(toxic) + 1) / (sum(toxic + ordinary) + 2), 0.5D)")


def _select_toxic_words(word_counts: DataFrame, toxic_ratio: float) -> DataFrame:
    def g_test_term(column: str, class_ratio: float) -> Column:
        expected = (col("toxic") + col("ordinary")) * class_ratio
        return col(column) * log(greatest(column, lit(1)) / expected)

    g_statistic = 2 * (
        g_test_term("toxic", toxic_ratio) + g_test_term("ordinary", 1 - toxic_ratio)
    )
    is_overrepresented = col("toxic") / toxic_ratio >= _LEAST_RATIO * col(
        "ordinary"
    ) / (1 - toxic_ratio)
    toxic_words = word_counts.filter(
        is_overrepresented & (g_statistic >= _LEAST_SIGNIFICANCE)
    )
    return (
        toxic_words.orderBy(g_statistic.desc(), "word")
        .limit(_DICTIONARY_WORDS)
        .select("word")
    )


def _find_similar_nontoxic_words(
    word_counts: DataFrame, toxic_words: DataFrame
) -> DataFrame:
    """Return the non-toxic words that share the most byte n-grams with the toxic words."""
    starts = sequence(lit(1), length("word") - _SHORTEST_MATCH + 1)
    ngram = explode(
        transform(starts, lambda start: substring("word", start, _SHORTEST_MATCH))
    ).alias("part")
    nontoxic_words = word_counts.filter("ordinary > toxic").join(
        broadcast(toxic_words), "word", "left_anti"
    )
    matched_df = nontoxic_words.select("word", "ordinary", ngram).join(
        broadcast(toxic_words.select(ngram)), "part", "left_semi"
    )
    ranked_df = (
        matched_df.groupBy("word", "ordinary")
        .count()
        .orderBy(desc("count"), desc("ordinary"), "word")
    )
    return ranked_df.limit(_DICTIONARY_WORDS).select("word")


def _train_dictionary(words: DataFrame) -> bytes:
    """Train a zstandard dictionary. A separator byte absent from all texts prevents matches from spanning words."""
    samples = sorted(
        (bytes(word) + b"\x01" for (word,) in words.collect()), key=zlib.crc32
    )
    if not samples:
        return bytes(8)
    repeated_samples = samples * max(4, _LEAST_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, repeated_samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor from raw dictionary content only, since per-dictionary entropy tables would add noise."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_SHORTEST_MATCH,
        search_log=6,
        hash_log=18,
        chain_log=17,
        window_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _compute_evidence(gains: np.ndarray) -> np.ndarray:
    """For each threshold, return ``log1p`` of the maximum rolling sum of the gains that meet it."""
    sums = np.cumsum(gains * np.less_equal.outer(_GAIN_THRESHOLDS, gains), axis=1)
    sums[:, _STRETCH_WINDOWS:] -= sums[:, :-_STRETCH_WINDOWS]
    return np.log1p(sums.max(axis=1))


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit count-weighted Platt scaling by Newton's method; return the loss and the log-odds intercept and slope.

    An extra non-toxic example with zero evidence keeps the fit well defined even with few or no examples.
    """
    features = np.column_stack([np.ones(len(labels) + 1), np.append(evidence, 0)])
    labels = np.append(labels, 0)
    counts = np.append(counts, 1)
    coefficients = np.zeros(2)
    l2_penalty = 0.01
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (counts * probs * (1 - probs))[:, None]
        ) + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (labels - probs)) - l2_penalty * coefficients,
        )
        coefficients += step / max(1.0, np.abs(step).max() / 2)
    return (
        float(counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients))),
        coefficients,
    )
