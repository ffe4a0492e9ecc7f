"""SentencePiece encoding with distinct sampled segmentations (subword regularisation), and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when, xxhash64
from pyspark.sql.types import StructType

from roadpulse.llm.gumbel_search import GumbelSearch
from roadpulse.llm.lattice import Lattice, Vocabulary
from roadpulse.llm.words import (
    lengths_to_offsets,
    mix64,
    text_or_empty,
    chunk_texts,
    limit_arrow_batch_size,
)

# Bytes of text per lattice. Searching a lattice needs over 100 times the size of its text in memory.
_LATTICE_BYTES = 600_000
_SAMPLE_SCHEMA = "sample int, piece_ids array<int>, log_probability double, log_inclusion double, lossless boolean"


class SegmentationSampler:
    """Samples segmentations from a SentencePiece model shipped with the tasks. See ``Vocabulary`` for ``smoothing``."""

    def __init__(self, model_path: str, smoothing: float = 0.5):
        self._vocabulary = Vocabulary(Path(model_path).read_bytes(), smoothing)

    def encode(
        self,
        docs: DataFrame,
        samples: int,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return ``samples`` distinct segmentations of each full text (all of them if it has fewer), one per row.

        Each row holds the id, the 1-based ``sample`` number, the ``piece_ids``, the segmentation's ``log_probability``
        and its ``log_inclusion``, the log probability of being included in the samples. Weighting by probability
        divided by inclusion probability gives unbiased estimates. ``lossless`` is true if decoding reproduces the
        text exactly, which holds unless the model's own normalisation changes the text.

        Sampling is deterministic given ``seed``, the id and the text, so duplicate rows get identical samples. A null
        id is a valid key. A null or empty text yields a single empty segmentation. Empty input yields no rows.
        """
        if samples < 1:
            raise ValueError("At least one sample is needed.")
        limit_arrow_batch_size(docs.sparkSession)
        vocabulary = self._vocabulary

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trie = vocabulary.trie()
            for batch in batches:
                for chunk in chunk_texts(batch["text"], _LATTICE_BYTES):
                    yield _sample_batch(batch[chunk], samples, vocabulary, trie)

        key = xxhash64(lit(seed), id_column).alias("key")
        texts = docs.select(
            col(id_column).alias("id"), key, text_or_empty(text_column).alias("text")
        )
        schema = StructType([texts.schema["id"], *StructType.fromDDL(_SAMPLE_SCHEMA)])
        return texts.mapInArrow(sample_partition, schema).withColumnRenamed(
            "id", id_column
        )

    def decode(self, piece_ids: Column) -> Column:
        """Decode piece ids to text, preserving nulls, skipping out-of-vocabulary ids and replacing invalid UTF-8."""
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_pieces(pieces: pa.Array) -> pa.Array:
            return vocabulary.decode(pieces).cast(pa.binary())

        valid_ids = F.filter(
            piece_ids, lambda piece_id: piece_id.between(0, len(vocabulary.weights) - 1)
        )
        return when(
            piece_ids.isNotNull(),
            make_valid_utf8(decode_pieces(valid_ids).cast("string")),
        )


def _sample_batch(
    batch: pa.RecordBatch, count: int, vocabulary: Vocabulary, trie: np.ndarray
) -> pa.RecordBatch:
    lattice = Lattice(vocabulary.normalised(batch["text"]), vocabulary, trie)
    keys = batch["key"].to_numpy().view("u8")
    draws = [
        lattice.draw(mix64(keys + np.uint64(draw_index))) for draw_index in range(count)
    ]
    samples_by_row = [
        GumbelSearch(lattice, row_index, key).run(draws)
        for row_index, key in enumerate(keys.tolist())
    ]
    row_indices = np.repeat(
        np.arange(len(samples_by_row)), [len(samples) for samples in samples_by_row]
    )
    paths, log_probabilities, log_inclusions = zip(
        *(sample for samples in samples_by_row for sample in samples)
    )
    offsets = lengths_to_offsets(np.fromiter(map(len, paths), np.int64))
    piece_ids = pa.ListArray.from_arrays(
        offsets, lattice.pieces.take(np.concatenate(paths))
    )
    return pa.record_batch(
        {
            "id": batch["id"].take(row_indices),
            "sample": pa.array(
                [i + 1 for samples in samples_by_row for i in range(len(samples))],
                pa.int32(),
            ),
            "piece_ids": piece_ids,
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
            "lossless": pc.equal(
                vocabulary.decode(piece_ids),
                batch["text"].take(row_indices).cast(pa.large_binary()),
            ),
        }
    )
