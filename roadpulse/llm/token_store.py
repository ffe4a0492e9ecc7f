"""Entropy-coded storage for a tokenised corpus, sorted by document id.

A store is a directory of three Parquet tables, so Spark's usual commit, file splitting and pruning apply:

``frequencies``  the rANS frequency table shared by all blocks, computed over the whole corpus.
``frames``       one file per shard (a range of document ids). A frame is a row that holds whole documents: their ids
                 and lengths with a checksum, and the rANS checkpoints and words of their token blocks.
``shards``       the starting token offset of each shard. It is written last and marks the store as complete.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from roadpulse import settings
from roadpulse.llm.rans import (
    BLOCK_IDS,
    CHECKPOINT,
    RansCoder,
    CorruptDataError,
    normalize_frequencies,
)
from roadpulse.llm.tokenizing import TextEncoder
from roadpulse.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    chunk_by_size,
    chunk_texts,
    limit_arrow_batch_size,
)
from roadpulse.workspace import ScratchSpace

_FREQUENCY_SCHEMA = "token_id long, frequency long"
_SHARD_SCHEMA = "shard long, start long"
_FRAME_SCHEMA = (
    "shard long, offset long, n_tokens long, first_doc_id long, last_doc_id long, "
    "documents binary, documents_crc32 long, checkpoints binary, words binary"
)
# Frames are large and already compressed. Small row groups let many tasks read one file.
_FRAME_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.statistics.truncate.length": "16",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    id_column: str = "doc_id",
    text_column: str = "text",
    frame_tokens: int = 1 << 21,
    shard_tokens: int = 1 << 27,
) -> None:
    """Encode every text and write a new store at ``path``. The texts are read and tokenised once.

    A null or empty text is stored as just the end-of-text id. A text longer than ``frame_tokens`` gets its own frame.
    Rows with duplicate integer ids are all stored, with ties broken by a hash of their tokens. Rows with a null id
    cannot be ordered and are dropped. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    id_type = encoder.id_type
    limit_arrow_batch_size(spark)
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    encoded = texts.filter("id IS NOT NULL").select(
        "id", encoder.packed_ids(col("text")).alias("tokens")
    )
    with ScratchSpace(spark, "tokens") as scratch:
        encoded = scratch.store(encoded, compression="zstd")
        counts = _count_tokens(encoded, encoder.id_count, id_type)
        frequencies = normalize_frequencies(counts)
        table = pa.table(
            {"token_id": np.arange(len(frequencies)), "frequency": frequencies}
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            coder, offset = RansCoder(frequencies), 0
            for documents in _rebatch_into_frames(
                batches, frame_tokens * id_type.itemsize
            ):
                frame = _encode_frame(documents, id_type, coder, offset)
                offset += frame["n_tokens"]
                yield pa.RecordBatch.from_pylist([frame])

        n_shards = max(
            settings.get_shuffle_partitions(spark),
            math.ceil(counts.sum() / shard_tokens),
        )
        ordered = encoded.withColumn("tie", xxhash64("tokens")).repartitionByRange(
            n_shards, "id", "tie"
        )
        ordered = (
            ordered.sortWithinPartitions("id", "tie")
            .drop("tie")
            .withColumn("shard", spark_partition_id())
        )
        ordered.mapInArrow(encode_partition, _FRAME_SCHEMA).write.options(
            **_FRAME_OPTIONS
        ).parquet(f"{path}/frames")

    sizes = sorted(
        spark.read.schema(_FRAME_SCHEMA)
        .parquet(f"{path}/frames")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    starts = itertools.accumulate((size for _, size in sizes), initial=0)
    shard_index = [
        {"shard": shard, "start": start} for (shard, _), start in zip(sizes, starts)
    ]
    table = pa.Table.from_pylist(
        shard_index, pa.schema({"shard": pa.int64(), "start": pa.int64()})
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/shards")


def read_token_store(
    spark: SparkSession,
    path: str,
    first_id: int = -(2**63),
    last_id: int = 2**63 - 1,
    packed: bool = False,
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its token offset in the corpus) and ``token_ids``.

    Only blocks covering document ids ``first_id`` through ``last_id`` are decoded. ``token_ids`` is an array, or with
    ``packed`` a binary value of little-endian 32-bit integers. A corrupt frame fails the task that reads it.
    """
    table = (
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    frequencies = table.sort_by("token_id")["frequency"].to_numpy()
    shard_starts = dict(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").collect()
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for batch in batches:
            for row_index in range(len(batch)):
                (frame,) = batch.slice(row_index, 1).to_pylist()
                doc_ids, offsets, ids = _decode_frame(frame, coder, first_id, last_id)
                starts = shard_starts[frame["shard"]] + frame["offset"] + offsets[:-1]
                offsets = offsets - offsets[0]
                if packed:
                    token_ids = to_binary_array(ids, offsets).cast(pa.binary())
                else:
                    token_ids = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "token_ids": token_ids}
                )

    frames = spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")
    matching_frames = frames.filter(
        (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
    )
    return matching_frames.mapInArrow(
        decode_partition,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


def _count_tokens(encoded: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["tokens"]):
                counts += np.bincount(
                    to_byte_buffer(batch["tokens"][chunk])[0].view(id_type),
                    minlength=vocab_size,
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    totals = (
        encoded.select("tokens")
        .mapInArrow(count_partition, _FREQUENCY_SCHEMA)
        .groupBy("token_id")
        .sum("frequency")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _rebatch_into_frames(
    batches: Iterator[pa.RecordBatch], frame_bytes: int
) -> Iterator[pa.Table]:
    """Regroup documents into one table per frame, each with about ``frame_bytes`` of tokens."""
    remainder = []
    for batch in batches:
        documents = pa.Table.from_batches([*remainder, batch])
        *full_chunks, last_chunk = chunk_by_size(
            pc.binary_length(documents["tokens"]).to_numpy(), frame_bytes
        )
        yield from (documents[chunk] for chunk in full_chunks)
        remainder = documents[last_chunk].combine_chunks().to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _encode_frame(
    documents: pa.Table, id_type: np.dtype, coder: RansCoder, offset: int
) -> dict:
    data, byte_offsets = to_byte_buffer(documents["tokens"].combine_chunks())
    token_ids = data.view(id_type)
    doc_ids = documents["id"].to_numpy()
    doc_index = np.array(
        [doc_ids, np.diff(byte_offsets) // id_type.itemsize], "<i8"
    ).tobytes()
    checkpoints, words = coder.encode(token_ids)
    return {
        "shard": documents["shard"][0].as_py(),
        "offset": offset,
        "n_tokens": len(token_ids),
        "first_doc_id": int(doc_ids[0]),
        "last_doc_id": int(doc_ids[-1]),
        "documents": doc_index,
        "documents_crc32": zlib.crc32(doc_index),
        "checkpoints": checkpoints.tobytes(),
        "words": words.tobytes(),
    }


def _decode_frame(
    frame: dict, coder: RansCoder, first_id: int, last_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a frame's documents in an id range into their ids, token offsets in the frame and concatenated tokens."""
    if zlib.crc32(frame["documents"]) != frame["documents_crc32"]:
        raise CorruptDataError(
            "A frame's list of documents does not match its checksum."
        )
    doc_ids, lengths = np.frombuffer(frame["documents"], "<i8").reshape(2, -1)
    start = np.searchsorted(doc_ids, first_id)
    stop = np.searchsorted(doc_ids, last_id, "right")
    offsets = lengths_to_offsets(lengths)[start : max(start, stop) + 1]
    first_block, offset_in_block = divmod(offsets[0], BLOCK_IDS)
    checkpoints = np.frombuffer(frame["checkpoints"], CHECKPOINT)[
        first_block : offsets[-1] // BLOCK_IDS + 1
    ]
    token_ids = coder.decode(checkpoints, np.frombuffer(frame["words"], "<u4"))
    return (
        doc_ids[start:stop],
        offsets,
        token_ids[offset_in_block : offset_in_block + offsets[-1] - offsets[0]],
    )
