from __future__ import annotations

import itertools
import shutil
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, overlay
from tokenizers import Tokenizer

from roadpulse.llm.rans import (
    BLOCK_IDS,
    RansCoder,
    CorruptDataError,
    normalize_frequencies,
)
from roadpulse.llm.token_store import read_token_store, write_token_store
from roadpulse.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "ΟΔΟΣ \u0301a İ 'S\u2003x",
    generate_text(Random(0), 30_000),
    *(generate_text(Random(n), 90) for n in range(80)),
]
ROWS = list(zip(Random(0).sample(range(-200, 200), len(TEXTS)), TEXTS))


def make_skewed_ids(count: int) -> tuple[np.ndarray, RansCoder]:
    ids = np.random.default_rng(count).zipf(1.2, count) % 70_000
    return ids, RansCoder(normalize_frequencies(np.bincount(ids)))


@pytest.mark.parametrize(
    "count", [1, 7, 9, BLOCK_IDS, BLOCK_IDS + 1, 5 * BLOCK_IDS - 3]
)
def test_rans_round_trip_preserves_ids(count):
    ids, coder = make_skewed_ids(count)
    assert coder.decode(*coder.encode(ids)).tolist() == ids.tolist()


def test_encoded_size_is_close_to_entropy():
    ids, coder = make_skewed_ids(400_000)
    entropy_bits = -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    assert 8 * sum(part.nbytes for part in coder.encode(ids)) < 1.02 * entropy_bits


def test_blocks_decode_independently_and_isolate_corruption():
    ids, coder = make_skewed_ids(3 * BLOCK_IDS)
    checkpoints, words = coder.encode(ids)
    # Flip one bit to corrupt the first block.
    words[5] ^= 1
    assert (
        coder.decode(checkpoints[1:2], words).tolist()
        == ids[BLOCK_IDS : 2 * BLOCK_IDS].tolist()
    )
    with pytest.raises(CorruptDataError):
        coder.decode(checkpoints[:1], words)


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_store_round_trip_matches_tokenizer_output(cramped, tmp_path, name, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    path = str(tmp_path)
    write_token_store(
        documents(cramped, ROWS),
        path,
        TextEncoder(resolve_tokenizer_path(name), end_id),
        frame_tokens=2_000,
    )
    doc_ids, texts = zip(*sorted(ROWS))
    tokens = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    expected = list(
        zip(doc_ids, itertools.accumulate(map(len, tokens), initial=0), tokens)
    )
    assert sorted(read_token_store(cramped, path).collect()) == expected
    frames = (
        cramped.read.parquet(f"{path}/frames")
        .select("_metadata.file_name", "offset", "first_doc_id")
        .collect()
    )
    assert len({frame.file_name for frame in frames}) > 1
    assert sorted(frames) == sorted(frames, key=lambda frame: frame.first_doc_id)


def test_per_word_encoding_matches_tokenizer_for_each_character(spark, encoder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    texts = [
        f"{char} A{char}b, {char}{char}. x{char}'s" for char in map(chr, range(0x3100))
    ]
    actual = (
        documents(spark, enumerate(texts))
        .select("doc_id", encoder.packed_ids(col("text")))
        .collect()
    )
    expected = [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder._by_word
    assert [
        np.frombuffer(ids, encoder.id_type).tolist() for _, ids in sorted(actual)
    ] == expected


def test_range_read_returns_only_matching_doc_ids(spark, tmp_path, encoder):
    write_token_store(
        documents(spark, [(2 * n, generate_text(Random(n), 900)) for n in range(60)]),
        str(tmp_path),
        encoder,
    )
    all_rows = sorted(read_token_store(spark, str(tmp_path)).collect())
    for first_id, last_id in ((21, 77), (24, 24), (25, 25), (500, 600)):
        actual = read_token_store(spark, str(tmp_path), first_id, last_id).collect()
        assert sorted(actual) == [
            row for row in all_rows if first_id <= row.doc_id <= last_id
        ]


def test_keeps_duplicate_doc_ids_and_drops_null_doc_ids(spark, tmp_path, encoder):
    write_token_store(
        documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c")]),
        str(tmp_path),
        encoder,
    )
    actual = read_token_store(spark, str(tmp_path)).collect()
    assert sorted(row[:2] for row in actual) == [(1, 0), (1, 2), (1, 4)]
    assert len({row.token_ids[0] for row in actual}) == 2


@pytest.mark.parametrize("column", ["documents", "checkpoints", "words"])
def test_corrupt_frame_raises_checksum_error(spark, tmp_path, encoder, column):
    write_token_store(documents(spark, ROWS[-9:]), f"{tmp_path}/whole", encoder)
    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns("frames"),
    )
    # Overwrite a few bytes to simulate corruption.
    corrupted_col = overlay(column, lit(b"???"), 13)
    frames_df = spark.read.parquet(f"{tmp_path}/whole/frames")
    frames_df.withColumn(column, corrupted_col).write.parquet(
        f"{tmp_path}/damaged/frames"
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, f"{tmp_path}/damaged").collect()


def test_empty_input_produces_empty_store(spark, tmp_path, encoder):
    write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
