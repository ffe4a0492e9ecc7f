"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from roadpulse.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    chunk_texts,
)

# Bytes of text over which words are deduplicated, and bytes of text per tokenizer call.
_CHUNK_BYTES = 32 << 20
_CALL_BYTES = 16 << 10
# A plain word consists of Latin, Greek or Cyrillic letters that lowercase to a single character, plus optional
# trailing punctuation. Plain words are joined and encoded in groups of _RUN_WORDS.
_PLAIN_WORD_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-įı-ɏα-ωА-я]+)(?P<rest>[.,;:!?]*)$"
_RUN_WORDS = 64
_PROBE_TEXT = "It's  1984,\tand\nnaïve words: don't\r\nSTOP here. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes full texts without special tokens and appends ``end_id``. The tokenizer is shipped with the tasks."""

    def __init__(self, path: str, end_id: int):
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._end_id = end_id
        vocab = tokenizer.get_vocab()
        self.id_count = max(*vocab.values(), end_id) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.id_count, bool)
        self._ends_word[
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)]
        ] = True
        # A tokenizer that discards whitespace and case encodes words independently, so each distinct word only needs
        # encoding once. Other tokenizers fail this probe and fall back to encoding full texts.
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._encode_words(tokenizer, probe) == self._encode(
            tokenizer, probe
        )

    def packed_ids(self, text: Column) -> Column:
        """Encode a text as packed binary ids of ``id_type``. A null or empty text yields only the end-of-text id."""

        @arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Avoid oversubscribing the CPU: Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(self._definition)
            encode_fn = self._encode_words if self._by_word else self._encode
            end_bytes = np.array(self._end_id, self.id_type).tobytes()
            for texts in _gathered(batches):
                yield pc.binary_join_element_wise(
                    encode_fn(tokenizer, texts).cast(pa.binary()), end_bytes, b""
                )

        return encode(coalesce(text, lit("")))

    def _encode(self, tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.large_binary())]
        for chunk in chunk_texts(texts, _CALL_BYTES):
            encodings = tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(itertools.chain.from_iterable(ids), self.id_type)
            parts.append(
                to_binary_array(
                    flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                )
            )
        return pa.concat_arrays(parts)

    def _encode_words(self, tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        text_offsets = words.offsets.to_numpy()
        words = words.values.dictionary_encode()
        encoded_words = self._encode_distinct(tokenizer, words.dictionary)
        parts = []
        for chunk in chunk_texts(texts):
            offsets = text_offsets[chunk.start : chunk.stop + 1]
            data, byte_offsets = to_byte_buffer(
                encoded_words.take(words.indices[offsets[0] : offsets[-1]])
            )
            parts.append(to_binary_array(data, byte_offsets[offsets - offsets[0]]))
        return pa.concat_arrays(parts)

    def _encode_distinct(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode distinct words, lowercasing plain words and splitting off their punctuation to reduce cardinality."""
        stems, remainders = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        stems = pc.utf8_lower(stems).dictionary_encode()
        remainders = pc.coalesce(remainders, words).dictionary_encode()
        stem_ids = (
            self._encode_stems(tokenizer, stems.dictionary)
            .take(stems.indices)
            .fill_null(b"")
        )
        remainder_ids = self._encode(tokenizer, remainders.dictionary).take(
            remainders.indices
        )
        return pc.binary_join_element_wise(
            stem_ids, remainder_ids, pa.scalar(b"", pa.large_binary())
        )

    def _encode_stems(self, tokenizer: Tokenizer, stems: pa.Array) -> pa.Array:
        """Encode plain words in space-joined groups, which is much faster than encoding them individually.

        Plain words need no normalisation, so it is skipped. The output is split back into words at end-of-word tokens.
        """
        stem_tokenizer = Tokenizer(tokenizer.model)
        stem_tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        groups = pa.ListArray.from_arrays(
            [*range(0, len(stems), _RUN_WORDS), len(stems)], stems
        )
        ids = to_byte_buffer(self._encode(stem_tokenizer, pc.binary_join(groups, " ")))[
            0
        ].view(self.id_type)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_binary_array(ids, np.append(0, ends))
            if len(ends) == len(stems)
            else self._encode(tokenizer, stems)
        )


def _gathered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Rebatch texts into arrays of about ``_CHUNK_BYTES``, regardless of the input batch size."""
    parts, buffered_bytes = [], 0
    for texts in batches:
        for chunk in chunk_texts(texts):
            parts.append(texts[chunk])
            buffered_bytes += parts[-1].nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                combined = pa.concat_arrays(parts)
                parts = []
                buffered_bytes = 0
                yield combined
    if parts:
        combined, parts = pa.concat_arrays(parts), []
        yield combined
