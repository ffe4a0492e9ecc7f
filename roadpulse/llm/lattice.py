"""Segmentation lattices that represent every SentencePiece tokenisation of a text and its probability."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from roadpulse.llm.words import (
    GOLDEN,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    mix64,
)

# SentencePiece's space marker. It is converted back to a plain space here, which takes one byte instead of three.
_SPACE_SYMBOL = "▁"
# UTF-8 character length in bytes, indexed by leading byte; 0 for continuation bytes.
_UTF8_CHAR_LENGTHS = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


class Vocabulary:
    """A model's pieces stored as a byte trie, with ``weights`` that sum to a segmentation's log-probability.

    Unigram models store log-probabilities. BPE models store only the merge order (descending frequency), so their
    probabilities are approximated with Zipf's law. ``smoothing`` scales the log-probabilities: lower values give
    more diverse segmentations.
    """

    def __init__(self, model: bytes, smoothing: float):
        processor = self._processor = SentencePieceProcessor(model_proto=model)
        surfaces = [b""] * processor.get_piece_size()
        normal_ids = []
        # Out-of-vocabulary characters use byte fallback if available, otherwise the unknown piece.
        self.fallback_ids = np.full(256, processor.unk_id())
        self.fallback_bytes = np.maximum(_UTF8_CHAR_LENGTHS, 1)
        for piece in range(len(surfaces)):
            if processor.is_byte(piece):
                byte = int(processor.id_to_piece(piece)[1:-1], 16)
                surfaces[piece], self.fallback_ids[byte], self.fallback_bytes[byte] = (
                    bytes([byte]),
                    piece,
                    1,
                )
            elif processor.is_unknown(piece):
                surfaces[piece] = processor.decode([piece]).encode()
            elif not (processor.is_control(piece) or processor.is_unused(piece)):
                surfaces[piece] = (
                    processor.id_to_piece(piece).replace(_SPACE_SYMBOL, " ").encode()
                )
                normal_ids.append(piece)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_space = processor.normalize("a").startswith(_SPACE_SYMBOL)

        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.weights = np.full(len(surfaces), smoothing * scores.min())
        self.weights[normal_ids] = smoothing * scores

        # Text can be split between two bytes that are never adjacent in a piece, except within a UTF-8 character.
        self.is_cut = np.tile(_UTF8_CHAR_LENGTHS > 0, 256)
        self.is_cut[
            [
                256 * left + right
                for piece in normal_ids
                for left, right in pairwise(surfaces[piece])
            ]
        ] = False
        transitions, terminal_states = {}, []
        for piece in normal_ids:
            state = 0
            for byte in surfaces[piece]:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            terminal_states.append(state)
        self._moves = np.array(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_states] = normal_ids

    def trie(self) -> np.ndarray:
        """Build the dense transition table: entry ``256 * state + byte`` is the next state, or 0 if there is none.

        Each task builds its own copy.
        """
        table = np.zeros(
            256 * len(self.piece_at), np.min_scalar_type(len(self.piece_at))
        )
        table[self._moves] = np.arange(1, len(self.piece_at))
        return table

    def normalised(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._processor.normalize(text).replace(_SPACE_SYMBOL, " ")
                for text in texts.to_pylist()
            ]
        )

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        data, offsets = to_byte_buffer(self._surfaces.take(pieces.flatten()))
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(pieces.value_lengths().fill_null(0).to_numpy())],
        )
        return (
            pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
            if self._adds_space
            else texts
        )


class Lattice:
    """Segmentation lattices for a batch of normalised texts.

    Each text is split into *spans* (usually words) that no piece crosses, and identical spans share nodes. A node
    is a byte position in a span, or ``end``. Its outgoing edges, ``first_edges[node]:first_edges[node + 1]``, are
    the pieces that start there. ``log_chances`` holds transition log-probabilities that already account for all
    continuations, so summing them along a path gives its log-probability.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, trie: np.ndarray):
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.is_cut[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = to_binary_array(data, boundaries).dictionary_encode()
        self.first_spans = np.searchsorted(boundaries, text_offsets)

        # Number nodes by distance from the end of their span to match the order of the backward pass.
        data, offsets = to_byte_buffer(spans.dictionary)
        distances = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        distances = distances[positions]
        self.end = len(data)
        node_at = np.empty(len(data) + 1, np.int64)
        node_at[positions] = np.arange(len(data))
        self._entries = node_at[offsets[:-1]][spans.indices.to_numpy()]
        node_at[offsets] = self.end

        self.sources, self.pieces, lengths = _build_edges(
            data, positions, distances, vocabulary, trie
        )
        self.targets = node_at[positions[self.sources] + lengths]
        self.first_edges = lengths_to_offsets(
            np.bincount(self.sources, minlength=self.end)
        )
        self.log_chances = self._normalised(
            vocabulary.weights[self.pieces],
            lengths_to_offsets(np.bincount(distances)[1:]),
        )
        self._chances = np.exp(self.log_chances)
        self._chances[self.first_edges[1:] - 1] = np.inf

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text using only that text's seed. Return the flattened edges and per-span offsets."""
        span_counts = np.diff(self.first_spans)
        span_numbers = concat_ranges(np.ones_like(span_counts), span_counts).view(
            np.uint64
        )
        rng_states = np.repeat(seeds, span_counts) + span_numbers * GOLDEN
        spans = np.arange(len(rng_states))
        nodes = self._entries
        steps = []
        lengths = np.zeros(len(spans), np.int64)
        while len(spans):
            rng_states = mix64(rng_states)
            edges = self.first_edges.take(nodes)
            variates = (rng_states >> np.uint64(11)).view(
                np.int64
            ) * 2.0**-53 - self._chances.take(edges)
            pending = np.flatnonzero(variates >= 0)
            while len(pending):
                edges[pending] += 1
                variates[pending] = residuals = variates.take(
                    pending
                ) - self._chances.take(edges.take(pending))
                pending = pending.compress(residuals >= 0)
            steps.append((spans, edges))
            lengths[spans] = len(steps)
            nodes = self.targets.take(edges)
            active = np.flatnonzero(nodes != self.end)
            spans = spans.take(active)
            nodes = nodes.take(active)
            rng_states = rng_states.take(active)
        offsets = lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int32)
        for step, (spans, edges) in enumerate(steps):
            path[offsets.take(spans) + step] = edges
        return path, offsets

    def step(self, node: int, variate: float) -> int:
        """Select an outgoing edge of ``node`` by inverse transform sampling from a uniform ``variate``."""
        edge = self.first_edges.item(node)
        while (variate := variate - self._chances.item(edge)) >= 0:
            edge += 1
        return edge

    def _normalised(self, weights: np.ndarray, level_offsets: np.ndarray) -> np.ndarray:
        """Convert edge weights to per-node transition log-probabilities using the backward algorithm."""
        log_beta = np.zeros(self.end + 1)
        for start, stop in pairwise(level_offsets):
            edges = slice(self.first_edges[start], self.first_edges[stop])
            weights[edges] += log_beta[self.targets[edges]]
            log_beta[start:stop] = np.logaddexp.reduceat(
                weights[edges], self.first_edges[start:stop] - edges.start
            )
        return weights - log_beta[self.sources]


def _build_edges(
    data: np.ndarray,
    positions: np.ndarray,
    distances: np.ndarray,
    vocabulary: Vocabulary,
    trie: np.ndarray,
) -> list[np.ndarray]:
    """Return the source node, piece id and byte length of every edge, sorted by node and then descending length."""
    nodes = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    length = 0
    first_bytes = data.take(positions)
    char_lengths = _UTF8_CHAR_LENGTHS.take(first_bytes)
    is_covered = np.zeros(len(data), bool)
    edge_batches = []
    while len(nodes):
        states = trie.take(
            256 * states + data.take(positions.take(nodes) + length)
        ).astype(np.int64)
        length += 1
        pieces = vocabulary.piece_at.take(states)
        matches = np.flatnonzero(pieces >= 0)
        sources = nodes.take(matches)
        is_covered[sources.compress(char_lengths.take(sources) == length)] = True
        edge_batches.insert(
            0, (sources, pieces.take(matches), np.full(len(matches), length, np.int16))
        )
        active = np.flatnonzero((states > 0) & (distances.take(nodes) > length))
        nodes = nodes.take(active)
        states = states.take(active)
    uncovered = np.flatnonzero(~is_covered)
    fallbacks = (
        vocabulary.fallback_ids[first_bytes[uncovered]],
        vocabulary.fallback_bytes[first_bytes[uncovered]],
    )
    edge_batches.append(
        (uncovered, fallbacks[0].astype(np.int32), fallbacks[1].astype(np.int16))
    )
    columns = [np.concatenate(column) for column in zip(*edge_batches)]
    order = np.argsort(columns[0], kind="stable")
    return [column.take(order) for column in columns]
