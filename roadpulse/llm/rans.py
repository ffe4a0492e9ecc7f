"""Static rANS (range asymmetric numeral systems; Duda, 2013) entropy coding for token ids.

Ids are split into blocks. Within a block, eight interleaved coder states share one stream of 32-bit words. Each
block's checkpoint stores its word offset, its initial decoder states and the CRC-32 of its ids. Blocks depend only on
the frequency table, so any contiguous range can be decoded independently, and NumPy vectorises across blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

from roadpulse.llm.words import lengths_to_offsets

BLOCK_IDS = 8192
LANES = 8
CHECKPOINT = np.dtype(
    [("first_word", "<u8"), ("ids", "<u4"), ("crc32", "<u4"), ("states", "<u8", LANES)]
)

# Between symbols, each state stays in [2**31, 2**63).
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)


class CorruptDataError(ValueError):
    """Raised when stored ids do not match their checksum."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to a power of two, giving every observed symbol at least 1."""
    is_observed = counts > 0
    if not is_observed.any():
        return np.ones(1, np.int64)
    total = 1 << max(16, int(is_observed.sum()).bit_length() + 4)
    frequencies = is_observed + (
        counts / counts.sum() * (total - is_observed.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    def __init__(self, frequencies: np.ndarray):
        total = int(frequencies.sum())
        self._bits = np.uint64(total.bit_length() - 1)
        # An extra symbol pads the last block. It has probability 1, so encoding it leaves the state unchanged.
        self._filler = len(frequencies)
        self._frequencies = np.append(frequencies, total).astype(np.uint64)
        self._starts = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )
        self._symbol_at = np.repeat(
            np.arange(self._filler, dtype=np.min_scalar_type(self._filler)), frequencies
        )

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more ids into ``(checkpoints, words)``. Every id must be in the frequency table."""
        n_blocks = -(-len(ids) // BLOCK_IDS)
        n_steps = -(-min(len(ids), BLOCK_IDS) // LANES)
        symbols = np.full(
            n_blocks * n_steps * LANES, self._filler, self._symbol_at.dtype
        )
        symbols[: len(ids)] = ids
        symbols = (
            symbols.reshape(n_blocks, n_steps, LANES)
            .swapaxes(0, 1)
            .reshape(n_steps, -1)
        )
        states = np.full(n_blocks * LANES, _STATE_LOWER_BOUND)
        words = np.empty(symbols.shape, "<u4")
        is_emitted = np.empty(symbols.shape, bool)
        for step in reversed(range(n_steps)):
            frequencies = self._frequencies.take(symbols[step])
            words[step] = states
            is_emitted[step] = states >> (np.uint64(63) - self._bits) >= frequencies
            quotients, remainders = np.divmod(
                states >> is_emitted[step] * _WORD_BITS, frequencies
            )
            states = (
                (quotients << self._bits)
                + remainders
                + self._starts.take(symbols[step])
            )

        is_emitted = _reshape_by_block(is_emitted)
        checkpoints = np.zeros(n_blocks, CHECKPOINT)
        checkpoints["first_word"] = lengths_to_offsets(
            np.count_nonzero(is_emitted, axis=1)
        )[:-1]
        checkpoints["ids"] = np.minimum(
            len(ids) - np.arange(n_blocks) * BLOCK_IDS, BLOCK_IDS
        )
        checkpoints["crc32"], checkpoints["states"] = _compute_block_checksums(
            ids
        ), states.reshape(n_blocks, LANES)
        return checkpoints, _reshape_by_block(words).take(np.flatnonzero(is_emitted))

    def decode(self, checkpoints: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Decode one or more consecutive blocks into 32-bit ids. Raise ``CorruptDataError`` on a checksum mismatch."""
        states = checkpoints["states"].flatten()
        cursors = checkpoints["first_word"].astype(np.int64)
        symbols = np.empty(
            (-(-min(int(checkpoints["ids"].max()), BLOCK_IDS) // LANES), len(states)),
            "<u4",
        )
        words = np.append(words, np.uint32(0))
        slot_mask = np.uint64(len(self._symbol_at) - 1)
        for step in range(len(symbols)):
            slots = states & slot_mask
            symbols[step] = decoded = self._symbol_at.take(slots.view(np.int64)).astype(
                np.int64
            )
            states = (
                self._frequencies.take(decoded) * (states >> self._bits)
                + slots
                - self._starts.take(decoded)
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            read_counts = np.bincount(renorm_lanes // LANES, minlength=len(cursors))
            cursors += read_counts
            word_indices = np.repeat(
                cursors - read_counts.cumsum(), read_counts
            ) + np.arange(len(renorm_lanes))
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
                word_indices, mode="clip"
            )
        ids = _reshape_by_block(symbols).ravel()[: checkpoints["ids"].sum()]
        if _compute_block_checksums(ids) != checkpoints["crc32"].tolist():
            raise CorruptDataError("A block of token ids does not match its checksum.")
        return ids


def _reshape_by_block(by_step: np.ndarray) -> np.ndarray:
    """Rearrange an array from one row per step (all lanes) to one row per block (all steps)."""
    n_blocks = by_step.shape[1] // LANES
    return (
        by_step.reshape(len(by_step), n_blocks, LANES)
        .swapaxes(0, 1)
        .reshape(n_blocks, -1)
    )


def _compute_block_checksums(ids: np.ndarray) -> list[int]:
    return [
        zlib.crc32(np.asarray(ids[start : start + BLOCK_IDS], "<u4"))
        for start in range(0, len(ids), BLOCK_IDS)
    ]
