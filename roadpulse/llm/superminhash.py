"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from roadpulse.llm.words import GOLDEN, lengths_to_offsets, hash_words, mix64

# Each signature value packs a rank into its upper 32 bits and a uniform fraction into its lower 32 bits.
_HALF_BITS = np.uint64(32)
_FRACTION_MASK = np.uint64(0xFFFFFFFF)
_UNSET = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles as a flat array and offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words; a text with no words yields none.
    """
    words = hash_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        window_hashes = mix64(
            window_hashes + padded[position : position + len(window_hashes)]
        )
    starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = np.concatenate(
        [
            np.sort(window_hashes[start : start + size])
            for start, size in zip(starts, sizes)
        ]
    )
    offsets = lengths_to_offsets(sizes)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Compute a ``size``-slot signature per set. A slot's collision probability is the two sets' Jaccard similarity.

    Each element permutes the slots with a Fisher-Yates shuffle, and its candidate value for the ``rank``-th slot is
    ``rank`` plus a uniform fraction. Each slot keeps the minimum. Because no element can rank first in two slots,
    the slots are negatively correlated and the estimate has lower variance than MinHash. A set exits early once all
    its slots are filled, since later ranks cannot lower any value; a large set needs only one candidate per element.
    """
    signatures = np.full((len(offsets) - 1, size), _UNSET)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    rng_states = elements ^ mix64(np.array([seed], np.uint64))
    active_sets = np.flatnonzero(np.diff(offsets))
    permutations = permutation_starts = None
    for rank in range(size):
        rng_states = rng_states + GOLDEN
        draws = mix64(rng_states)
        slots = swap_indices = rank + (
            ((draws >> _HALF_BITS) * np.uint64(size - rank)) >> _HALF_BITS
        ).view(np.int64)
        if rank:
            slots = permutations[permutation_starts + swap_indices]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * size + slots,
            (draws & _FRACTION_MASK) | np.uint64(rank) << _HALF_BITS,
        )

        has_unset_slot = signatures[active_sets].max(axis=1) == _UNSET
        if not has_unset_slot.any():
            break
        if not has_unset_slot.all():
            active_sets = active_sets[has_unset_slot]
            active = np.flatnonzero(np.isin(set_ids, active_sets, kind="table"))
            set_ids = set_ids[active]
            rng_states = rng_states[active]
            swap_indices = swap_indices[active]
            permutation_starts = permutation_starts[active] if rank else None
        if not rank:
            # Only elements of small sets survive the first pass and need their permutations materialised.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(set_ids)
            )
            permutation_starts = np.arange(len(set_ids)) * size
        permutations[permutation_starts + swap_indices] = permutations[
            permutation_starts + rank
        ]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, seeded per band so that bands hash independently."""
    keys = np.tile(
        np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN, (len(signatures), 1)
    )
    for row in signatures.reshape(len(signatures), -1, n_bands).swapaxes(0, 1):
        keys = mix64(keys ^ row)
    return keys.view(np.int64)
