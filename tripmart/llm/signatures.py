"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tripmart.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    hash_ngrams,
    lengths_to_offsets,
    mark_run_starts,
    mix64,
)

_ELEMENTS_PER_BATCH = 2**16


def shingle_sets(words: Words, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A non-empty but too short text is one shingle."""
    starts, hashes = words.grams(shingle_words)
    sets = [
        np.sort(hashes[start:end])
        for start, end in pairwise(np.searchsorted(starts, words.bounds).tolist())
    ]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < shingle_words)):
        sets[i] = hash_ngrams(
            words.hashes()[words.bounds[i] : words.bounds[i + 1]], words.counts[i]
        )
    return [shingles[mark_run_starts(shingles)] for shingles in sets]


def super_min_hash(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute one signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element seeds a random permutation of the slots and produces the candidate value ``rank + fraction``
    for the slot at each rank. Each slot keeps its minimum. Because no element can assign a low value to
    two slots, the estimate has lower variance than with independent hash functions.
    """
    signatures = np.full((len(sets), num_slots), num_slots << 32, np.uint64)
    elements = np.concatenate(sets)
    offsets = lengths_to_offsets(list(map(len, sets)))
    set_ids = np.repeat(np.arange(len(sets)), np.diff(offsets))
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch_slice = slice(start, start + _ELEMENTS_PER_BATCH)
        _update_signatures(elements[batch_slice], set_ids[batch_slice], signatures)
    return signatures


def _update_signatures(
    seeds: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Update signatures in place with Fisher-Yates shuffles vectorised over elements. Values are 32.32 fixed point."""
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(seeds)
    )
    perm_offsets = np.arange(len(seeds)) * num_slots
    signature_offsets = set_ids * num_slots
    active_sets, counts = np.unique(set_ids, return_counts=True)
    for rank in range(num_slots):
        seeds = seeds + GOLDEN_RATIO_64
        random_bits = mix64(seeds)
        swap_indices = (
            perm_offsets
            + rank
            + ((random_bits >> 32) * np.uint64(num_slots - rank) >> 32).view(np.int64)
        )
        slots = signature_offsets + permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            slots,
            random_bits & np.uint64(2**32 - 1) | np.uint64(rank << 32),
        )

        # Early stopping: a set is finished once no later rank can lower any of its slot values.
        is_active = signatures[active_sets].max(axis=1) >> 32 > rank
        if not is_active.any():
            return
        if not is_active.all():
            mask = np.repeat(is_active, counts)
            seeds = seeds[mask]
            perm_offsets = perm_offsets[mask]
            signature_offsets = signature_offsets[mask]
            active_sets = active_sets[is_active]
            counts = counts[is_active]


def band_width(size: int, threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false-negative rate at ``threshold`` is at most ``miss_rate``."""
    widths = [
        width
        for width in range(1, size + 1)
        if (1 - threshold**width) ** (size // width) <= miss_rate
    ]
    if not widths:
        raise ValueError(
            f"A signature of {size} slots is too short for a threshold of {threshold}"
        )
    return max(widths)


def compute_band_hashes(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding by band index so that different bands do not share hashes."""
    num_bands = signatures.shape[1] // width
    hashes = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for slot in range(width):
        hashes = mix64(hashes + signatures[:, slot : num_bands * width : width])
    return hashes.view(np.int64)
