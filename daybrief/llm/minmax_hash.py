"""Word shingling and min-max hash signatures (Ji et al., 2013)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from daybrief.llm.batches import lengths_to_offsets, concat_ranges
from daybrief.llm.words import GOLDEN_RATIO_64, mix64, tokenize_whitespace, hash_windows

# Each permutation contributes two values to an LSH band: its minimum and its maximum.
PERMUTATIONS_PER_BAND = 3


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, as values and offsets.

    A text shorter than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = tokenize_whitespace(texts)
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
    n_shingles = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(
        hash_windows(padded, list(range(width)))[concat_ranges(starts, n_shingles)]
    )
    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def required_band_count(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands that gives a false negative rate of about ``miss_rate`` at ``similarity``."""
    collision_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return each non-empty set's minimum and maximum under every permutation, with shape ``[set, permutation, 2]``.

    Each value matches between two sets with probability equal to their Jaccard similarity, so one pass gives two
    estimates.
    """
    seeds = (
        mix64(np.arange(1, 2 * n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        >> np.uint64(32)
    ).astype(np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((len(starts), n_permutations, 2), np.uint32)
    for i, (xor_mask, multiplier) in enumerate(seeds.reshape(-1, 2)):
        np.bitwise_xor(values, xor_mask, out=permuted)
        permuted *= multiplier | np.uint32(1)
        signatures[:, i, 0] = np.minimum.reduceat(permuted, starts)
        signatures[:, i, 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def compute_band_keys(
    shingles: np.ndarray, starts: np.ndarray, n_bands: int
) -> np.ndarray:
    """Return one LSH bucket key per band for each non-empty set. Keys are seeded per band so they differ across bands."""
    signatures = compute_signatures(shingles, starts, n_bands * PERMUTATIONS_PER_BAND)
    packed_pairs = signatures.view(np.uint64).reshape(
        len(starts), n_bands, PERMUTATIONS_PER_BAND
    )
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for i in range(PERMUTATIONS_PER_BAND):
        keys = mix64(keys ^ packed_pairs[:, :, i])
    return keys.view(np.int64)
