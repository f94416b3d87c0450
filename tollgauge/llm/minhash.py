"""Shingle sets and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class MinHasher:
    """One-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017).

    Each shingle is hashed once. The hash range is split into bins, and the signature holds each bin's minimum hash.
    An empty bin follows its own probe sequence, which is the same for all texts, and copies the first non-empty bin.
    """

    def __init__(self, shingle_words: int, bands: int, band_rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self.shingle_words = shingle_words
        self.bins = bands * band_rows
        self.offset = rng.integers(2**64, dtype=np.uint64)
        self.band_factors = (
            rng.integers(2**64, size=(bands, band_rows), dtype=np.uint64) | 1
        )
        # Entry [i, j] is the position of bin j in bin i's probe sequence.
        self.attempts = rng.permuted(
            np.tile(np.arange(self.bins, dtype=np.uint16), (self.bins, 1)), axis=1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text shorter than one shingle counts as one if it has words."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = self.offset
        for position in range(width):
            hashes = _splitmix64(
                hashes + word_hashes[position : len(word_hashes) - width + 1 + position]
            )
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per bin. Two non-empty sets collide in a bin with probability equal to their Jaccard similarity."""
        bins = ((shingles >> 32) * self.bins >> 32).astype(np.intp)
        is_bin_min = np.append(True, bins[1:] != bins[:-1])
        occupied_bins = bins[is_bin_min]
        min_hashes = shingles[is_bin_min]
        empty_bins = np.delete(np.arange(self.bins), occupied_bins)
        signature = np.empty(self.bins, np.uint64)
        signature[occupied_bins] = min_hashes
        signature[empty_bins] = min_hashes[
            self.attempts[empty_bins].take(occupied_bins, axis=1).argmin(axis=1)
        ]
        return signature

    def sketch(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the size of a text's shingle set and its LSH bucket for each band. An empty set has no buckets."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self.band_factors.shape)
        return len(shingles), (bands * self.band_factors).sum(axis=1).view(np.int64)
