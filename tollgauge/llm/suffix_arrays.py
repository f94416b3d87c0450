"""Executor-side helpers for `suffix_dedup`: assign suffixes to buckets and sort them within each bucket."""

from __future__ import annotations

from collections import Counter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SUFFIXES_PER_CHUNK = 2**14
POSITION_MASK = np.uint64(2**15 - 1)
HASH_BASE = 0x9E3779B97F4A7C15


class MinimizerBucketer:
    """Buckets each suffix by the minimizer (Schleimer et al., 2003) of its first `depth` bytes.

    That prefix contains `spread` overlapping n-grams, and their minimum hash is the bucket key. Suffixes with the
    same `depth`-byte prefix therefore share a bucket, and adjacent suffixes usually do, in runs of about
    `spread / 2`. A smaller spread gives longer n-grams and finer buckets.
    """

    def __init__(self, depth: int, spread: int):
        self.depth, self.spread = depth, spread
        self.powers, self.inverses = (
            np.full(SUFFIXES_PER_CHUNK + depth, base, np.uint64).cumprod()
            for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
        )

    def runs(self, text: bytes) -> list[tuple[int, int, int | None]]:
        """Return `(start, end, bucket)` runs of consecutive suffixes, covering all suffixes of at least `depth` bytes.

        A run whose exact bytes already occurred twice in the same chunk, as in periodic text, is a known duplicate
        and needs no sorting. Its bucket is None.
        """
        runs = []
        for offset in range(0, len(text) - self.depth + 1, SUFFIXES_PER_CHUNK):
            chunk = text[offset : offset + SUFFIXES_PER_CHUNK + self.depth - 1]
            counts = Counter()
            for start, end, bucket in self._minimizer_runs(chunk):
                counts[content := chunk[start : end + self.depth - 1]] += 1
                if counts[content] <= 2:
                    runs.append((offset + start, offset + end, bucket))
                else:
                    runs.append(
                        (
                            runs.pop()[0] if runs[-1][2] is None else offset + start,
                            offset + end,
                            None,
                        )
                    )
        return runs

    def _minimizer_runs(self, chunk: bytes) -> zip[tuple[int, int, int]]:
        ngram_size = self.depth - self.spread + 1
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(chunk, np.uint8) * self.powers[: len(chunk)],
            out=prefix_sums[1:],
        )
        hashes = (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * self.inverses[
            : len(prefix_sums) - ngram_size
        ]

        # Pack the position into the low bits, so the sliding minimum also gives its index and ties resolve leftmost.
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        while step := min(window_size, self.spread - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        buckets = hashes[minima[starts] & POSITION_MASK].view(np.int64)
        return zip(
            starts.tolist(), [*starts[1:].tolist(), len(minima)], buckets.tolist()
        )


def build_suffix_array(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for `starts`, comparing only `depth` bytes."""
    prefixes = sliding_window_view(np.frombuffer(text, np.uint8), depth)
    suffixes = starts[
        np.argsort(prefixes[starts].view(f"V{depth}").ravel(), kind="stable")
    ]
    lcp = np.zeros(len(suffixes), np.int32)
    for offset in range(0, len(suffixes) - 1, 1024):
        block = prefixes[suffixes[offset : offset + 1025]]
        differs = block[1:] != block[:-1]
        first_mismatch = differs.argmax(axis=1)
        lcp[offset + 1 : offset + len(block)] = np.where(
            (first_mismatch > 0) | differs[:, 0], first_mismatch, depth
        )
    return suffixes, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix array entry's longest match length at a smaller position, or 0 if below `min_length`.

    The longest match is with the previous or next smaller position in suffix order (Crochemore and Ilie, 2008).
    """
    previous_match = _match_with_previous_smaller(positions, lcp, min_length)
    next_match = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    longest = np.maximum(previous_match, next_match)
    return np.where(longest >= min_length, longest, 0)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each entry's LCP with the previous smaller position, by vectorized binary lifting on a sparse table."""
    sparse_table, stride, min_position, min_lcp = [], 1, positions, lcp
    while min_lcp.max() >= min_length:
        sparse_table.append((stride, min_position, min_lcp))
        min_position, min_lcp = (
            np.concatenate(
                [minima[:stride], np.minimum(minima[stride:], minima[:-stride])]
            )
            for minima in (min_position, min_lcp)
        )
        stride *= 2

    cursor = np.arange(len(positions)) - 1
    match_length = lcp
    for stride, min_position, min_lcp in reversed(sparse_table):
        all_larger = min_position.take(cursor, mode="clip") > positions
        match_length = np.where(
            all_larger,
            np.minimum(match_length, min_lcp.take(cursor, mode="clip")),
            match_length,
        )
        cursor -= stride * all_larger
    return match_length
