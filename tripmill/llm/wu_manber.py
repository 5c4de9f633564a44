"""Multi-pattern search (Wu and Manber, 1994) for equal-length patterns of integer symbols."""

import numpy as np

# The text is split into segments of this length, which are scanned in lockstep, one cursor each.
_SEGMENT_LENGTH = 256

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Shift and hash tables for a set of distinct patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(self.length, 2 if self.length < 8 else 3)
        self._hash_bits = min(24, max(12, (2 * patterns.size).bit_length()))
        symbols = patterns.ravel()
        starts = np.arange(0, patterns.size, self.length)
        max_offset = self.length - self._block
        self._shifts = np.full(
            2**self._hash_bits, max_offset + 1, np.min_scalar_type(max_offset + 1)
        )
        for offset in range(max_offset + 1):
            self._shifts[self._block_hashes(symbols, starts + offset)] = (
                max_offset - offset
            )
        buckets = self._buckets(symbols, starts)
        self._by_bucket = buckets.argsort().astype(np.int32)
        self._sorted_buckets = buckets[self._by_bucket]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        starts = self._unskipped(symbols)
        buckets = self._buckets(symbols, starts)
        cursors = np.searchsorted(self._sorted_buckets, buckets, "left")
        bucket_ends = np.searchsorted(self._sorted_buckets, buckets, "right")
        matches = np.full(len(starts), -1)
        pending = np.flatnonzero(cursors < bucket_ends)
        while len(pending):
            pattern_indices = self._by_bucket[cursors[pending]]
            windows = symbols[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self._patterns[pattern_indices]).all(axis=1)
            matches[pending[is_match]] = pattern_indices[is_match]
            cursors[pending] += 1
            pending = pending[~is_match & (cursors[pending] < bucket_ends[pending])]
        return starts[matches >= 0], matches[matches >= 0]

    def _unskipped(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows, whose last block may end a pattern."""
        num_windows = len(symbols) - self.length + 1
        cursors = np.arange(0, num_windows, _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hashes(symbols, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _buckets(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build each window's bucket key from its suffix hash (high bits) and prefix hash."""
        suffix_hashes = self._block_hashes(symbols, starts + self.length - self._block)
        return suffix_hashes << self._hash_bits | self._block_hashes(symbols, starts)

    def _block_hashes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[starts + offset].astype(np.uint64)
            ) * _GOLDEN_RATIO
        return (hashes >> (64 - self._hash_bits)).astype(np.int64)
