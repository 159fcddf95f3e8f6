"""Wu-Manber multi-pattern search over words instead of characters.

The search hashes the block of words at the end of a sliding window. A shift table gives how far the
window can advance before that block could be part of a pattern. Only when the shift is zero are
candidate patterns fetched from the block's suffix hash bucket and verified word by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripclock.llm.arrays import expand_ranges, lengths_to_offsets

BLOCK_WORDS = 3
# The text is split into lanes of this many words, whose windows all advance in one vectorised operation.
LANE_WORDS = 128
# Batch size for verifying (window, pattern) candidate pairs.
COMPARED_PAIRS = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManberTables(NamedTuple):
    """The shift table indexed by block hash, the sorted suffix block hashes, and the pattern index of each suffix."""

    shifts: np.ndarray
    suffixes: np.ndarray
    by_suffix: np.ndarray


class WuManber:
    """A matcher for equal-length patterns, given as rows of a word id matrix. Reuses prebuilt ``tables`` if given."""

    def __init__(
        self, patterns: np.ndarray, tables: WuManberTables | None = None
    ) -> None:
        self._patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(BLOCK_WORDS, self.length)
        self._table_bits = min(max((4 * num_patterns).bit_length(), 16), 24)
        self.tables = tables or self._build_tables()

    def _build_tables(self) -> WuManberTables:
        max_shift = self.length - self._block + 1
        shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        words = self._patterns.ravel()
        pattern_ends = np.arange(1, len(self._patterns) + 1) * self.length - 1
        for shift in reversed(range(max_shift)):
            shifts[self._block_hashes(words, pattern_ends - shift)] = shift
        suffixes = self._block_hashes(words, pattern_ends)
        by_suffix = np.argsort(suffixes, kind="stable")
        return WuManberTables(shifts, suffixes[by_suffix], by_suffix)

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * _MULTIPLIER
        return (hashes >> np.uint64(64 - self._table_bits)).astype(np.int64)

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions of the candidate windows, where the shift is zero."""
        ends = np.arange(self.length - 1, len(words), LANE_WORDS)
        limits = np.minimum(ends + LANE_WORDS, len(words))
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.tables.shifts[self._block_hashes(words, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words`` and the pattern index of each match."""
        candidate_ends = self._stops(words)
        hashes = self._block_hashes(words, candidate_ends)
        bucket_starts = np.searchsorted(self.tables.suffixes, hashes)
        bucket_sizes = (
            np.searchsorted(self.tables.suffixes, hashes, "right") - bucket_starts
        )
        batch_boundaries = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(bucket_sizes)[:-1] // COMPARED_PAIRS)
            )
            + 1
        )
        match_starts, match_pattern_ids = [], []
        for batch in np.split(np.arange(len(candidate_ends)), batch_boundaries):
            starts = np.repeat(
                candidate_ends[batch] - self.length + 1, bucket_sizes[batch]
            )
            pattern_ids = self.tables.by_suffix[
                expand_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            for offset in range(self.length):
                is_match = words[starts + offset] == self._patterns[pattern_ids, offset]
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            match_starts.append(starts)
            match_pattern_ids.append(pattern_ids)
        return np.concatenate(match_starts), np.concatenate(match_pattern_ids)
