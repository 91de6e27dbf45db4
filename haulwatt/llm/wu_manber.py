"""Wu-Manber (1994) multi-pattern string matching, with the scan vectorised in numpy."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np

from haulwatt.llm.words import HASH_MULTIPLIER, WordBuffer

# A table's maximum shift is bounded by its shortest pattern, so patterns are grouped at these length boundaries.
_LENGTH_CLASSES = (8, 16, 32)
_MAX_SUFFIX_BYTES = 128
_MAX_TABLE_BITS = 24
_LANE_BYTES = 512


class _ShiftTable:
    """Shift table and hash buckets for patterns of similar length, built from their last ``suffix_len`` bytes."""

    def __init__(
        self,
        source: WordBuffer,
        pattern_ids: np.ndarray,
        ends: np.ndarray,
        suffix_len: int,
    ):
        self._reach = suffix_len
        self._block = min(8, (suffix_len + 1) // 2)
        self._bits = min(
            (8 * min(len(ends) * suffix_len, source.size)).bit_length(), _MAX_TABLE_BITS
        )
        self._shifts = np.full(1 << self._bits, suffix_len - self._block + 1, np.uint8)
        for shift in reversed(range(suffix_len - self._block + 1)):
            self._shifts[self._slots(source, ends - shift)] = shift
        keys = self._bucket_keys(source, ends)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order].astype(np.int32)

    def _hashes(self, text: WordBuffer, ends: np.ndarray) -> np.ndarray:
        return text.blocks(ends - self._block, self._block) * HASH_MULTIPLIER

    def _slots(self, text: WordBuffer, ends: np.ndarray) -> np.ndarray:
        return (self._hashes(text, ends) >> 64 - self._bits).view(np.int64)

    def _bucket_keys(self, text: WordBuffer, ends: np.ndarray) -> np.ndarray:
        """Build keys from the last block's hash (the bucket) and the first block's hash (the sort order within it)."""
        suffix = self._hashes(text, ends)
        prefix = self._hashes(text, ends - self._reach + self._block)
        return (suffix >> 32 << 32) | (prefix >> 32)

    def _stops(self, text: WordBuffer) -> np.ndarray:
        """Return the positions with a zero shift, scanning all lanes of the text in lockstep with one cursor each."""
        cursors = np.arange(self._reach, text.size + 1, _LANE_BYTES)
        limits = np.minimum(cursors + _LANE_BYTES, text.size + 1)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(positions)

    def candidates(self, text: WordBuffer) -> Iterator[tuple[np.ndarray, list[int]]]:
        """Return the pattern indexes of each matching bucket, with their candidate end positions in the text."""
        positions = self._stops(text)
        keys = self._bucket_keys(text, positions)
        bucket_starts = np.minimum(
            np.searchsorted(self._keys, keys), len(self._keys) - 1
        )
        matched = self._keys[bucket_starts] == keys
        bucket_ends = np.searchsorted(self._keys, keys[matched], "right")
        positions_by_bucket = defaultdict(list)
        for position, lo, hi in zip(
            positions[matched].tolist(),
            bucket_starts[matched].tolist(),
            bucket_ends.tolist(),
        ):
            positions_by_bucket[lo, hi].append(position)
        return (
            (self._patterns[lo:hi], ends)
            for (lo, hi), ends in positions_by_bucket.items()
        )


class PatternSet:
    """Patterns stored as byte ranges of a single buffer, so that overlapping patterns share memory."""

    def __init__(self, source: WordBuffer, starts: np.ndarray, ends: np.ndarray):
        self._data = source.data
        self._starts = starts
        self._ends = ends
        lengths = ends - starts
        classes = np.digitize(lengths, _LENGTH_CLASSES)
        groups = (
            np.flatnonzero(classes == length_class)
            for length_class in np.unique(classes)
        )
        self._tables = [
            _ShiftTable(
                source,
                group,
                ends[group],
                min(int(lengths[group].min()), _MAX_SUFFIX_BYTES),
            )
            for group in groups
        ]

    def _by_spelling(self, pattern_ids: np.ndarray) -> dict[bytes, list[int]]:
        ids_by_bytes = defaultdict(list)
        for pattern_id, start, end in np.column_stack(
            [pattern_ids, self._starts[pattern_ids], self._ends[pattern_ids]]
        ).tolist():
            ids_by_bytes[self._data[start:end]].append(pattern_id)
        return ids_by_bytes

    def occurrences(self, text: WordBuffer) -> Iterator[tuple[list[int], int, int]]:
        """Yield ``(pattern indexes, start, end)`` for every match, including overlapping ones.

        Each position costs one comparison per distinct length in its bucket, however many patterns share a suffix.
        """
        for table in self._tables:
            for bucket, ends in table.candidates(text):
                ids_by_bytes = self._by_spelling(bucket)
                for end, length in product(ends, set(map(len, ids_by_bytes))):
                    if length <= end and (
                        pattern_ids := ids_by_bytes.get(text.data[end - length : end])
                    ):
                        yield pattern_ids, end - length, end
