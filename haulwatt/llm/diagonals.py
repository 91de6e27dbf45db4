"""Align two tokenizations of the same bytes by skipping matching runs along diagonals.

Where the tokenizations agree, token i of A ends at the same offset as token i + shift of B. Such a run is skipped
with a galloping search, which compares slices of the two end-offset arrays that double in length. Where they
differ, tokens are paired one by one until the next shared boundary, which determines the next shift.

The input is split at shared boundaries into independent lanes, and these steps are vectorized across lanes in NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Interval, in tokens of A, between candidate lane boundaries. A lane starts only if a token of B also ends there.
_LANE_TOKENS = 64


class Links(NamedTuple):
    """Ordered index pairs of overlapping tokens, with a flag marking the last pair of each alignment group."""

    a: np.ndarray
    b: np.ndarray
    closes_group: np.ndarray


def matching_run_lengths(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Count each lane's consecutive tokens with equal end offsets, starting at ``a`` and ``b``, up to ``limits``."""
    run_lengths = (ends_a[a] == ends_b[b]).astype(np.intp)
    lanes = np.flatnonzero(run_lengths)
    n_compared = 1
    width = 2
    while len(lanes):
        lookahead = np.arange(n_compared, n_compared + width)[:, None]
        is_match = ends_a.take(a[lanes] + lookahead, mode="clip") == ends_b.take(
            b[lanes] + lookahead, mode="clip"
        )
        n_compared, width = n_compared + width, 2 * width
        run_lengths[lanes] = n_matched = np.where(is_match, n_compared, lookahead).min(
            axis=0
        )
        lanes = lanes[(n_matched == n_compared) & (limits[lanes] > n_compared)]
    return np.minimum(run_lengths, limits)


def _resolve_groups(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    end_signs: np.ndarray,
) -> None:
    """Advance each lane past one alignment group, updating ``a`` and ``b`` in place.

    For each link, store the sign of A's end offset minus B's in ``end_signs``, at the sum of the two token indices.
    """
    lanes = np.arange(len(a))
    while len(lanes):
        idx_a, idx_b = a[lanes], b[lanes]
        end_signs[idx_a + idx_b] = sign = np.sign(ends_a[idx_a] - ends_b[idx_b])
        a[lanes], b[lanes] = idx_a + (sign <= 0), idx_b + (sign >= 0)
        lanes = lanes[np.flatnonzero(sign)]


def _filter_active_lanes(
    a: np.ndarray, b: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lanes = np.flatnonzero(a < stop)
    return a[lanes], b[lanes], stop[lanes]


def find_links(
    ends_a: np.ndarray, ends_b: np.ndarray, lane_tokens: int = _LANE_TOKENS
) -> Links:
    """Return the links between two token sequences, given their token end offsets.

    Both arrays must be strictly increasing and end at the same offset.
    """
    anchors_a = np.arange(lane_tokens - 1, len(ends_a), lane_tokens)
    anchors_b = np.searchsorted(ends_b, ends_a[anchors_a])
    is_shared = ends_b[anchors_b] == ends_a[anchors_a]
    a, b = (
        np.concatenate([[0], anchors[is_shared] + 1])
        for anchors in (anchors_a, anchors_b)
    )
    a, b, stop = _filter_active_lanes(a, b, np.append(a[1:], len(ends_a)))

    end_signs = np.zeros(len(ends_a) + len(ends_b), np.int8)
    while len(a):
        run_lengths = matching_run_lengths(ends_a, ends_b, a, b, stop - a)
        a, b, stop = _filter_active_lanes(a + run_lengths, b + run_lengths, stop)
        _resolve_groups(ends_a, ends_b, a, b, end_signs)
        a, b, stop = _filter_active_lanes(a, b, stop)

    # A link that closes a group advances both indices, so it leaves two zeros whether or not it was skipped.
    end_signs = np.delete(end_signs, np.flatnonzero(end_signs == 0)[1::2])
    a, b = (
        np.cumsum(advances, dtype=np.int32) - advances
        for advances in (end_signs <= 0, end_signs >= 0)
    )
    return Links(a, b, end_signs == 0)
