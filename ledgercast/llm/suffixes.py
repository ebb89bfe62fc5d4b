"""Kernels for repeated substring detection: minimizer partitioning, suffix sorting and longest previous factors.

A *window* is the substring of ``length`` bytes starting at a given position. Its *anchor* (minimizer) is its
substring of ``anchor_bytes`` bytes with the smallest hash, so identical windows have identical anchors.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgercast.llm.batches import GOLDEN_GAMMA, Ragged, mix64
from ledgercast.llm.words import uint64_windows

# Number of windows hashed per block, small enough to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Periodic text has the same anchor throughout, so runs are split after roughly this many windows.
_MAX_RUN_LENGTH = 512
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor, each covering positions ``[start, stop)`` of text ``row``.

    ``n_anchors`` is the number of anchor occurrences in a run. If it is 1, all windows in the run are distinct.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    n_anchors: np.ndarray


def find_anchor_runs(texts: Ragged, length: int, anchor_bytes: int) -> AnchorRuns:
    """Partition all windows into anchor runs. Run boundaries do not depend on the other texts in the batch."""
    change_points, anchors = _anchor_changes(texts.values, length, anchor_bytes)
    starts = np.union1d(change_points, texts.offsets[:-1][texts.lengths >= length])
    row = np.searchsorted(texts.offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(texts.values)), texts.offsets[row + 1] - length + 1
    )
    is_valid = starts < stops
    row = row[is_valid]
    anchor = anchors[np.searchsorted(change_points, starts[is_valid], "right") - 1]
    starts = starts[is_valid] - texts.offsets[row]
    stops = stops[is_valid] - texts.offsets[row]

    is_run_start = np.ones(len(row), bool)
    is_run_start[1:] = (
        (np.diff(row) != 0)
        | (anchor[1:] != anchor[:-1])
        | (np.diff(starts // _MAX_RUN_LENGTH) != 0)
    )
    first = np.flatnonzero(is_run_start)
    n_anchors = np.diff(first, append=len(row))
    return AnchorRuns(
        row[first],
        starts[first],
        stops[first + n_anchors - 1],
        anchor[first].view(np.int64),
        n_anchors,
    )


def _anchor_changes(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and the hashes of the new anchors."""
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_position = -1
    n_candidates = length - anchor_bytes + 1
    for block_start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        hashes = _substring_hashes(
            data[block_start : block_start + _BLOCK_SIZE + length - 1], anchor_bytes
        )
        rolling_min = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        positions = (rolling_min & _LOW_32_MASK).view(np.int64)
        changed = np.flatnonzero(
            np.diff(positions, prepend=prev_position - block_start) != 0
        )
        change_points.append(changed + block_start)
        anchors.append(hashes[positions[changed]])
        prev_position = positions[-1] + block_start
    return np.concatenate(change_points), np.concatenate(anchors)


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    span = min(size, 8)
    hashes = uint64_windows(data)[: len(data) - span + 1] & np.uint64(
        (1 << 8 * span) - 1
    )
    while span < size:
        step = min(span, size - span)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, span = combined, span + step
    return mix64(hashes)


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each suffix must be at least that long.

    Returns the sort order and the longest common prefix (LCP) length of each adjacent pair, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order) - 1, depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :-1])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and suffix rank of the longest earlier match for each suffix, in sorted order.

    The longest earlier match is the nearest suffix on either side in sort order that has a smaller text position
    (Crochemore and Ilie, 2008). Matches shorter than ``least`` are reported as length 0, with an arbitrary rank.
    """
    left_lcp, left_rank = _previous_smaller(positions, lcp, least)
    right_lcp, right_rank = (
        result[::-1] for result in _previous_smaller(positions[::-1], lcp[::-1], least)
    )
    return np.maximum(left_lcp, right_lcp), np.where(
        left_lcp >= right_lcp, left_rank, len(positions) - 1 - right_rank
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each previous smaller position by pointer jumping, tracking the minimum LCP over the skipped range."""
    pointers = np.arange(len(positions)) - 1
    min_lcp = np.concatenate([[0], lcp])
    active = np.flatnonzero(min_lcp >= least)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[pointers[active]])
        pointers[active] = pointers[pointers[active]]
        active = active[min_lcp[active] >= least]
    return np.where(min_lcp >= least, min_lcp, 0), pointers
