"""Build a shard's histograms for several growing trees, aggregating most users only once across all trees.

Consecutive trees tend to be similar, so many users fall into the same leaf in each tree, forming a *cohort*. A tree
shifts all residuals in a cohort by the same amount, so the next tree's sums can be derived from the counts. Every
user is counted exactly once per histogram; dissimilar trees and uncorrelated features only affect performance.

Sums are stored as complex numbers (residual plus ``1j`` per user), so one addition updates both sum and count.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ledgercast.models.tree import LONG_COLUMN_ROWS

# Minimum cohort size at which propagating sums between trees is cheaper than recomputing them for each tree.
_COHORT_USERS = 128
# Correcting for one mismatched user costs about as much as aggregating six users directly.
_MAX_MISMATCH_RATE = 0.15
_SAMPLE_USERS = 2_000
# Number of additions per chunk, sized to fit in the CPU cache.
_CHUNK_CELLS = 32_768


class Echo(NamedTuple):
    """A correlated ``feature`` whose bin can be predicted from the bin of a reference feature (``leader``).

    ``usual`` maps each reference bin to this feature's most common bin, and ``departing`` lists the mismatched users.
    This is typical of sparse categories and flags. Their sums are derived from those of the reference feature,
    then corrected for the few mismatches.
    """

    feature: int
    leader: int
    usual: np.ndarray
    departing: np.ndarray
    expected: np.ndarray
    actual: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, feature: int, reference: int, n_bins: int) -> "Echo":
        actual = bins[:, feature]
        ref_bins = bins[:, reference].astype(np.int64)
        bin_map = (
            np.bincount(ref_bins * n_bins + actual, minlength=n_bins**2)
            .reshape(n_bins, n_bins)
            .argmax(axis=1)
        )
        expected = bin_map.astype(actual.dtype).take(ref_bins)
        mismatches = np.flatnonzero(actual != expected).astype(
            np.min_scalar_type(len(bins))
        )
        return cls(
            feature,
            reference,
            bin_map,
            mismatches,
            expected[mismatches],
            actual[mismatches],
        )


def find_correlated_features(bins: np.ndarray, n_bins: int) -> list[Echo]:
    """Find features predictable from an earlier one. The reference is chosen on a sample and validated on all users."""
    if len(bins) < LONG_COLUMN_ROWS:
        return []
    sample = np.asfortranarray(bins[:: len(bins) // _SAMPLE_USERS])
    references = [0]
    correlations = []
    for feature in range(1, bins.shape[1]):
        reference = min(
            references,
            key=lambda candidate: len(
                Echo.of(sample, feature, candidate, n_bins).departing
            ),
        )
        correlation = Echo.of(bins, feature, reference, n_bins)
        if len(correlation.departing) <= _MAX_MISMATCH_RATE * len(bins):
            correlations.append(correlation)
        else:
            references.append(feature)
    return correlations


def _bin_sums(
    columns: np.ndarray,
    group: np.ndarray,
    residual: np.ndarray,
    n_groups: int,
    n_bins: int,
) -> np.ndarray:
    """Aggregate residual sums and counts by feature, group and bin."""
    sums = np.zeros((len(columns), n_groups, n_bins), complex)
    chunk_size = min(max(_CHUNK_CELLS // (len(group) + 1), 1), len(columns))
    cell_offsets = (np.arange(chunk_size)[:, None] * n_groups + group) * n_bins
    cell_offsets = cell_offsets.astype(
        np.min_scalar_type(chunk_size * n_groups * n_bins)
    )
    values = np.tile(residual + 1j, chunk_size)
    for start in range(0, len(columns), chunk_size):
        chunk = columns[start : start + chunk_size]
        cells = (cell_offsets[: len(chunk)] + chunk).astype(np.int64).ravel()
        np.add.at(sums[start:].ravel(), cells, values[: len(cells)])
    return sums


def _cohort_sums(
    bins: np.ndarray,
    correlations: Sequence[Echo],
    cohort: np.ndarray,
    residual: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Aggregate residual sums and counts by cohort, feature and bin."""
    n_cohorts = cohort.max() + 1
    references = sorted(set(range(bins.shape[1])) - {c.feature for c in correlations})
    sums = dict(
        zip(
            references,
            _bin_sums(bins.T[references], cohort, residual, n_cohorts, n_bins),
        )
    )
    cohort_offsets = np.arange(n_cohorts)[:, None] * n_bins
    for feature, reference, bin_map, mismatches, expected, actual in correlations:
        feature_sums = np.zeros(n_cohorts * n_bins, complex)
        user_idx = mismatches.astype(np.int64)
        cell_offsets = cohort.take(user_idx) * n_bins
        values = residual.take(user_idx) + 1j
        np.add.at(
            feature_sums, (cohort_offsets + bin_map).ravel(), sums[reference].ravel()
        )
        np.subtract.at(feature_sums, cell_offsets + expected, values)
        np.add.at(feature_sums, cell_offsets + actual, values)
        sums[feature] = feature_sums.reshape(n_cohorts, n_bins)
    return np.stack([sums[feature] for feature in range(bins.shape[1])], axis=1)


def _find_cohorts(leaves: Sequence[np.ndarray]) -> tuple[np.ndarray, list[tuple]]:
    """Return each user's cohort and each cohort's path, the longest suffix of per-tree leaves that enough users share."""
    cohort, paths, n_complete = np.zeros(len(leaves[0]), np.int64), [()], 0
    for leaf_ids in reversed(leaves):
        n_leaves = int(leaf_ids.max()) + 1
        group_keys = cohort * n_leaves + leaf_ids
        frequent_keys = np.flatnonzero(np.bincount(group_keys) >= _COHORT_USERS)
        frequent_keys, n_complete = frequent_keys[
            frequent_keys >= n_complete * n_leaves
        ], len(paths)
        key_to_cohort = np.arange(len(paths)).repeat(n_leaves)
        key_to_cohort[frequent_keys] = len(paths) + np.arange(len(frequent_keys))
        paths += [
            (key % n_leaves, *paths[key // n_leaves]) for key in frequent_keys.tolist()
        ]
        cohort = key_to_cohort.take(group_keys)
    is_nonempty = np.bincount(cohort) > 0
    return (np.cumsum(is_nonempty) - 1).take(cohort), [
        paths[cohort_id] for cohort_id in np.flatnonzero(is_nonempty)
    ]


def sum_residuals(
    bins: np.ndarray,
    correlations: Sequence[Echo],
    residual: np.ndarray,
    leaves: Sequence[np.ndarray],
    leaf_updates: Sequence[np.ndarray],
    n_bins: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each tree's per-leaf residual sums and its histogram by feature, leaf and bin.

    ``leaves`` holds every user's leaf in each tree. ``leaf_updates`` holds the amount each leaf subtracts from the
    residuals before the next tree.
    """
    cohort, paths = (
        _find_cohorts(leaves)
        if len(bins) >= LONG_COLUMN_ROWS
        else (np.zeros(len(bins), np.int64), [()])
    )
    cohort_start = np.array([len(leaves) - len(path) for path in paths]).take(cohort)

    residual = residual.copy()
    ungrouped = np.arange(len(bins))
    columns = bins.T
    tree_stats = []
    for tree_idx, (leaf_ids, update) in enumerate(zip(leaves, leaf_updates)):
        if len(pending := np.flatnonzero(cohort_start > tree_idx)) < len(ungrouped):
            ungrouped = ungrouped[pending]
            cohort_start = cohort_start[pending]
            columns = columns.take(pending, axis=1)
        ungrouped_leaves = leaf_ids[ungrouped]
        ungrouped_residual = residual[ungrouped]
        bin_sums = _bin_sums(
            columns, ungrouped_leaves, ungrouped_residual, len(update), n_bins
        )
        tree_stats.append(
            (
                np.bincount(ungrouped_leaves, ungrouped_residual, len(update)).astype(
                    float
                ),
                bin_sums,
            )
        )
        residual[ungrouped] = ungrouped_residual - update.take(ungrouped_leaves)
    if paths == [()]:
        return tree_stats

    sums_by_path = dict(
        zip(paths, _cohort_sums(bins, correlations, cohort, residual, n_bins))
    )
    for tree_idx, ((leaf_sums, bin_sums), update) in enumerate(
        zip(tree_stats, leaf_updates)
    ):
        for path in [
            path for path in sums_by_path if len(path) == len(leaves) - tree_idx
        ]:
            leaf = path[0]
            suffix = path[1:]
            path_sums = sums_by_path.pop(path)
            leaf_sums[leaf] += path_sums[0].real.sum()
            bin_sums[:, leaf] += path_sums
            path_sums.real -= update[leaf] * path_sums.imag
            if suffix in sums_by_path:
                path_sums += sums_by_path[suffix]
            sums_by_path[suffix] = path_sums
    return tree_stats
