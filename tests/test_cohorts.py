"""Test that aggregating users by cohort produces the same histograms as aggregating per tree, with fewer additions."""

import numpy as np
import pytest

from ledgercast.models import cohorts
from ledgercast.models.tree import LONG_COLUMN_ROWS, Histogram

N_BINS = 32


def make_shard(n_users: int, unlike: float) -> tuple:
    """Generate bins, residuals, leaf IDs and leaf values for six trees that disagree on a fraction `unlike` of users."""
    rng = np.random.default_rng(0)
    bins = rng.integers(N_BINS, size=(n_users, 6), dtype=np.uint8)
    is_rare = rng.random(n_users) < 0.05
    bins[:, 3], bins[:, 4], bins[:, 5] = (
        np.where(is_rare, bins[:, 3], bins[:, 1] // 2),
        is_rare,
        bins[:, 0],
    )
    leaf_ids = [
        np.where(
            rng.random(n_users) < unlike, rng.integers(N_BINS, size=n_users), bins[:, 2]
        )
        >> tree_index
        for tree_index in range(6)
    ]
    leaf_values = [rng.normal(size=N_BINS >> tree_index) for tree_index in range(6)]
    return np.asfortranarray(bins), rng.normal(size=n_users), leaf_ids, leaf_values


@pytest.mark.parametrize("n_users", [1, 300, 3 * LONG_COLUMN_ROWS])
@pytest.mark.parametrize("unlike", [0, 0.1, 1])
def test_cohort_sums_match_per_tree_histograms(n_users, unlike):
    bins, residual, leaf_ids, leaf_values = make_shard(n_users, unlike)
    actual = cohorts.sum_residuals(
        bins,
        cohorts.find_correlated_features(bins, N_BINS),
        residual,
        leaf_ids,
        leaf_values,
        N_BINS,
    )
    for (totals, sums), tree_leaf_ids, tree_leaf_values in zip(
        actual, leaf_ids, leaf_values, strict=True
    ):
        expected = Histogram.of(
            bins,
            tree_leaf_ids,
            np.ones(n_users),
            residual,
            len(tree_leaf_values),
            N_BINS,
        )
        assert np.array_equal(sums.imag, expected.weights)
        assert np.allclose(sums.real, expected.totals, rtol=0, atol=1e-8)
        assert np.allclose(
            totals,
            np.bincount(tree_leaf_ids, residual, len(tree_leaf_values)),
            rtol=0,
            atol=1e-8,
        )
        residual = residual - tree_leaf_values[tree_leaf_ids]


def test_similar_trees_and_correlated_features_reuse_sums(monkeypatch):
    bins, residual, leaf_ids, leaf_values = make_shard(3 * LONG_COLUMN_ROWS, unlike=0)
    original_bin_sums = cohorts._bin_sums
    addition_counts = []

    def bin_sums_spy(columns, *args):
        addition_counts.append(columns.size)
        return original_bin_sums(columns, *args)

    monkeypatch.setattr(cohorts, "_bin_sums", bin_sums_spy)
    correlations = cohorts.find_correlated_features(bins, N_BINS)
    cohorts.sum_residuals(bins, correlations, residual, leaf_ids, leaf_values, N_BINS)
    assert [correlation.feature for correlation in correlations] == [3, 4, 5]
    assert sum(addition_counts) == 3 * len(bins)
