"""Feature binning: candidate split thresholds for trees, computed from exact counts over all users."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgercast.models.shards import as_matrix, summarize
from ledgercast.models.tree import Tree

# Values are bucketed into histogram cells by sign, exponent and the top five mantissa bits.
_DROPPED_BITS = 18
_N_CELLS = 1 << 32 - _DROPPED_BITS


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map float bit patterns to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = 0
    for batch in batches:
        cells = (
            _to_sortable_bits((as_matrix(batch["features"]) + 0).view(np.int32))
            >> _DROPPED_BITS
        ) + _N_CELLS // 2
        counts = counts + np.array(
            [np.bincount(column, minlength=_N_CELLS) for column in cells.T]
        )
    return counts


@dataclass(frozen=True)
class Binning:
    """Ascending ``thresholds``, one row per feature, padded with infinity. Threshold ``b`` is bin ``b``'s upper edge."""

    thresholds: np.ndarray

    @classmethod
    def fit(cls, users: DataFrame, n_bins: int) -> "Binning":
        """Compute quantile bins for the float32 ``features`` column, with finer bins in both tails.

        The outermost bins hold a single user where possible, so outliers such as pooled accounts do not skew others.
        """
        counts = summarize(users.select("features"), _count_cells)
        n_users = counts[0].sum()
        n_quantiles = n_bins - 2 * (n_bins // 8)
        tail_ranks = np.geomspace(
            1, max(n_users / n_quantiles, 1), n_bins // 8, endpoint=False
        )
        ranks = np.concatenate(
            [
                tail_ranks,
                n_users * np.arange(1, n_quantiles) / n_quantiles,
                n_users - tail_ranks,
            ]
        )
        thresholds = np.full((len(counts), n_bins), np.inf, np.float32)
        for feature_thresholds, cell_counts in zip(thresholds, counts):
            cells = np.flatnonzero(cell_counts)
            cuts = np.setdiff1d(
                np.searchsorted(np.cumsum(cell_counts[cells]), ranks), [len(cells) - 1]
            )
            starts = (cells - _N_CELLS // 2 << _DROPPED_BITS).astype(np.int32)
            lower, upper = _to_sortable_bits(
                np.array([starts[cuts] | (1 << _DROPPED_BITS) - 1, starts[cuts + 1]])
            ).view(np.float32)
            feature_thresholds[: len(cuts)] = np.minimum(
                lower / 2 + upper / 2, np.nextafter(upper, lower)
            )
        return cls(thresholds)

    def apply(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            list(map(np.searchsorted, self.thresholds, features.T))
        ).astype(np.uint8)

    def over_features(self, tree: Tree) -> Tree:
        """Convert a tree that splits on bin indices into an equivalent tree that splits on raw feature values."""
        threshold = tree.threshold.copy()
        is_internal = tree.feature >= 0
        threshold[is_internal] = self.thresholds[
            tree.feature[is_internal], threshold[is_internal].astype(int)
        ]
        return tree._replace(threshold=threshold)
