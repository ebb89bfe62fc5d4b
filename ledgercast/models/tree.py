"""Array-based regression trees, grown level-wise from sums aggregated by node, feature and bin."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SCHEMA = "feature array<bigint>, threshold array<float>, child array<bigint>, value array<double>"

# Row count at which the cost of a vectorized column operation exceeds its call overhead.
LONG_COLUMN_ROWS = 8_192
# Up to this many nodes, one full-column comparison per node is cheaper than gathering values per level.
_SWEPT_NODES = 2_048
# Nodes with up to this many rows are split by sorting instead of by histogram, in chunks that fit the CPU cache.
_SORTED_ROWS = 256
_CHUNK_ROWS = 768

# Maps (feature, threshold) to a bitset of the rows above the threshold. Valid for a single feature matrix.
ComparisonCache = dict[tuple[int, float], np.ndarray]


def _decode_bitset_indices(bitsets: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    """Return the index of the single packed bitset that contains each row, building the index bit by bit."""
    indices = np.zeros(n_rows, np.min_scalar_type(len(bitsets) - 1))
    merged = np.array(bitsets)
    bit_planes = []
    while len(merged) > 1:
        bit_planes.append(np.bitwise_or.reduce(merged[1::2]))
        merged[:-1:2] |= merged[1::2]
        merged = merged[::2]
    for bit_plane in reversed(bit_planes):
        indices += indices
        indices += np.unpackbits(bit_plane, count=n_rows)
    return indices.astype(np.int64)


class Tree(NamedTuple):
    """A regression tree with nodes in breadth-first order and one ``value`` per leaf.

    An internal node routes rows above its ``threshold`` to node ``child + 1`` and all others to node ``child``.
    A leaf has ``feature`` -1 and routes rows to itself: its threshold is infinite and ``child`` is its own index.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, *columns: Sequence) -> "Tree":
        return cls(
            *map(np.asarray, columns, (np.int64, np.float32, np.int64, np.float64))
        )

    def leaves(
        self, features: np.ndarray, cache: ComparisonCache | None = None
    ) -> np.ndarray:
        """Return the leaf of each row in the feature matrix, as an index into ``value``.

        Trees evaluated on the same matrix can share a comparison ``cache``.
        """
        use_bitsets = (
            features.flags.f_contiguous
            and len(features) >= LONG_COLUMN_ROWS
            and len(self.feature) <= _SWEPT_NODES
        )
        if use_bitsets:
            return self._sweep(features, {} if cache is None else cache)
        return (np.cumsum(self.feature < 0) - 1).take(self._descend(features))

    def _descend(self, features: np.ndarray) -> np.ndarray:
        """Traverse the tree level by level and return each row's terminal node index."""
        order, (row_stride, col_stride) = (
            ("F", (1, len(features)))
            if features.flags.f_contiguous
            else ("C", (features.shape[1], 1))
        )
        values = features.ravel(order)
        offset = np.where(self.feature < 0, -1, self.feature * col_stride)
        node = np.zeros(len(features), np.int64)
        row_start = np.arange(len(features)) * row_stride
        while (split_offset := offset.take(node)).max(initial=-1) >= 0:
            node = self.child.take(node) + (
                values.take(row_start + split_offset) > self.threshold.take(node)
            )
        return node

    def _sweep(self, features: np.ndarray, cache: ComparisonCache) -> np.ndarray:
        """Return each row's leaf index by partitioning each node's row bitset between its children."""
        internal = np.flatnonzero(self.feature >= 0)
        node_bitsets = {0: np.packbits(np.ones(len(features), bool))}
        thresholds = (
            self.threshold[internal].astype(np.uint8)
            if features.dtype == np.uint8
            else self.threshold[internal]
        )
        splits = internal, self.child[internal], self.feature[internal], thresholds
        for node, child, feature, threshold in zip(*map(np.ndarray.tolist, splits)):
            if (feature, threshold) not in cache:
                cache[feature, threshold] = np.packbits(
                    features[:, feature] > threshold
                )
            node_bitsets[child + 1] = node_bitsets[node] & cache[feature, threshold]
            node_bitsets[child] = node_bitsets.pop(node) ^ node_bitsets[child + 1]
        return _decode_bitset_indices(
            [node_bitsets[node] for node in sorted(node_bitsets)], len(features)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves(features))


def predict_each(
    fitted: Iterable[Tree], features: np.ndarray, cache: ComparisonCache | None = None
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions. Comparisons are cached so that shared splits are evaluated once."""
    cache = {} if cache is None else cache
    return (tree.value.take(tree.leaves(features, cache)) for tree in fitted)


class Splits(NamedTuple):
    """Each node's best split: its ``feature`` (-1 if there is no gain), ``threshold``, and left and right sums."""

    feature: np.ndarray
    threshold: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def best_splits(
    bins: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    sizes: np.ndarray,
    min_leaf: int,
) -> Splits:
    """Find the splits that minimize squared error with a weight of at least ``min_leaf`` in each child.

    Each matrix has one row per feature, with ``sizes`` entries per node sorted by bin. An entry can be a single
    user or the aggregate of a bin; for integer inputs, both produce identical splits.
    """
    starts = np.cumsum(sizes) - sizes
    node = np.repeat(np.arange(len(sizes)), sizes)
    weight = np.add.reduceat(weights[0], starts)
    total = np.add.reduceat(totals[0], starts)
    cum_weights = np.cumsum(weights).reshape(weights.shape)
    left = cum_weights - np.repeat(
        cum_weights[:, starts] - weights[:, starts], sizes, axis=1
    )
    left_total = np.cumsum(totals, axis=1)
    left_total -= np.repeat(left_total[:, starts] - totals[:, starts], sizes, axis=1)

    quotient, remainder = np.divmod(total, weight)
    right = weight[node] - left
    gain = np.square(
        left_total - left * quotient[node] - left * (remainder / weight)[node]
    )
    gain *= (np.minimum(left, right) >= min_leaf) / np.maximum(
        left * right.astype(float), 1
    )
    gain[:, :-1] *= bins[:, :-1] != bins[:, 1:]

    feature = np.maximum.reduceat(gain, starts, axis=1).argmax(axis=0)
    split_idx = np.lexsort((-gain[feature[node], np.arange(len(node))], node))[starts]
    next_idx = np.minimum(
        np.searchsorted(cum_weights.ravel(), cum_weights[feature, split_idx], "right"),
        bins.size - 1,
    )
    threshold = (
        bins[feature, split_idx].astype(int) + bins[np.divmod(next_idx, len(node))]
    ) // 2
    left_and_parent = [
        (left_sum[feature, split_idx], parent_sum)
        for left_sum, parent_sum in ((left, weight), (left_total, total))
    ]
    child_sums = [
        np.column_stack([left_sum, parent_sum - left_sum])
        for left_sum, parent_sum in left_and_parent
    ]
    return Splits(
        np.where(gain[feature, split_idx] > 0, feature, -1), threshold, *child_sums
    )


@dataclass(frozen=True)
class Histogram:
    """Sums of user weights and weighted targets by feature, node and bin. Shard histograms merge by addition."""

    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls,
        bins: np.ndarray,
        node: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
        n_nodes: int,
        n_bins: int,
    ) -> "Histogram":
        """Build a histogram, ignoring rows whose ``node`` is negative."""
        rows = np.flatnonzero((node >= 0) & (weight > 0))
        node_offset, weight, total = node[rows] * n_bins, weight[rows], total[rows]
        weights, totals = (
            np.zeros((bins.shape[1], n_nodes, n_bins), values.dtype)
            for values in (weight, total)
        )
        for column, feature_weights, feature_totals in zip(bins.T, weights, totals):
            flat_indices = node_offset + column.take(rows)
            np.add.at(feature_weights.ravel(), flat_indices, weight)
            np.add.at(feature_totals.ravel(), flat_indices, total)
        return cls(weights, totals)

    def __reduce__(self) -> tuple:
        """Serialize only the non-empty bins, since histograms of deep nodes are sparse."""
        nonempty = self.weights != 0
        indices = np.flatnonzero(nonempty)
        weights = self.weights.take(indices).astype(
            np.min_scalar_type(self.weights.max(initial=0))
        )
        return self._unpack, (
            nonempty.shape,
            np.packbits(nonempty),
            weights,
            self.totals.take(indices),
        )

    @classmethod
    def _unpack(
        cls, shape: tuple, nonempty: np.ndarray, weights: np.ndarray, totals: np.ndarray
    ) -> "Histogram":
        indices = np.flatnonzero(np.unpackbits(nonempty).view(bool))
        histogram = cls(np.zeros(shape, np.int64), np.zeros(shape, totals.dtype))
        histogram.weights.ravel()[indices], histogram.totals.ravel()[indices] = (
            weights,
            totals,
        )
        return histogram

    def __add__(self, other: "Histogram") -> "Histogram":
        return Histogram(self.weights + other.weights, self.totals + other.totals)

    def best_splits(self, min_leaf: int) -> Splits:
        n_features, n_nodes, n_bins = self.weights.shape
        bins = np.broadcast_to(
            np.tile(np.arange(n_bins), n_nodes), (n_features, n_nodes * n_bins)
        )
        sums = self.weights.reshape(bins.shape), self.totals.reshape(bins.shape)
        return best_splits(bins, *sums, np.full(n_nodes, n_bins), min_leaf)


@dataclass(frozen=True)
class Sapling:
    """A partially grown tree over binned features. Leaves hold their users' mean target and summed ``weights``.

    Only the last ``n_young`` leaves, which are at the deepest ``level``, are eligible for splitting.
    """

    tree: Tree
    weights: np.ndarray
    n_young: int = 1
    level: int = 0

    @classmethod
    def root(cls, weight: int, mean: float) -> "Sapling":
        return cls(Tree.of([-1], [np.inf], [0], [mean]), np.array([weight]))

    def open_leaves(self, depth: int, min_weight: int) -> np.ndarray:
        frontier = np.arange(
            len(self.weights) - self.n_young * (self.level < depth), len(self.weights)
        )
        return frontier[self.weights[frontier] >= min_weight]

    def places(self, leaves: np.ndarray) -> np.ndarray:
        """Map every leaf to its position in ``leaves``, or -1 if absent."""
        positions = np.full(len(self.weights), -1)
        positions[leaves] = np.arange(len(leaves))
        return positions

    def extended(self, leaves: np.ndarray, splits: Splits) -> "Sapling":
        has_split = splits.feature >= 0
        feature, threshold, child, value = self.tree
        nodes = np.flatnonzero(feature < 0)[leaves[has_split]]
        new_nodes = len(feature) + np.arange(2 * has_split.sum())
        feature = np.append(feature, np.full(len(new_nodes), -1))
        threshold = np.append(threshold, np.full(len(new_nodes), np.inf))
        child = np.append(child, new_nodes)
        feature[nodes], threshold[nodes], child[nodes] = (
            splits.feature[has_split],
            splits.threshold[has_split],
            new_nodes[::2],
        )
        value = np.append(
            np.delete(value, leaves[has_split]),
            splits.totals[has_split] / splits.weights[has_split],
        )
        weights = np.append(
            np.delete(self.weights, leaves[has_split]), splits.weights[has_split]
        )
        return Sapling(
            Tree.of(feature, threshold, child, value),
            weights,
            len(new_nodes),
            self.level + 1,
        )


def _segmented_cumsum(
    weight: np.ndarray, residual: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute cumulative sums of ``weight`` and ``residual`` along each row of ``order``, resetting at ``starts``.

    When both fit in one int64, they are bit-packed and summed in a single pass.
    """

    def cumsum_by_segment(values: np.ndarray) -> np.ndarray:
        ordered = values.take(order, mode="wrap")
        ordered[:, starts[1:]] -= np.add.reduceat(values, starts)[:-1]
        return ordered.cumsum(axis=1)

    n_bits = int(np.add.reduceat(weight, starts).max()).bit_length()
    if np.result_type(weight, residual) != np.int64 or np.abs(residual).sum(
        dtype=float
    ) >= 2.0 ** (62 - n_bits):
        return cumsum_by_segment(weight), cumsum_by_segment(residual)
    packed = cumsum_by_segment(residual << n_bits | weight)
    return packed & (1 << n_bits) - 1, np.right_shift(packed, n_bits, out=packed)


def _argmax_gain(
    gain: np.ndarray, starts: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and position of each node's maximum gain. Ties go to the lowest feature, then position."""
    max_gain = gain.max(axis=0)
    positions = np.flatnonzero(max_gain == np.maximum.reduceat(max_gain, starts)[node])
    flat_indices = gain.T[positions].argmax(axis=1) * len(node) + positions
    return np.divmod(
        np.minimum.reduceat(flat_indices, np.searchsorted(positions, starts)), len(node)
    )


def _sorted_splits(
    columns: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    sizes: np.ndarray,
    min_leaf: int,
) -> Splits:
    """Compute :func:`best_splits` for at most 4,096 rows that are grouped by node but unsorted within each node.

    This dominates forest training time, so the same gains are computed with in-place operations.
    """
    starts = np.cumsum(sizes) - sizes
    node = np.repeat(np.arange(len(sizes)), sizes)
    keys = columns.astype(np.uint32, order="C")
    keys <<= 12
    keys |= (node << 20 | np.arange(len(node))).astype(np.uint32)
    keys.sort()
    node_weight = np.add.reduceat(weight, starts)
    node_total = np.add.reduceat(total, starts)
    quotient, remainder = np.divmod(node_total, node_weight)
    left, residual = _segmented_cumsum(
        weight, total - weight * quotient[node], (keys & 0xFFF).astype(np.int64), starts
    )
    keys >>= 12

    left = left.astype(float)
    gain = residual.astype(float)
    buffer = left * (remainder / node_weight)[node]
    gain -= buffer
    np.square(gain, out=gain)
    # Splitting after a node's last row would leave the right child empty; an infinite weight forces its gain to zero.
    parent_weight = node_weight.astype(float)[node]
    parent_weight[starts + sizes - 1] = np.inf
    right = np.subtract(parent_weight, left, out=buffer)
    is_valid = np.append(keys.ravel()[:-1] != keys.ravel()[1:], False).reshape(
        keys.shape
    )
    if min_leaf > 1:
        is_valid &= np.minimum(left, right) >= min_leaf
    right *= left
    gain *= np.divide(is_valid, right, out=right)

    feature, split_idx = _argmax_gain(gain, starts, node)
    lower_bin, upper_bin = (
        keys[feature, idx].astype(int) & 0xFF
        for idx in (split_idx, (split_idx + 1) % len(node))
    )
    left_weight = left[feature, split_idx].astype(node_weight.dtype)
    left_and_parent = (left_weight, node_weight), (
        residual[feature, split_idx] + left_weight * quotient,
        node_total,
    )
    child_sums = [
        np.column_stack([left_sum, parent_sum - left_sum])
        for left_sum, parent_sum in left_and_parent
    ]
    return Splits(
        np.where(gain[feature, split_idx] > 0, feature, -1),
        (lower_bin + upper_bin) // 2,
        *child_sums,
    )


def _level_splits(
    bins: np.ndarray,
    node: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    min_leaf: int,
) -> Splits:
    """Find each node's best split, using a histogram for large nodes and sorting for small ones."""
    sizes = np.bincount(node + 1)[1:]
    by_size = np.argsort(-sizes, kind="stable")
    n_large = np.count_nonzero(sizes > _SORTED_ROWS)
    ranks = np.argsort(by_size)
    sizes = sizes[by_size[n_large:]]
    rank, splits = np.append(ranks, -1)[node], []
    if n_large:
        histogram = Histogram.of(
            bins,
            np.where(rank < n_large, rank, -1),
            weight,
            total,
            n_large,
            int(bins.max()) + 1,
        )
        splits.append(histogram.best_splits(min_leaf))
    if len(sizes):
        rows = np.flatnonzero(rank >= n_large)
        starts = np.cumsum(sizes) - sizes
        bounds = np.flatnonzero(np.diff(starts // _CHUNK_ROWS)) + 1
        for chunk, node_sizes in zip(
            np.split(rows[np.argsort(rank[rows])], starts[bounds]),
            np.split(sizes, bounds),
        ):
            splits.append(
                _sorted_splits(
                    bins.T.take(chunk, axis=1),
                    weight[chunk],
                    total[chunk],
                    node_sizes,
                    min_leaf,
                )
            )
    return Splits(*(np.concatenate(parts)[ranks] for parts in zip(*splits)))


def grow_tree(
    bins: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    depth: int,
    min_leaf: int = 1,
) -> Tree:
    """Fit a tree on in-memory rows. Identical feature columns are deduplicated, since ties always go to the first."""
    first_indices = {
        column.tobytes(): idx for idx, column in reversed(list(enumerate(bins.T)))
    }
    unique_features = np.sort(list(first_indices.values()))
    bins, total = np.asfortranarray(bins[:, unique_features]), weight * target
    builder = Sapling.root(weight.sum(), total.sum() / weight.sum())
    while len(leaves := builder.open_leaves(depth, 2 * min_leaf)):
        node = builder.places(leaves)[builder.tree.leaves(bins)]
        builder = builder.extended(
            leaves, _level_splits(bins, node, weight, total, min_leaf)
        )
        if len(rows := np.flatnonzero(node >= 0)) < 0.75 * len(node):
            bins, weight, total = bins.T.take(rows, axis=1).T, weight[rows], total[rows]
    return builder.tree._replace(
        feature=np.append(unique_features, -1)[builder.tree.feature]
    )
