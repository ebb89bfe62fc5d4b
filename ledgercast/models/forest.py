"""A random forest of independent, fully grown trees, stored as a table.

Fully grown trees have about one leaf per user, so the forest is as large as the data and does not fit in MLlib,
which holds the model in one process. Each tree is therefore built in two stages (Panda et al., 2009, "PLANET"):

* The **top tree** (``trunks``) splits nodes larger than ``cell_users`` using histograms aggregated over all shards.
* Users are then grouped into cells by ``(tree, leaf)``, and each cell grows a **subtree** (``branches``) to full depth.

Both stages use the same bootstrap sample, bins and split criterion, and labels are summed as integers.
As a result, ``cell_users`` controls where a node is computed but does not affect predictions.

Each user is routed to one cell per tree. Records with the same shard and cell are serialized into one shuffle row.
"""

import math
import operator
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgercast.models import tree as trees
from ledgercast.models.binning import Binning
from ledgercast.models.shards import (
    add_each,
    as_floats,
    as_matrix,
    tree_reduce_each,
    count_shards,
    count_tasks,
    iter_shards,
    shard_by_user,
    ship_package,
    summarize,
)
from ledgercast.models.tree import Histogram, Sapling, Splits, Tree
from ledgercast.session import collect_bounded
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import small_table

_CELL_KEYS = ["tree", "leaf"]
_TOP_TREE_SCHEMA = f"tree bigint, {trees.SCHEMA}"
_SUBTREE_SCHEMA = f"tree bigint, leaf bigint, {trees.SCHEMA}"
_LEAF_BATCH_SCHEMA = "tree bigint, leaf bigint, shard int, users binary"
_VOTE_DTYPE = np.dtype([("place", np.int32), ("vote", np.int64)])
_N_BINS = 128
# Limit the memory used by the histograms of one pass and by the top trees, which every task holds.
_NODES_PER_PASS = 256
_MAX_CELLS = 20_000


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 100
    depth: int = 30
    seed: int = 42
    cell_users: int = 40_000


def _by_cell(rows: DataFrame, n_cells: int) -> GroupedData:
    # Cells are small but compute-heavy, so their partitions must not be coalesced by size.
    return rows.repartition(n_cells // 4 + 1, *_CELL_KEYS).groupBy(*_CELL_KEYS)


def _route_to_leaves(
    tree_id: int,
    top_tree: Tree,
    leaves: np.ndarray,
    shard: pa.Scalar,
    users: np.ndarray,
) -> pa.RecordBatch:
    """Group ``users`` by leaf and return one row of serialized records per non-empty leaf that has a subtree."""
    indices = np.flatnonzero(np.isnan(top_tree.value)[leaves])
    indices = indices[
        np.argsort(
            leaves[indices].astype(np.min_scalar_type(len(top_tree.value))),
            kind="stable",
        )
    ]
    leaf_ids, starts = np.unique(leaves[indices], return_index=True)
    return _build_leaf_batch(
        tree_id, leaf_ids, shard, np.split(users.take(indices), starts)[1:]
    )


def _build_leaf_batch(
    tree_id: int, leaves: Sequence[int], shard: pa.Scalar, records: Sequence[np.ndarray]
) -> pa.RecordBatch:
    key_columns = {
        "tree": np.full(len(leaves), tree_id),
        "leaf": leaves,
        "shard": pa.repeat(shard, len(leaves)),
    }
    return pa.record_batch(key_columns | {"users": _serialize_records(records)})


def _serialize_records(records: Sequence[np.ndarray]) -> pa.Array:
    return pa.array([group.tobytes() for group in records], pa.binary())


def _deserialize_records(table: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["users"].to_pylist()), record_dtype)


def _record_dtype(binning: Binning, **fields: type) -> np.dtype:
    return np.dtype([("bins", np.uint8, (len(binning.thresholds),)), *fields.items()])


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest. Leaf values decode as ``lowest + step * value``; NaN marks a top-tree leaf with a subtree."""

    binning: Binning
    trunks: dict[int, Tree]
    branches: DataFrame
    lowest: float
    highest: float
    step: float

    @classmethod
    def load(cls, folder: Folder) -> "ForestModel":
        metadata = folder.require_document("forest.json", "forest")
        rows = collect_bounded(
            folder.read("trunks", _TOP_TREE_SCHEMA), metadata["n_trees"], "trunks"
        )
        top_trees = {row.tree: Tree.of(*row[1:]) for row in rows}
        return cls(
            Binning(np.float32(metadata["thresholds"])),
            top_trees,
            folder.read("branches", _SUBTREE_SCHEMA),
            *metadata["labels"],
        )

    def predict(
        self, users: DataFrame, features: str = "features", output: str = "prediction"
    ) -> DataFrame:
        """Add the mean prediction of all trees to a DataFrame with one row per ``user_id``."""
        binning = self.binning
        top_trees = self.trunks
        record_dtype = _record_dtype(self.binning, place=np.int32)

        def route_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_shards(batches):
                shard = batch["shard"][0]
                bins = np.asfortranarray(binning.apply(as_matrix(batch["features"])))
                row_indices = np.arange(len(bins))
                top_tree_votes = np.zeros(len(bins), np.int64)
                records = np.rec.fromarrays([bins, row_indices], record_dtype)
                for tree_id, top_tree in top_trees.items():
                    leaves = top_tree.leaves(bins)
                    top_tree_votes += np.rint(np.nan_to_num(top_tree.value)).astype(
                        np.int64
                    )[leaves]
                    yield _route_to_leaves(tree_id, top_tree, leaves, shard, records)
                # Votes from terminal top-tree leaves pass through a sentinel cell that has no subtree.
                yield _build_leaf_batch(
                    -1,
                    [shard.as_py()],
                    shard,
                    [np.rec.fromarrays([row_indices, top_tree_votes], _VOTE_DTYPE)],
                )

        def predict_cell(cell: pa.Table, subtree: pa.Table) -> pa.Table:
            if not len(cell) or not len(subtree):
                return cell.select(["shard", "users"])
            tree = Tree.of(
                *(subtree[name][0].values.to_numpy() for name in Tree._fields)
            )
            records = _deserialize_records(cell, record_dtype)
            votes = np.rec.fromarrays(
                [records["place"], np.rint(tree.predict(records["bins"]))], _VOTE_DTYPE
            )
            ends = (
                np.cumsum(pc.binary_length(cell["users"]).to_numpy())
                // record_dtype.itemsize
            )
            return pa.table(
                {
                    "shard": cell["shard"],
                    "users": _serialize_records(np.split(votes, ends[:-1])),
                }
            )

        def sum_votes(shard: pa.Table, serialized_votes: pa.Table) -> pa.Table:
            sums = np.zeros(len(shard), np.int64)
            votes = _deserialize_records(serialized_votes, _VOTE_DTYPE)
            np.add.at(sums, votes["place"].astype(np.int64), votes["vote"].copy())
            return pa.table({"user_id": shard["id"].sort(), "vote": sums})

        ship_package(users.sparkSession)
        rows = users.filter("user_id IS NOT NULL").select(
            "user_id", F.col("user_id").alias("id"), as_floats(features)
        )
        n_shards = count_shards(rows.count())
        n_cells = sum(len(top_tree.value) for top_tree in top_trees.values())
        rows = shard_by_user(rows, n_shards)
        cells = _by_cell(
            rows.drop("id").mapInArrow(route_users, _LEAF_BATCH_SCHEMA), n_cells
        ).cogroup(_by_cell(self.branches, n_cells))
        cogroup_inputs = rows.select("shard", "id"), cells.applyInArrow(
            predict_cell, "shard int, users binary"
        )
        ids_by_shard, votes_by_shard = (
            df.repartition(n_shards, "shard").groupBy("shard") for df in cogroup_inputs
        )
        mean = F.least(
            self.lowest + self.step * (F.sum("vote") / len(top_trees)),
            F.lit(self.highest),
        )
        vote_sums = ids_by_shard.cogroup(votes_by_shard).applyInArrow(
            sum_votes, "user_id string, vote bigint"
        )
        predictions = vote_sums.groupBy("user_id").agg(mean.alias(output))
        return users.join(predictions, "user_id")


def bootstrap_weights(settings: ForestSettings) -> Column:
    """Return a Poisson bootstrap weight per tree, determined only by the seed, tree ID and user ID."""
    poisson_cdf = F.lit(
        list(accumulate(1 / math.e / math.factorial(count) for count in range(12)))
    )
    hashes = F.array(
        *[
            F.xxhash64(F.lit(settings.seed), F.lit(tree_id), "user_id")
            for tree_id in range(settings.n_trees)
        ]
    )
    return F.transform(
        hashes,
        lambda h: F.size(F.filter(poisson_cdf, lambda p: p < h / 2.0**64 + 0.5)).cast(
            "tinyint"
        ),
    )


# A shard's binned features, labels and bootstrap weights (one row of weights per tree).
_Shard = tuple[np.ndarray, np.ndarray, np.ndarray]


def _bin_batch(batch: pa.RecordBatch, binning: Binning) -> _Shard:
    bins = np.asfortranarray(binning.apply(as_matrix(batch["features"])))
    return bins, batch["label"].to_numpy(), as_matrix(batch["weights"]).T.copy()


def _root_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    return sum(
        np.vander(batch["label"].to_numpy(), 2).T @ as_matrix(batch["weights"])
        for batch in batches
    )


def _compute_histograms(
    wanted: Sequence[tuple[int, Sapling, np.ndarray]], shards: Iterable[_Shard]
) -> Iterator[list[Histogram]]:
    totals = None
    for bins, labels, weights in shards:
        shard_histograms = []
        for tree_id, top_tree, leaves in wanted:
            node = top_tree.places(leaves)[top_tree.tree.leaves(bins)]
            weight = weights[tree_id].astype(np.int64)
            shard_histograms.append(
                Histogram.of(bins, node, weight, weight * labels, len(leaves), _N_BINS)
            )
        totals = add_each(totals, shard_histograms) if totals else shard_histograms
    if totals:
        yield totals


def _binned_shards(rows: DataFrame, binning: Binning, n_tasks: int) -> RDD[_Shard]:
    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_shards(batches):
            yield pa.record_batch({"shard": [pickle.dumps(_bin_batch(batch, binning))]})

    serialized = rows.mapInArrow(bin_and_serialize, "shard binary").coalesce(n_tasks)
    return serialized.rdd.map(lambda row: pickle.loads(row.shard)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _grow_top_trees(
    rows: DataFrame, shards: RDD[_Shard], settings: ForestSettings
) -> dict[int, Sapling]:
    """Return the top trees by ID, omitting any with an empty bootstrap sample (possible with very few users)."""
    roots = enumerate(summarize(rows.drop("features"), _root_sums).T)
    top_trees = {
        tree_id: Sapling.root(weight, total / weight)
        for tree_id, (total, weight) in roots
        if weight
    }
    while True:
        leaves = {
            tree_id: top_tree.open_leaves(settings.depth, settings.cell_users + 1)
            for tree_id, top_tree in top_trees.items()
        }
        nodes = np.array(
            [(tree_id, leaf) for tree_id in top_trees for leaf in leaves[tree_id]]
        )
        if not len(nodes):
            return top_trees
        splits_by_tree = {tree_id: [] for tree_id in np.unique(nodes[:, 0]).tolist()}
        for chunk in np.split(
            nodes, range(_NODES_PER_PASS, len(nodes), _NODES_PER_PASS)
        ):
            candidates = [
                (tree_id, top_trees[tree_id], chunk[chunk[:, 0] == tree_id, 1])
                for tree_id in np.unique(chunk[:, 0])
            ]
            histograms = shards.mapPartitions(partial(_compute_histograms, candidates))
            best_splits = tree_reduce_each(
                histograms,
                operator.add,
                lambda _, histogram: histogram.best_splits(min_leaf=1),
            )
            for (tree_id, *_), splits in zip(candidates, best_splits):
                splits_by_tree[tree_id].append(splits)
        for tree_id, splits in splits_by_tree.items():
            top_trees[tree_id] = top_trees[tree_id].extended(
                leaves[tree_id], Splits(*map(np.concatenate, zip(*splits)))
            )


def _leaf_depths(tree: Tree) -> np.ndarray:
    depths = np.zeros(len(tree.feature), np.int64)
    for node in np.flatnonzero(tree.feature >= 0):
        depths[tree.child[node] : tree.child[node] + 2] = depths[node] + 1
    return depths[tree.feature < 0]


def _grow_subtrees(
    rows: DataFrame, binning: Binning, trunks: dict[int, Tree], depth: int
) -> DataFrame:
    remaining_depths = {
        tree_id: depth - _leaf_depths(top_tree) for tree_id, top_tree in trunks.items()
    }
    record_dtype = _record_dtype(binning, label=np.int64, weight=np.int8)

    def route_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_shards(batches):
            bins, labels, weights = _bin_batch(batch, binning)
            records = np.rec.fromarrays([bins, labels, weights[0]], record_dtype)
            for tree_id, top_tree in trunks.items():
                records["weight"], in_bag = weights[tree_id], np.flatnonzero(
                    weights[tree_id]
                )
                yield _route_to_leaves(
                    tree_id,
                    top_tree,
                    top_tree.leaves(bins)[in_bag],
                    batch["shard"][0],
                    records.take(in_bag),
                )

    def grow_subtree(cell: pa.Table) -> pa.Table:
        users, (tree_id, leaf) = _deserialize_records(cell, record_dtype), (
            cell[key][0].as_py() for key in _CELL_KEYS
        )
        subtree = trees.grow_tree(
            users["bins"],
            users["label"],
            users["weight"].astype(np.int64),
            remaining_depths[tree_id][leaf],
        )
        return pa.Table.from_pylist(
            [{"tree": tree_id, "leaf": leaf} | subtree._asdict()]
        )

    n_cells = sum(len(top_tree.value) for top_tree in trunks.values())
    return _by_cell(
        rows.mapInArrow(route_users, _LEAF_BATCH_SCHEMA), n_cells
    ).applyInArrow(grow_subtree, _SUBTREE_SCHEMA)


def fit_forest(
    users: DataFrame, folder: Folder, settings: ForestSettings = ForestSettings()
) -> ForestModel:
    """Fit a forest on ``user_id``, ``features`` and ``label`` without feature subsampling and save it to ``folder``."""
    n_users, min_label, max_label = users.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if not n_users:
        raise ValueError("There are no users to train on.")
    if n_users > _MAX_CELLS * settings.cell_users:
        raise ValueError(
            f"The trunks would outgrow memory; raise cell_users to {math.ceil(n_users / _MAX_CELLS)}."
        )
    step = (max_label - min_label or 1) / min(
        2**52, 2**59 // max(n_users, settings.n_trees)
    )
    quantized_label = (
        F.round((F.col("label") - min_label) / step).cast("bigint").alias("label")
    )
    rows = users.select(
        "user_id",
        as_floats("features"),
        quantized_label,
        bootstrap_weights(settings).alias("weights"),
    )
    rows = shard_by_user(rows, count_shards(n_users))

    binning = Binning.fit(rows, _N_BINS)
    shards = _binned_shards(rows, binning, count_tasks(count_shards(n_users)))
    top_trees = {
        tree_id: top_tree.tree._replace(
            value=np.where(
                top_tree.weights > settings.cell_users, top_tree.tree.value, np.nan
            )
        )
        for tree_id, top_tree in _grow_top_trees(rows, shards, settings).items()
    }
    shards.unpersist()
    folder.write_all(
        trunks=small_table(
            folder.spark,
            [(tree_id, *top_tree) for tree_id, top_tree in top_trees.items()],
            _TOP_TREE_SCHEMA,
        ),
        branches=_grow_subtrees(rows, binning, top_trees, settings.depth),
    )
    metadata = {
        "n_trees": settings.n_trees,
        "labels": [min_label, max_label, step],
        "thresholds": binning.thresholds.tolist(),
    }
    folder.write_document("forest.json", metadata)
    return ForestModel.load(folder)
