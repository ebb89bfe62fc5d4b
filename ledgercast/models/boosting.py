"""Gradient-boosted regression trees, trained with one pass over the data per round.

Each split is the best one in a histogram aggregated over all users, and each leaf value is the exact mean residual
of its users scaled by the learning rate, so no round can increase the training error.

MLlib's ``GBTRegressor`` makes one pass per level of each tree: 3,000 for 500 trees of depth 6. Here tree building
is pipelined. Each pass finishes the oldest tree, adds a level to each newer tree and starts the next one. Each tree
is fit to the residuals of all earlier trees in their current state. Executors merge the histograms and choose the
splits, so the driver collects only the new splits and one sum per leaf in each pass.
"""

import pickle
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.models import tree as trees
from ledgercast.models.binning import Binning
from ledgercast.models.cohorts import Echo, find_correlated_features, sum_residuals
from ledgercast.models.shards import (
    add_each,
    as_floats,
    as_matrix,
    tree_reduce_each,
    count_shards,
    count_tasks,
    iter_shards,
    group_batches,
    shard_by_user,
    ship_package,
    summarize,
)
from ledgercast.models.tree import ComparisonCache, Histogram, Sapling, Splits, Tree
from ledgercast.session import collect_bounded
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import small_table

# Each pass replays the trees finished since the shards were last cached. Executor loss replays from the checkpoint.
_CACHE_ROUNDS = 8
_CHECKPOINT_ROUNDS = 32
# Up to this many users, a single-task pass is faster than shuffling the histograms.
_MAX_SINGLE_TASK_USERS = 20_000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each leaf has at least ``min_leaf`` users and each feature at most ``n_bins`` bins.

    If ``overlap`` is False, trees are built sequentially rather than pipelined, taking ``depth`` times as many passes.
    """

    rounds: int = 500
    learning_rate: float = 0.01
    depth: int = 6
    min_leaf: int = 1
    n_bins: int = 32
    overlap: bool = True


def _to_column_major(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.asfortranarray(as_matrix(vectors))


def _sum_predictions(ensemble: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    return sum(trees.predict_each(ensemble, features), np.zeros(len(features)))


@dataclass(frozen=True)
class BoostedModel:
    """Additive ensemble of a base prediction (the mean training label) and one tree per round."""

    base: float
    trees: Sequence[Tree]

    @classmethod
    def load(cls, folder: Folder) -> "BoostedModel":
        metadata = folder.require_document("boosted.json", "boosted model")
        rows = collect_bounded(
            folder.read("trees", f"round int, {trees.SCHEMA}"),
            metadata["rounds"],
            "trees",
        )
        return cls(metadata["base"], [Tree.of(*row[1:]) for row in sorted(rows)])

    def save(self, folder: Folder) -> None:
        rows = [
            (round_num, *tree) for round_num, tree in enumerate(self.trees, start=1)
        ]
        folder.write(
            "trees", small_table(folder.spark, rows, f"round int, {trees.SCHEMA}")
        )
        folder.write_document(
            "boosted.json", {"base": self.base, "rounds": len(self.trees)}
        )

    def cut_at(self, rounds: int) -> "BoostedModel":
        return BoostedModel(self.base, self.trees[:rounds])

    def predict(
        self, users: DataFrame, features: str = "features", output: str = "prediction"
    ) -> DataFrame:
        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in map(pa.chunked_array, group_batches(batches)):
                yield pa.array(
                    self.base + _sum_predictions(self.trees, _to_column_major(vectors))
                )

        ship_package(users.sparkSession)
        return users.withColumn(output, score(as_floats(features)))

    def rmse_by_round(self, users: DataFrame) -> tuple[int, list[float | None]]:
        """Return the user count and the RMSE after each round. Each RMSE is None if there are no users."""

        def sum_squared_errors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(len(self.trees) + 1)
            for table in map(pa.Table.from_batches, group_batches(batches)):
                features = _to_column_major(table["features"])
                residual = table["label"].to_numpy() - self.base
                sums[0] += len(residual)
                for round_num, prediction in enumerate(
                    trees.predict_each(self.trees, features), start=1
                ):
                    residual -= prediction
                    sums[round_num] += residual @ residual
            return sums

        sums = summarize(
            users.select(as_floats("features"), "label"), sum_squared_errors
        )
        if sums is None:
            return 0, [None] * len(self.trees)
        return int(sums[0]), np.sqrt(sums[1:] / sums[0]).tolist()


class _Shard(NamedTuple):
    """Column-major binned features, residuals at the last checkpoint, and predictions summed since (``fitted``)."""

    bins: np.ndarray
    echoes: Sequence[Echo]
    residual: np.ndarray
    fitted: np.ndarray | float = 0.0

    def after(
        self, finished: Sequence[Tree], comparison_cache: ComparisonCache | None = None
    ) -> "_Shard":
        return self._replace(
            fitted=sum(
                trees.predict_each(finished, self.bins, comparison_cache), self.fitted
            )
        )

    def settled(self) -> "_Shard":
        return _Shard(self.bins, self.echoes, self.residual - self.fitted)


def _binned_shards(sharded_df: DataFrame, binning: Binning) -> RDD[_Shard]:
    """Build the binned shards as an RDD, so hundreds of passes avoid repeated query planning and row conversion."""

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users in iter_shards(batches):
            bins = np.asfortranarray(binning.apply(as_matrix(users["features"])))
            shard = _Shard(
                bins,
                find_correlated_features(bins, binning.thresholds.shape[1]),
                users["residual"].to_numpy(),
            )
            yield pa.record_batch({"shard": [pickle.dumps(shard)]})

    return sharded_df.mapInArrow(serialize_shards, "shard binary").rdd.map(
        lambda row: pickle.loads(row.shard)
    )


def _persist_shards(shards: RDD[_Shard], durably: bool) -> RDD[_Shard]:
    if durably:
        shards = shards.map(_Shard.settled)
        shards.checkpoint()
    return shards.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _splittable_leaves(builder: Sapling, settings: BoostingSettings) -> np.ndarray:
    return builder.open_leaves(settings.depth, 2 * settings.min_leaf)


def _compute_shard_stats(
    finished: Sequence[Tree],
    growing: Sequence[Sapling],
    settings: BoostingSettings,
    shard: _Shard,
) -> Iterator[np.ndarray]:
    """For each growing tree, yield its per-leaf residual sums, then the per-bin sums of its splittable leaves."""
    comparison_cache = {}
    residual = shard.after(finished, comparison_cache).settled().residual
    leaves = [builder.tree.leaves(shard.bins, comparison_cache) for builder in growing]
    leaf_updates = [settings.learning_rate * builder.tree.value for builder in growing]
    tree_stats = sum_residuals(
        shard.bins, shard.echoes, residual, leaves, leaf_updates, settings.n_bins
    )
    for builder, (leaf_sums, bin_sums) in zip(growing, tree_stats):
        yield leaf_sums
        yield bin_sums.take(_splittable_leaves(builder, settings), axis=1)


def _compute_partition_stats(
    finished: Sequence[Tree],
    growing: Sequence[Sapling],
    settings: BoostingSettings,
    shards: Iterable[_Shard],
) -> Iterator[list]:
    """Aggregate each growing tree's per-leaf residual sums and histogram over the shards in a partition."""
    sums = None
    for shard in shards:
        shard_stats = list(_compute_shard_stats(finished, growing, settings, shard))
        sums = add_each(sums, shard_stats) if sums else shard_stats
    if sums:
        histograms = [
            Histogram(bin_sums.imag.astype(np.int64), bin_sums.real.copy())
            for bin_sums in sums[1::2]
        ]
        yield list(zip(sums[::2], histograms))


def _choose_splits(
    min_leaf: int, place: int, measured: Sequence
) -> tuple[np.ndarray, Splits | None]:
    """Return a tree's per-leaf residual sums and the best splits for its splittable leaves, if it has any."""
    leaf_sums, histogram = measured
    return leaf_sums, (
        histogram.best_splits(min_leaf) if histogram.weights.size else None
    )


def _apply_splits(
    builder: Sapling,
    settings: BoostingSettings,
    leaf_sums: np.ndarray,
    splits: Splits | None,
) -> Sapling:
    builder = replace(
        builder, tree=builder.tree._replace(value=leaf_sums / builder.weights)
    )
    return (
        builder
        if splits is None
        else builder.extended(_splittable_leaves(builder, settings), splits)
    )


def fit_boosted(
    users: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> BoostedModel:
    """Fit gradient-boosted trees with squared-error loss. Requires ``user_id``, ``features`` and ``label`` columns."""
    n_users, base = users.agg(
        F.count("*"), F.avg(F.col("label").cast("decimal(34,12)")).cast("double")
    ).first()
    if not n_users:
        raise ValueError("There are no users to train on.")
    residual = (F.col("label") - base).alias("residual")
    n_shards = count_shards(n_users)
    n_tasks = count_tasks(n_shards) if n_users > _MAX_SINGLE_TASK_USERS else 1
    sharded_df = shard_by_user(
        users.select("user_id", as_floats("features"), residual), n_shards, n_tasks
    )
    binning = Binning.fit(sharded_df, settings.n_bins)

    rdds, finished, growing, n_cached = (
        [_persist_shards(_binned_shards(sharded_df, binning), durably=True)],
        [],
        [],
        0,
    )
    while len(finished) < settings.rounds:
        if len(finished) + len(growing) < settings.rounds and (
            settings.overlap or not growing
        ):
            growing.append(Sapling.root(n_users, 0.0))
        if len(finished) - n_cached == _CACHE_ROUNDS:
            updated_rdd = rdds[-1].map(
                partial(_Shard.after, finished=finished[n_cached:])
            )
            n_cached = len(finished)
            rdds.append(
                _persist_shards(updated_rdd, durably=n_cached % _CHECKPOINT_ROUNDS == 0)
            )
        stats_rdd = rdds[-1].mapPartitions(
            partial(_compute_partition_stats, finished[n_cached:], growing, settings)
        )
        results = tree_reduce_each(
            stats_rdd, add_each, partial(_choose_splits, settings.min_leaf)
        )
        growing = [
            _apply_splits(builder, settings, *result)
            for builder, result in zip(growing, results, strict=True)
        ]
        while len(rdds) > 1:
            rdds.pop(0).unpersist()

        # Only the oldest tree can be finalized, as it alone has seen the final residuals of all earlier trees.
        if not len(_splittable_leaves(growing[0], settings)):
            tree = growing.pop(0).tree
            finished.append(tree._replace(value=settings.learning_rate * tree.value))
    rdds[0].unpersist()
    return BoostedModel(base, [binning.over_features(tree) for tree in finished])
