"""Tests for the data that training passes shuffle between tasks and collect to the driver."""

import gc
import operator
import pickle

import numpy as np
import pytest
from pyspark import RDD, TaskContext

from ledgercast.models import boosting, shards
from ledgercast.models.boosting import BoostedModel, BoostingSettings, fit_boosted
from ledgercast.models.tree import (
    LONG_COLUMN_ROWS,
    Histogram,
    Sapling,
    Tree,
    grow_tree,
    predict_each,
)
from tests.samples import make_nonlinear_data, make_training_df


@pytest.mark.parametrize("n_partitions", [1, 3, shards.MERGE_FAN_IN + 2])
def test_tree_reduce_merges_in_partition_order(spark, n_partitions):
    shards.ship_package(spark)
    summaries_rdd = spark.sparkContext.parallelize(
        [[[n], [-n]] for n in range(n_partitions)], n_partitions
    )
    results = shards.tree_reduce_each(
        summaries_rdd, operator.add, lambda index, merged: (index, merged)
    )
    assert results == [
        (0, list(range(n_partitions))),
        (1, list(range(0, -n_partitions, -1))),
    ]


@pytest.mark.parametrize(("n_partitions", "n_merging"), [(4, 1), (12, 3)])
def test_reducer_count_scales_with_input_partitions(spark, n_partitions, n_merging):
    shards.ship_package(spark)
    summaries_rdd = spark.sparkContext.parallelize(
        [[1] * 6] * n_partitions, n_partitions
    )
    results = shards.tree_reduce_each(
        summaries_rdd,
        operator.add,
        lambda _, total: (TaskContext.get().partitionId(), total),
    )
    assert set(results) == {(task, n_partitions) for task in range(n_merging)}


def test_worker_modules_are_excluded_from_gc_scans(spark):
    shards.ship_package(spark)
    gc_tracked_rdd = spark.sparkContext.range(3, numSlices=3).map(
        lambda _: [any(obj is np for obj in gc.get_objects())]
    )
    assert shards.tree_reduce_each(
        gc_tracked_rdd, operator.or_, lambda _, merged: merged
    ) == [False]
    assert any(obj is np for obj in gc.get_objects())


def test_boosting_collects_trees_but_not_histograms(spark, monkeypatch):
    original_collect, sizes = RDD.collect, []

    def collect_spy(rdd):
        collected = original_collect(rdd)
        sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(RDD, "collect", collect_spy)
    fit_boosted(
        make_training_df(spark, *make_nonlinear_data(3000)), BoostingSettings(rounds=7)
    )
    assert 0 < max(sizes) < 20_000


@pytest.fixture
def fetched_sizes(monkeypatch) -> list[int]:
    """Return a list that records the pickled size, in bytes, of each `RDD.collect` result."""
    original_collect, sizes = RDD.collect, []

    def collect_spy(rdd):
        collected = original_collect(rdd)
        sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes


def test_deep_tree_levels_are_not_collected_again_in_later_passes(spark, fetched_sizes):
    model = fit_boosted(
        make_training_df(spark, *make_nonlinear_data(10_000)),
        BoostingSettings(rounds=4, depth=9),
    )
    assert 0 < sum(fetched_sizes) < 2 * len(pickle.dumps(model))


def test_collected_size_per_pass_is_bounded_regardless_of_user_count(
    spark, fetched_sizes
):
    for n_users in (3000, 30_000):
        fit_boosted(
            make_training_df(spark, *make_nonlinear_data(n_users)),
            BoostingSettings(rounds=7),
        )
    assert 0 < max(fetched_sizes) < 8_000


def test_histogram_serialization_omits_empty_bins():
    rng = np.random.default_rng(0)
    bins = rng.integers(32, size=(100, 20), dtype=np.uint8)
    node_ids = rng.integers(50, size=100)
    histogram = Histogram.of(
        bins, node_ids, rng.integers(1, 400, 100), rng.normal(size=100), 50, 32
    )
    serialized = pickle.dumps(histogram)
    assert len(serialized) < histogram.totals.nbytes / 5
    assert np.array_equal(pickle.loads(serialized).weights, histogram.weights)
    assert np.array_equal(pickle.loads(serialized).totals, histogram.totals)


@pytest.mark.parametrize("depth", [0, 7, 10])
def test_leaf_assignment_matches_for_row_major_and_column_major_input(depth):
    bins = np.random.default_rng(0).integers(
        256, size=(LONG_COLUMN_ROWS, 4), dtype=np.uint8
    )
    tree = grow_tree(
        bins, bins.sum(axis=1, dtype=np.int64), np.ones(len(bins), np.int64), depth
    )
    assert np.array_equal(tree.leaves(np.asfortranarray(bins)), tree.leaves(bins))


def make_full_column_only_stump() -> BoostedModel:
    class Stump(Tree):
        def _descend(self, features):
            raise AssertionError("The values were looked up row by row.")

    return BoostedModel(
        1.0, [Stump.of([0, -1, -1], [0.5, np.inf, np.inf], [1, 1, 2], [-1.0, 2.0])]
    )


def test_rmse_by_round_uses_columnar_scoring_and_counts_every_user(spark):
    users_df = spark.range(120_001, numPartitions=1).selectExpr(
        "array(double(id % 2), 7D) AS features", "0D AS label"
    )
    expected = 3 * np.sqrt(60_000 / 120_001)
    assert make_full_column_only_stump().rmse_by_round(users_df) == (
        120_001,
        [pytest.approx(expected)],
    )


def test_predict_uses_columnar_scoring_and_preserves_row_alignment(spark):
    vector_exprs = (
        "array(double(id % 3), 7D) AS features",
        "array(double(id % 7), 7D) AS later",
    )
    users_df = spark.range(120_001, numPartitions=1).selectExpr("id", *vector_exprs)
    model = make_full_column_only_stump()
    scored_df = model.predict(
        model.predict(users_df), features="later", output="forecast"
    )
    is_correct = "prediction = 3 * sign(id % 3) AND forecast = 3 * sign(id % 7)"
    assert scored_df.selectExpr(f"count_if({is_correct})").first()[0] == 120_001


@pytest.mark.parametrize("dtype", [np.uint8, np.float32])
def test_deep_trees_use_columnar_scoring(monkeypatch, dtype):
    bins = np.random.default_rng(0).integers(
        256, size=(LONG_COLUMN_ROWS + 3, 4), dtype=np.uint8
    )
    tree = grow_tree(
        bins, bins.sum(axis=1, dtype=np.int64), np.ones(len(bins), np.int64), depth=9
    )
    expected = tree.leaves(bins)
    monkeypatch.delattr(Tree, "_descend")
    assert expected.max() > 255
    assert np.array_equal(tree.leaves(np.asfortranarray(bins, dtype)), expected)


def make_tracked_bins() -> tuple[np.ndarray, list]:
    """Return column-major bins and a list that records the threshold of each column comparison."""
    thresholds = []

    class TrackedArray(np.ndarray):
        def __gt__(self, threshold):
            thresholds.append(threshold)
            return np.asarray(self) > threshold

    bins = np.random.default_rng(0).integers(
        32, size=(LONG_COLUMN_ROWS, 2), dtype=np.uint8
    )
    return np.asfortranarray(bins).view(TrackedArray), thresholds


def make_stump(feature: int, threshold: int) -> Tree:
    return Tree.of(
        [feature, -1, -1], [threshold, np.inf, np.inf], [1, 1, 2], [0.0, 1.0]
    )


def test_predict_each_evaluates_shared_splits_once():
    (bins, thresholds), splits = make_tracked_bins(), [(0, 5), (1, 5), (0, 9)] * 4
    predictions = list(predict_each([make_stump(*split) for split in splits], bins))
    assert thresholds == [5, 5, 9]
    assert np.array_equal(
        predictions, [bins[:, feature] > threshold for feature, threshold in splits]
    )


def test_completed_and_partial_trees_evaluate_shared_splits_once_per_shard():
    bins, thresholds = make_tracked_bins()
    shard = boosting._Shard(bins, [], np.zeros(len(bins)))
    partial_trees = [
        Sapling(make_stump(0, 5), np.array([100, 100]), n_young=2, level=1)
    ] * 2
    [stats] = boosting._compute_partition_stats(
        [make_stump(0, 5)] * 3,
        partial_trees,
        BoostingSettings(learning_rate=0.5),
        [shard] * 2,
    )
    assert thresholds == [5, 5]
    n_above = 2 * np.count_nonzero(bins[:, 0] > 5)
    assert [totals.tolist() for totals, _ in stats] == [
        [0, -3 * n_above],
        [0, -3.5 * n_above],
    ]
