import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from ledgercast.models import forest as forests
from ledgercast.models import shards
from ledgercast.models import tree as trees
from ledgercast.models.binning import Binning
from ledgercast.models.boosting import BoostedModel, BoostingSettings, fit_boosted
from ledgercast.models.forest import ForestSettings, bootstrap_weights, fit_forest
from ledgercast.models.tree import grow_tree
from ledgercast.models.tuning import (
    DEPTH_RANGE,
    LEARNING_RATE_RANGE,
    MIN_LEAF_RANGE,
    RandomSearch,
    tune_boosted,
    select_best_trial,
)
from ledgercast.operators.users import with_random_split
from tests.samples import make_nonlinear_data, collect_predictions, make_training_df


def rmse(errors: np.ndarray) -> float:
    return np.sqrt(np.mean(errors**2))


def fit_exact_greedy_tree(features, target, weight, depth, min_leaf) -> np.ndarray:
    """Fit a regression tree by exhaustive split search at every node and return its fitted values."""

    def weighted_sse(mask):
        return (
            weight[mask]
            @ (target[mask] - np.average(target[mask], weights=weight[mask])) ** 2
        )

    candidate_splits = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    candidate_splits = [
        left
        for left in candidate_splits
        if min(weight[left].sum(), weight[~left].sum()) >= min_leaf
    ]
    fitted = np.full(len(target), np.average(target, weights=weight))
    if depth and candidate_splits:
        left = min(
            candidate_splits, key=lambda left: weighted_sse(left) + weighted_sse(~left)
        )
        for mask in (left, ~left):
            fitted[mask] = fit_exact_greedy_tree(
                features[mask], target[mask], weight[mask], depth - 1, min_leaf
            )
    return fitted


@pytest.mark.parametrize(
    ("depth", "min_leaf"), [(0, 1), (1, 1), (4, 1), (6, 9), (30, 1)]
)
def test_tree_finds_best_split_at_every_node(depth, min_leaf):
    rng = np.random.default_rng(depth)
    bins = np.column_stack(
        [rng.integers(200, size=90), rng.integers(4, size=90), np.ones(90)]
    ).astype(np.uint8)
    bins[:10] = bins[10]
    target = rng.normal(size=90) + bins[:, 1]
    weight = rng.integers(1, 4, 90)
    tree = grow_tree(bins, target, weight, depth, min_leaf)
    assert tree.predict(bins) == pytest.approx(
        fit_exact_greedy_tree(bins, target, weight, depth, min_leaf)
    )


@pytest.mark.parametrize(
    ("largest", "min_leaf"), [(3, 1), (2**30, 1), (2**30, 5), (2**52, 1)]
)
def test_sorted_splits_match_histogram_splits_without_fallback(
    monkeypatch, largest, min_leaf
):
    rng = np.random.default_rng(0)
    sizes = np.array([200, 40, 9, 3, 2, 2, 1])
    node = np.repeat(np.arange(len(sizes)), sizes)
    bins = rng.integers(128, size=(len(node), 12), dtype=np.uint8)
    weight = rng.integers(1, 4, len(node))
    weighted_target = weight * rng.integers(largest, size=len(node))
    expected = trees.Histogram.of(
        bins, node, weight, weighted_target, len(sizes), 128
    ).best_splits(min_leaf)
    monkeypatch.delattr(trees, "best_splits")
    actual = trees._sorted_splits(bins.T, weight, weighted_target, sizes, min_leaf)
    is_split = expected.feature >= 0
    assert is_split.any() and np.array_equal(actual.feature, expected.feature)
    assert all(
        np.array_equal(field[is_split], expected_field[is_split])
        for field, expected_field in zip(actual, expected)
    )


def compute_bin_indices(users_df, features, n_bins) -> np.ndarray:
    return Binning.fit(users_df.select(shards.as_floats("features")), n_bins).apply(
        features
    )


def test_binning_preserves_order_separates_binary_values_and_isolates_outlier(spark):
    features, labels = make_nonlinear_data(5000)
    features[0, 0], features[:, 1], features[:, 2] = (
        1e6,
        features[:, 1] > 2,
        np.where(labels > 1, 0.0, -0.0),
    )
    bins = compute_bin_indices(make_training_df(spark, features, labels), features, 32)
    assert (np.diff(bins[features[:, 0].argsort(), 0].astype(int)) >= 0).all()
    assert (bins[:, 0] == bins[0, 0]).sum() == 1 and np.bincount(bins[:, 0]).max() < 300
    assert (bins[:, 1] == features[:, 1]).all() and not bins[:, 2].any()


def test_boosting_without_overlap_matches_standard_gradient_boosting(spark):
    features, labels = make_nonlinear_data(1500)
    users_df = make_training_df(spark, features, labels)
    bins = compute_bin_indices(users_df, features, 32)
    residual = labels - labels.mean()
    for tree in fit_boosted(
        users_df, BoostingSettings(3, 0.5, 3, min_leaf=40, overlap=False)
    ).trees:
        assert tree.predict(features) == pytest.approx(
            0.5 * fit_exact_greedy_tree(bins, residual, np.ones(1500), 3, 40)
        )
        residual -= tree.predict(features)


@pytest.mark.parametrize(
    ("n_users", "shard_users", "settings"),
    [
        pytest.param(3000, 1000, BoostingSettings(100, 0.05, 4), id="long"),
        pytest.param(3000, 1000, BoostingSettings(12, 0.3, 12, min_leaf=3), id="deep"),
        pytest.param(3000, 100, BoostingSettings(4, 0.3, 3), id="many shards"),
        pytest.param(
            30_000, 10_000, BoostingSettings(40, 0.1, 9, min_leaf=49), id="large shards"
        ),
    ],
)
def test_boosting_computes_splits_and_leaf_values_from_all_users(
    spark, monkeypatch, n_users, shard_users, settings
):
    monkeypatch.setattr(shards, "_SHARD_USERS", (shard_users, shard_users))
    features, labels = make_nonlinear_data(n_users)
    users_df = make_training_df(spark, features, labels)
    model = fit_boosted(users_df, settings)
    assert len(model.trees) == settings.rounds
    assert model.base == pytest.approx(labels.mean())

    stump = fit_exact_greedy_tree(
        compute_bin_indices(users_df, features, 32),
        labels,
        np.ones(n_users),
        1,
        settings.min_leaf,
    )
    goes_right = features[:, model.trees[0].feature[0]] > model.trees[0].threshold[0]
    assert len(set(zip(goes_right, stump))) == 2

    residual, curve = labels - model.base, []
    for tree in model.trees:
        leaves = tree.leaves(features)
        sizes = np.bincount(leaves)
        assert len(sizes) <= 2 ** settings.depth and sizes.min() >= settings.min_leaf
        assert tree.value == pytest.approx(
            settings.learning_rate * np.bincount(leaves, residual) / sizes, abs=1e-10
        )
        residual -= tree.value[leaves]
        curve.append(rmse(residual))
    assert curve == sorted(curve, reverse=True)
    assert model.rmse_by_round(users_df) == (n_users, pytest.approx(curve))


def fit_predict_mllib(estimator, train_df, test_df) -> np.ndarray:
    train_df, test_df = (
        df.withColumn("features", array_to_vector("features"))
        for df in (train_df, test_df)
    )
    return np.array(
        [
            row.prediction
            for row in estimator.fit(train_df)
            .transform(test_df)
            .orderBy("user_id")
            .collect()
        ]
    )


def test_boosting_holdout_rmse_is_comparable_to_mllib(spark):
    train_df, (features, labels) = make_training_df(
        spark, *make_nonlinear_data(2000)
    ), make_nonlinear_data(1000, seed=1)
    test_df = make_training_df(spark, features, labels)
    predictions = collect_predictions(
        fit_boosted(train_df, BoostingSettings(30, 0.2, 3)), test_df
    )
    mllib_predictions = fit_predict_mllib(
        GBTRegressor(maxIter=30, stepSize=0.1, maxDepth=3), train_df, test_df
    )
    assert rmse(predictions - labels) < 1.1 * rmse(mllib_predictions - labels)


def test_boosting_is_robust_to_outlier_account(spark):
    features, labels = make_nonlinear_data(2000)
    features[0], labels[0] = 1000, 1000
    model = fit_boosted(
        make_training_df(spark, features, labels), BoostingSettings(100, 0.1, 4)
    )
    features, labels = make_nonlinear_data(1000, seed=1)
    assert (
        np.median(
            np.abs(
                collect_predictions(model, make_training_df(spark, features, labels))
                - labels
            )
        )
        < 0.12
    )


def test_boosting_predictions_are_unchanged_by_repartitioning_and_save_load(spark, out):
    features, labels = make_nonlinear_data(1200)
    users_df = make_training_df(spark, features, labels)
    settings = BoostingSettings(rounds=10)
    fit_boosted(users_df.orderBy("label").repartition(7), settings).save(out)
    reloaded_predictions = collect_predictions(BoostedModel.load(out), users_df)
    assert (
        reloaded_predictions.tolist()
        == collect_predictions(fit_boosted(users_df, settings), users_df).tolist()
    )


@pytest.mark.parametrize("n_users", [1, 3])
def test_tree_models_handle_tiny_constant_dataset(spark, out, n_users):
    users_df = make_training_df(spark, np.zeros((n_users, 2)), np.full(n_users, 0.1))
    assert collect_predictions(
        fit_boosted(users_df, BoostingSettings(rounds=3)), users_df
    ) == pytest.approx(0.1)
    assert (
        collect_predictions(
            fit_forest(users_df, out, ForestSettings(n_trees=7)), users_df
        ).tolist()
        == [0.1] * n_users
    )


def test_random_search_is_deterministic_and_covers_parameter_ranges():
    candidates = RandomSearch(n_trials=2000).draw()
    assert candidates[:3] == RandomSearch(n_trials=3).draw()
    assert {settings.depth for settings in candidates} == set(
        range(DEPTH_RANGE[0], DEPTH_RANGE[1] + 1)
    )
    assert {settings.min_leaf for settings in candidates} == set(
        range(MIN_LEAF_RANGE[0], MIN_LEAF_RANGE[1] + 1)
    )
    assert all(
        LEARNING_RATE_RANGE[0] <= settings.learning_rate <= LEARNING_RATE_RANGE[1]
        for settings in candidates
    )


def test_random_search_rejects_zero_trials():
    with pytest.raises(ValueError, match="at least one trial"):
        RandomSearch(n_trials=0)


def test_tuning_refits_best_trial_without_holdout_leakage(spark):
    users_df = with_random_split(make_training_df(spark, *make_nonlinear_data(1500)))
    poisoned_df = users_df.selectExpr(
        "user_id", "features", "split", "IF(split = 'holdout', 1e9, label) AS label"
    )
    trials, refitted_model = tune_boosted(
        poisoned_df, RandomSearch(n_trials=3, rounds=15)
    )
    best_trial = select_best_trial(trials)
    validation_df = users_df.filter("split = 'validation'")
    assert best_trial.score == min(
        error for trial in trials for error in trial.validation_rmse
    )

    labels = np.array([row.label for row in validation_df.orderBy("user_id").collect()])
    assert rmse(
        collect_predictions(best_trial.best_model, validation_df) - labels
    ) == pytest.approx(best_trial.score)
    expected_model = fit_boosted(
        users_df.filter("split <> 'holdout'"), best_trial.settings
    )
    assert (
        collect_predictions(refitted_model, users_df).tolist()
        == collect_predictions(expected_model, users_df).tolist()
    )


@pytest.mark.parametrize("cell_users", [100, 5000])
def test_forest_holdout_rmse_is_comparable_to_mllib(spark, out, cell_users):
    train_df, (features, labels) = make_training_df(
        spark, *make_nonlinear_data(2000)
    ), make_nonlinear_data(1000, seed=1)
    test_df = make_training_df(spark, features, labels)
    forest = fit_forest(
        train_df, out, ForestSettings(n_trees=25, cell_users=cell_users)
    )
    estimator = RandomForestRegressor(
        numTrees=25, maxDepth=12, featureSubsetStrategy="all", seed=1
    )
    mllib_predictions = fit_predict_mllib(estimator, train_df, test_df)
    assert rmse(collect_predictions(forest, test_df) - labels) < 1.1 * rmse(
        mllib_predictions - labels
    )
    assert forest.branches.select("tree").distinct().count() == 25
    assert (forest.branches.count() > 25) == (cell_users == 100)


def test_each_tree_is_grown_on_its_own_bootstrap_sample(spark, out):
    features, labels = make_nonlinear_data(1200)
    users_df = make_training_df(spark, features, labels)
    settings = ForestSettings(n_trees=3, depth=3, cell_users=500)
    weights = np.array(
        [
            row[0]
            for row in users_df.orderBy("user_id")
            .select(bootstrap_weights(settings))
            .collect()
        ]
    ).T
    assert weights.mean(axis=1) == pytest.approx(1, abs=0.1) and np.corrcoef(
        weights
    ) == pytest.approx(np.eye(3), abs=0.1)

    bins = compute_bin_indices(users_df, features, 128)
    tree_predictions = [
        grow_tree(bins[w > 0], labels[w > 0], w[w > 0], 3).predict(bins)
        for w in weights
    ]
    assert collect_predictions(
        fit_forest(users_df, out, settings), users_df
    ) == pytest.approx(np.mean(tree_predictions, axis=0))


def test_forest_predictions_are_independent_of_cell_size_and_equal_for_identical_features(
    spark, out
):
    features, labels = make_nonlinear_data(3000)
    features[:1500], features[-1], labels[-1] = 0, 1000, 1000
    features[:, 4] = features[:, 0]
    users_df = make_training_df(spark, features, labels)
    small_cell_predictions, large_cell_predictions = (
        collect_predictions(
            fit_forest(
                users_df, out / str(size), ForestSettings(n_trees=5, cell_users=size)
            ),
            users_df,
        )
        for size in (400, 10_000)
    )
    assert (
        small_cell_predictions.tolist() == large_cell_predictions.tolist()
        and len(set(small_cell_predictions[:1500])) == 1
    )
    assert (
        labels.min() <= small_cell_predictions.min()
        and small_cell_predictions.max() <= labels.max()
    )


def test_forest_shuffles_users_in_one_batch_per_shard_and_cell(spark, out, monkeypatch):
    original_by_cell = forests._by_cell
    rows_per_cell = []

    def spy_by_cell(df, n_cells):
        rows_per_cell.append(df.count() / n_cells)
        return original_by_cell(df, n_cells)

    monkeypatch.setattr(forests, "_by_cell", spy_by_cell)
    users_df = make_training_df(spark, *make_nonlinear_data(1000))
    assert (
        len(
            collect_predictions(
                fit_forest(users_df, out, ForestSettings(n_trees=2, cell_users=600)),
                users_df,
            )
        )
        == 1000
    )
    assert max(rows_per_cell) <= shards.count_shards(1000) + 1
