from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercast.models import linear
from ledgercast.models.linear import LinearModel
from ledgercast.models.shards import MERGE_FAN_IN
from tests.brute_force import min_norm_least_squares
from tests.samples import collect_predictions, make_training_df


def make_collinear_features(
    n_users: int, pooled_size: float = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a rank-deficient feature matrix and its labels.

    The columns are five monthly totals, their mean and deviations from it, a flag, a constant and a zero column.
    User 0 is the pooled account, an outlier scaled by `pooled_size`.
    """
    rng = np.random.default_rng(3)
    months = rng.gamma(2, 500, (n_users, 5))
    flag = rng.integers(2, size=(n_users, 1))
    labels = (
        months @ [0.1, 0, 0.2, 0.3, 0.4] + 80 * flag[:, 0] + rng.normal(0, 50, n_users)
    )
    months[0], labels[0] = months[0] * pooled_size, labels[0] * pooled_size
    mean = months.mean(1, keepdims=True)
    return (
        np.hstack(
            [months, mean, months - mean, flag, np.full_like(mean, 0.1), 0 * mean]
        ),
        labels,
    )


def fit(spark, features, labels, n_partitions=3) -> LinearModel:
    return linear.least_squares(
        linear.factorize(make_training_df(spark, features, labels, n_partitions))
    )


@pytest.mark.parametrize(
    ("n_users", "n_partitions"), [(1, 2), (4, 3), (400, 3), (400, MERGE_FAN_IN + 5)]
)
def test_least_squares_returns_minimum_norm_solution(spark, n_users, n_partitions):
    features, labels = make_collinear_features(n_users)
    intercept, weights = min_norm_least_squares(features, labels)
    model = fit(spark, features, labels, n_partitions)
    assert model.coefficients == pytest.approx(weights, rel=1e-6, abs=1e-7)
    assert model.intercept == pytest.approx(intercept, rel=1e-6)


def exact_fitted_values(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute least-squares fitted values in rational arithmetic. Features must be linearly independent."""
    to_fraction = np.vectorize(Fraction)
    design = to_fraction(np.column_stack([np.ones(len(labels)), features]))
    targets = to_fraction(labels)
    system = np.column_stack([design.T @ design, design.T @ targets])
    for pivot in range(len(system)):
        row = system[pivot] / system[pivot, pivot]
        system -= np.outer(system[:, pivot], row)
        system[pivot] = row
    return (design @ system[:, -1]).astype(float)


def test_least_squares_is_numerically_stable_with_extreme_outlier(spark):
    features, labels = make_collinear_features(300, pooled_size=1e8)
    predicted = collect_predictions(
        fit(spark, features, labels), make_training_df(spark, features, labels)
    )
    assert predicted == pytest.approx(
        exact_fitted_values(features[:, [0, 1, 2, 3, 4, 11]], labels), rel=1e-5
    )


def test_groups_with_different_feature_counts_are_fitted_in_one_pass(spark):
    features, labels = make_collinear_features(50)
    matrices = {"wide": features, "narrow": features[:, :2]}
    wide_df, narrow_df = (
        make_training_df(spark, matrix, labels).withColumn("name", F.lit(name))
        for name, matrix in matrices.items()
    )
    for name, factor in linear.factorize_each(
        wide_df.union(narrow_df).repartition(2), F.col("name")
    ).items():
        expected = min_norm_least_squares(matrices.pop(name), labels)[1]
        assert linear.least_squares(factor).coefficients == pytest.approx(
            expected, abs=1e-7
        )
    assert not matrices


def test_single_feature_lasso_matches_soft_thresholding(spark):
    feature = np.random.default_rng(0).normal(3, 2, 200)
    factor = linear.factorize(
        make_training_df(spark, feature[:, None], 2 * feature + 1)
    )
    assert linear.lasso(factor, 1.0).coefficients[0] == pytest.approx(
        2 - 1 / feature.var(), rel=1e-4
    )
    assert linear.lasso(factor, 100.0) == LinearModel(
        pytest.approx(2 * feature.mean() + 1), (0.0,)
    )


@pytest.mark.parametrize("unit", [1, 1000])
@pytest.mark.parametrize("pooled_size", [1, 1e3, 1e6])
@pytest.mark.parametrize("n_users", [1, 6, 400])
def test_lasso_satisfies_optimality_conditions(spark, n_users, pooled_size, unit):
    features, labels = (
        array / unit for array in make_collinear_features(n_users, pooled_size)
    )
    factor = linear.factorize(make_training_df(spark, features, labels))
    model = linear.lasso(factor, 0.01)
    weights = np.array(model.coefficients)
    residuals = labels - model.intercept - features @ weights
    objective = residuals @ residuals / (2 * n_users) + 0.01 * np.abs(weights).sum()
    assert linear.lasso_objective(factor, model, 0.01) == pytest.approx(
        objective, rel=1e-6, abs=1e-9
    )

    # Perturbing one coefficient, or shifting weight between two, must not lower the objective.
    centred = features - features.mean(0)
    axes = np.eye(len(weights))
    directions = [
        *axes,
        *(a * (centred[0] @ b) - b * (centred[0] @ a) for a in axes for b in axes),
    ]
    for step_size in (1e-2, -1e-2, 1e-5, -1e-5):
        for direction in filter(np.any, directions):
            new_weights = weights + step_size * direction / np.abs(direction).max()
            new_residuals = labels - labels.mean() - centred @ new_weights
            assert (
                new_residuals @ new_residuals / (2 * n_users)
                + 0.01 * np.abs(new_weights).sum()
                >= objective * (1 - 1e-5) - 1e-9
            )


def test_model_save_load_round_trip(spark, out):
    model = fit(spark, *make_collinear_features(30))
    model.save(out)
    assert LinearModel.load(out) == model
    with pytest.raises(FileNotFoundError):
        LinearModel.load(out / "elsewhere")


def test_factorize_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no users"):
        linear.factorize(
            make_training_df(spark, *make_collinear_features(3)).filter("label < -1e9")
        )
