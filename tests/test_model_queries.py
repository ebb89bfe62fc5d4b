"""Tests for the built-in model and forecast queries: columns, keys, splits, modes and accuracy against a baseline."""

import math

import numpy as np
import pandas as pd
import pytest

from ledgercast.operators.cashflow import MODES
from ledgercast.plans.history import scaled_table
from ledgercast.queries import modelling
from tests.samples import FAST_SETTINGS

PREDICTION_COLUMNS = ["user_id", "split", "actual", "prediction"]


def _collect_labels(table) -> pd.Series:
    return (
        table.examples()
        .select("user_id", "label")
        .toPandas()
        .set_index("user_id")
        .label
    )


@pytest.fixture(scope="module")
def july(medium) -> dict[str, pd.Series]:
    """Return each user's scaled July total, keyed by mode."""
    return {mode: _collect_labels(scaled_table(medium, mode)) for mode in MODES}


def _assert_predicts(predictions: pd.DataFrame, labels: pd.Series) -> None:
    assert sorted(predictions.user_id) == sorted(labels.index)
    assert abs((predictions.split == "holdout").sum() - len(labels) / 5) < 1
    assert np.allclose(predictions.actual, labels[predictions.user_id])
    assert np.isfinite(predictions.prediction).all()


def _assert_beats_the_train_mean(predictions: pd.DataFrame) -> None:
    holdout = predictions[predictions.split == "holdout"]
    train_mean = predictions[predictions.split != "holdout"].actual.mean()
    assert (holdout.prediction - holdout.actual).abs().median() < (
        train_mean - holdout.actual
    ).abs().median()


@pytest.mark.parametrize(
    "query",
    [
        modelling.linear_regression,
        modelling.lasso_regression,
        modelling.neural_regression,
    ],
)
def test_regressions_predict_income_for_every_user(spark, medium, july, query):
    predictions = query(spark, medium.path, FAST_SETTINGS).toPandas()
    assert list(predictions) == PREDICTION_COLUMNS and set(predictions.split) == {
        "train",
        "holdout",
    }
    _assert_predicts(predictions, july["income"])


@pytest.mark.parametrize(
    ("query", "mode"),
    [
        (modelling.random_forest, "income"),
        (modelling.boosted_trees, "income"),
        (modelling.net_boosted_evaluation, "net"),
    ],
)
def test_tree_models_outperform_mean_baseline(spark, medium, july, query, mode):
    predictions = query(spark, medium.path, FAST_SETTINGS).toPandas()
    assert list(predictions) == PREDICTION_COLUMNS and set(predictions.split) == {
        "train",
        "holdout",
    }
    _assert_predicts(predictions, july[mode])
    _assert_beats_the_train_mean(predictions)


def test_tuning_reports_selected_hyperparameters_and_validation_rmse(
    spark, medium, july
):
    predictions = modelling.tune_boosted_trees(
        spark, medium.path, FAST_SETTINGS
    ).toPandas()
    _assert_predicts(predictions, july["income"])
    _assert_beats_the_train_mean(predictions)
    validation = predictions[predictions.split == "validation"]
    expected_rmse = math.sqrt(
        ((validation.trial_prediction - validation.actual) ** 2).mean()
    )
    assert (
        len(predictions[["learning_rate", "depth", "min_leaf"]].drop_duplicates()) == 1
    )
    assert np.allclose(predictions.validation_rmse, expected_rmse)
