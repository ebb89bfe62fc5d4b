"""Tests for the built-in training report, model comparison and multi-model forecast queries."""

import numpy as np
import pytest

from ledgercast.operators.cashflow import MODES
from ledgercast.queries import feature_tables, modelling
from tests.samples import FAST_SETTINGS

MODEL_FAMILIES = ["boosted", "forest", "lasso", "linear", "neural"]
FORECASTERS = ["boosted", "linear"]


@pytest.fixture(scope="module")
def july_income(spark, small) -> dict:
    return dict(
        feature_tables.income_features(spark, small.path)
        .select("user_id", "m7")
        .collect()
    )


def test_learning_curve_flags_round_with_lowest_validation_rmse(spark, small):
    curve = (
        modelling.learning_curve(spark, small.path, FAST_SETTINGS)
        .orderBy("round")
        .toPandas()
    )
    assert list(curve["round"]) == list(range(1, FAST_SETTINGS.boosting.rounds + 1))
    assert list(curve.index[curve.is_best]) == [curve.validation_rmse.idxmin()]
    assert curve.train_rmse.is_monotonic_decreasing


def test_refit_history_reports_rmse_for_every_round(spark, small):
    history = (
        modelling.delivered_model_history(spark, small.path, FAST_SETTINGS)
        .orderBy("round")
        .toPandas()
    )
    assert list(history["round"]) == list(range(1, FAST_SETTINGS.search.rounds + 1))
    assert (np.diff(history.refit_rmse) <= 1e-9).all()


def test_neural_history_reports_metrics_for_every_epoch(spark, small):
    history = (
        modelling.neural_training_history(spark, small.path, FAST_SETTINGS)
        .orderBy("epoch")
        .toPandas()
    )
    assert list(history) == [
        "epoch",
        "loss",
        "mse",
        "validation_loss",
        "validation_mse",
    ]
    assert list(history.epoch) == list(range(1, FAST_SETTINGS.neural.epochs + 1))
    assert np.isfinite(history.to_numpy()).all()


def test_trial_with_lowest_validation_rmse_is_selected(spark, small):
    trials = (
        modelling.boosting_trials(spark, small.path, FAST_SETTINGS)
        .orderBy("trial")
        .toPandas()
    )
    assert list(trials.trial) == [1, 2, 3, 4]
    assert list(trials.index[trials.is_winner]) == [trials.validation_rmse.idxmin()]


def test_classifier_approves_above_probability_threshold(spark, small, july_income):
    predictions = modelling.credit_classifier(spark, small.path).toPandas()
    assert list(predictions) == [
        "user_id",
        "split",
        "creditworthy",
        "probability",
        "decision",
    ]
    assert sorted(predictions.user_id) == sorted(july_income)
    assert (
        (predictions.decision == "approve") == (predictions.probability > 0.5)
    ).all()


@pytest.mark.parametrize(
    ("query", "models"),
    [
        (modelling.income_model_comparison, MODEL_FAMILIES),
        (modelling.expense_model_comparison, FORECASTERS),
    ],
)
def test_models_are_compared_on_same_holdout_set(
    spark, small, july_income, query, models
):
    metrics = query(spark, small.path, FAST_SETTINGS).toPandas()
    assert sorted(metrics.model) == models
    assert (
        metrics.n_holdout.nunique() == 1
        and abs(metrics.n_holdout[0] - len(july_income) / 5) < 1
    )
    assert (metrics.n_train + metrics.n_holdout == len(july_income)).all()
    assert np.allclose(metrics.rmse**2, metrics.mse)
