from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercast.models.boosting import BoostedModel
from ledgercast.months import HISTORY
from ledgercast.operators.cashflow import MODES
from ledgercast.operators.evaluation import regression_metrics
from ledgercast.plans import deployment, training
from ledgercast.plans.history import currency_table, scaled_table
from ledgercast.plans.training import Examples
from ledgercast.queries import modelling, yardsticks
from ledgercast.sources.tables import small_table
from tests.brute_force import entries_by_user, month_total, min_norm_least_squares
from tests.compare import assert_rows, collect_by_key
from tests.samples import FAST_SETTINGS


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (2, 3), (3, 2), (4, 6)], (4, 1.5, 1.5**0.5, 1.0, -0.2)),
        ([(1, 1), (1, 2)], (2, 0.5, 0.5**0.5, 0.5, 0.0)),
        ([(1, 1), (1, 1)], (2, 0.0, 0.0, 0.0, 1.0)),
    ],
)
def test_regression_metrics_match_hand_computed_values(spark, pairs, expected):
    assert_rows(
        regression_metrics(small_table(spark, pairs, "actual int, prediction int")),
        [expected],
    )


def test_constant_label_is_detected_across_partitions(spark):
    labels_df = spark.range(60, numPartitions=7).selectExpr(
        "id % 10 AS model", "0.1D * (model + 1) AS actual"
    )
    metrics_df = regression_metrics(
        labels_df.withColumn("prediction", F.lit(5.0)), ["model"]
    )
    assert {row.r2 for row in metrics_df.collect()} == {0.0}


@pytest.mark.parametrize(
    "query", [modelling.full_model_study, modelling.train_and_evaluate]
)
def test_every_model_beats_train_mean_baseline_on_holdout(spark, medium, query):
    rows = query(spark, medium.path).collect()
    assert len(rows) == (8 if query is modelling.full_model_study else 2)
    assert all(row.median_ae < row.baseline_median_ae for row in rows)


def test_saved_model_forecasts_match_holdout_predictions(odd, out):
    with pytest.raises(FileNotFoundError, match="no completely trained"):
        deployment.predict(odd, out, out / "later")
    deployment.train_models(odd, out, "expense", settings=FAST_SETTINGS)
    assert (
        out.read_document("features.json")["features"]
        == currency_table(odd, "expense").feature_names
    )

    # Forecasting July from February-June data uses the same features as the holdout evaluation.
    july_forecasts = collect_by_key(
        deployment.predict(odd, out, out / "later", HISTORY.without_last()),
        "model",
        "user_id",
    )
    predictions = {
        model: collect_by_key((out / model).read("predictions"), "user_id")
        for model in ("linear", "boosted")
    }
    assert len(july_forecasts) == 2 * (len(predictions["linear"]) - 1)
    for (model, user), row in july_forecasts.items():
        assert row.forecast == pytest.approx(predictions[model][user].prediction)


def test_saved_model_is_truncated_at_best_round_of_learning_curve(small, out):
    examples = Examples.of(scaled_table(small, "income"))
    curve = sorted(training.compute_learning_curve(examples, out).collect())
    assert [row["round"] for row in curve] == list(range(1, 501))
    assert all(
        curr.train_rmse <= prev.train_rmse + 1e-12
        for prev, curr in zip(curve, curve[1:])
    )

    [best] = [row for row in curve if row.is_best]
    n_validation, errors = BoostedModel.load(out / "model").rmse_by_round(
        examples.users.where("split = 'validation'")
    )
    assert best == min(curve, key=lambda row: row.validation_rmse)
    assert (n_validation, len(errors)) == (best.n_validation, best["round"])
    assert errors[-1] == pytest.approx(best.validation_rmse)


def test_trial_predictions_reproduce_reported_validation_rmse(odd, out):
    predictions = training.tune_and_refit(
        Examples.of(scaled_table(odd, "income")), out, FAST_SETTINGS
    ).toPandas()
    validation = predictions[predictions.split == "validation"]
    expected_rmse = np.sqrt(
        ((validation.trial_prediction - validation.actual) ** 2).mean()
    )
    assert predictions.validation_rmse.unique() == pytest.approx([expected_rmse])
    assert out.read("trials").first().validation_rmse == pytest.approx(expected_rmse)


def test_lasso_coefficients_reproduce_reported_objective(spark, odd):
    rows = collect_by_key(
        modelling.lasso_feature_selection(spark, odd.path), "mode", "feature"
    )
    assert all(row.selected == (row.coefficient != 0) for row in rows.values())
    for mode in MODES:
        table = scaled_table(odd, mode)
        weights = np.array(
            [rows[mode, name].coefficient for name in table.feature_names]
        )
        residuals = np.array(
            [
                user.features @ weights - user.label
                for user in table.examples().collect()
            ]
        )
        objective = (
            np.mean((residuals + rows[mode, "intercept"].coefficient) ** 2) / 2
            + np.abs(weights).sum()
        )
        assert rows[mode, "intercept"].objective == pytest.approx(objective)
        assert 0 < np.count_nonzero(weights) < len(weights)


def test_backtest_uses_only_earlier_months(spark, odd):
    user_entries = entries_by_user(
        odd, odd.transactions.collect(), range(2, 8)
    ).values()
    expected = []
    for mode in MODES:
        totals = np.array(
            [
                [float(month_total(entries, mode, month)) for month in range(8)]
                for entries in user_entries
            ]
        )
        for month in (5, 6, 7):
            intercept, weights = min_norm_least_squares(
                totals[:, [month - 2, month - 3]], totals[:, month - 1]
            )
            abs_errors = np.abs(
                intercept
                + totals[:, [month - 1, month - 2]] @ weights
                - totals[:, month]
            )
            metrics = (
                np.sqrt(np.mean(abs_errors**2)),
                abs_errors.mean(),
                np.abs(totals[:, month] - totals[:, month - 1]).mean(),
            )
            expected.append(
                (mode, date(2016, month, 1), len(totals), intercept, *weights, *metrics)
            )
    assert_rows(yardsticks.linear_backtest(spark, odd.path), expected)


def test_credit_classifier_ranks_holdout_users_without_label_leakage(medium, out):
    examples = Examples.of(currency_table(medium, "net"))
    decisions = training.classify_credit(examples, out).orderBy("user_id").toPandas()
    holdout = decisions[decisions.split == "holdout"]
    pos_scores, neg_scores = (
        holdout.probability[holdout.creditworthy == label].to_numpy()
        for label in (1, 0)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.65
    assert (
        out.read("confusion").first().accuracy
        == ((holdout.decision == "approve") == holdout.creditworthy).mean()
    )

    flipped_df = examples.users.withColumn(
        "label", F.expr("IF(split = 'holdout', -label, label)")
    )
    flipped_decisions = (
        training.classify_credit(Examples(flipped_df, examples.feature_names), out)
        .orderBy("user_id")
        .toPandas()
    )
    assert flipped_decisions.probability.to_numpy() == pytest.approx(
        decisions.probability.to_numpy(), abs=1e-9
    )


@pytest.mark.parametrize("net", [-1.0, 1.0])
def test_credit_classifier_handles_single_class(ledger, out, net):
    examples = Examples.of(currency_table(ledger, "net"))
    decisions = training.classify_credit(
        Examples(examples.users.withColumn("label", F.lit(net)), []), out
    )
    assert {row.decision for row in decisions.collect()} == {
        "approve" if net > 0 else "deny"
    }
