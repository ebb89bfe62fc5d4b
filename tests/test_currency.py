from datetime import date

import pytest

from ledgercast.models.linear import LinearModel
from ledgercast.months import HISTORY
from ledgercast.operators.cashflow import MODES
from ledgercast.operators.encoding import Vocabulary
from ledgercast.plans import currency
from ledgercast.plans.history import enriched_history
from ledgercast.queries import updates
from tests import brute_force
from tests.brute_force import entries_by_user, month_total
from tests.compare import assert_rows, collect_by_key

FEB_TO_JULY = range(2, 8)
MARCH_TO_JULY = range(3, 8)
MARCH_TO_AUGUST = range(3, 9)
APRIL_TO_AUGUST = range(4, 9)


def close_to(value: float):
    return pytest.approx(value, rel=1e-6, abs=1e-3)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(tables):
    return entries_by_user(tables, tables.transactions.collect(), FEB_TO_JULY)


@pytest.fixture(scope="module")
def models(history):
    return {mode: brute_force.Forecaster(history, mode, FEB_TO_JULY) for mode in MODES}


def with_feed(tables) -> list:
    return tables.transactions.collect() + list(set(tables.feed.collect()))


def test_streaming_forecasts_match_batch_scoring(spark, tables, models):
    user_entries = entries_by_user(tables, with_feed(tables), APRIL_TO_AUGUST)
    actual = collect_by_key(
        updates.stream_forecast_refresh(spark, tables.path), "user_id"
    )
    assert all(row.creditworthy == (row.forecast > 0) for row in actual.values())
    assert {user: row[1:3] for user, row in actual.items()} == {
        user: (
            month_total(entries, "net", 8),
            close_to(models["net"].forecast(entries, APRIL_TO_AUGUST)),
        )
        for user, entries in user_entries.items()
    }


def test_retraining_same_period_is_idempotent(ledger, out):
    first_run = currency.retrain(
        ledger.transactions, ledger, out, date(2016, 8, 1)
    ).collect()
    assert_rows(
        currency.retrain(ledger.transactions, ledger, out, date(2016, 8, 1)), first_run
    )


def test_evaluation_reports_forecast_and_baseline_metrics(odd, out):
    currency.evaluate_forecasts(
        currency.forecast_totals(odd.transactions, odd, out),
        odd,
        out,
        HISTORY.following,
    )
    metrics = collect_by_key(out.read("metrics"), "mode", "model")
    assert metrics.keys() == {
        (mode, model) for mode in MODES for model in ("forecast", "baseline")
    }


def test_loading_missing_or_mismatched_models_raises(ledger, odd, out):
    with pytest.raises(FileNotFoundError, match="no complete forecaster"):
        currency.Forecaster.load(out, ["net"])
    currency.train_forecaster(ledger, out, ["net"])
    with pytest.raises(FileNotFoundError, match="no linear model"):
        currency.Forecaster.load(out, ["income"])
    LinearModel(0.0, (1.0,)).save(out / "income")
    with pytest.raises(ValueError, match="do not match"):
        currency.Forecaster.load(out, ["income"])
    Vocabulary.fit(enriched_history(odd)).save(out)
    with pytest.raises(ValueError, match="do not match"):
        currency.Forecaster.load(out, ["net"])
