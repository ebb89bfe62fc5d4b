import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgercast.months import HISTORY, Months, add_months
from ledgercast.operators import features
from ledgercast.operators.cashflow import MODES
from ledgercast.operators.encoding import Scaler, Vocabulary
from ledgercast.operators.features import FeatureView
from ledgercast.plans.history import (
    currency_table,
    enriched_history,
    scaled_activity,
    scaled_table,
)
from tests import samples
from tests.compare import assert_rows, collect_by_key

EXPECTED_STDDEV = math.sqrt(7925)


def test_currency_features_match_hand_computed_values(ledger):
    users = collect_by_key(
        currency_table(ledger, "income").frame.drop("category_counts"), "user_id"
    )
    monthly_totals = (100, 0, 300, 200, 100, 150)
    average = 140
    flags = (0, 0, 1, 1)
    deviations = (-40, -140, 160, 60, -40)
    balances = (100, 0, 300, -50, -20)
    unprofitable = (1, 1)
    assert users["u2"][1:] == (
        *monthly_totals,
        average,
        *flags,
        *deviations,
        *balances,
        *unprofitable,
    )
    assert (users["u1"].two_empty_month, users["u1"].in_out_3) == (1, -50)
    assert users["u3"][1:] == users["u4"][1:]
    assert (users["u5"].m7, users["u5"].avg) == (35, 0)


def test_scaled_features_match_hand_computed_values(ledger):
    user = collect_by_key(scaled_table(ledger, "income").frame, "user_id")["u2"]
    # A month whose only payment equals the mean scales to zero, the same as an empty month.
    assert user.m2 == user.m3 == 0
    assert user.m6 == pytest.approx((100 - 2 * 100) / EXPECTED_STDDEV)
    assert user.in_out_6 == pytest.approx((20 + 100) / EXPECTED_STDDEV)
    assert user.one_unprofit_month == 0


@pytest.mark.parametrize("mode", MODES)
def test_target_month_does_not_leak_into_features(spark, tmp_path, ledger, mode):
    with_extra_july = [
        *samples.LEDGER,
        samples.transaction("u2", "2016-07-09", "BUY", 4, 7),
        samples.LEDGER[7],
    ]
    before = currency_table(ledger, mode)
    after = currency_table(
        samples.write_tables(spark, tmp_path, bank_transactions=with_extra_july), mode
    )
    assert_rows(
        after.frame.drop(after.label), before.frame.drop(before.label).collect()
    )
    assert after.frame.exceptAll(before.frame).count() == 1


def test_feature_window_spans_year_boundary(spark, tmp_path, ledger):
    shifted_rows = [
        (user, add_months(day, 9), *rest) for user, day, *rest in samples.LEDGER
    ]
    tables = samples.write_tables(
        spark, tmp_path, bank_transactions=shifted_rows + samples.LEDGER
    )
    table = currency_table(tables, "expense", Months(date(2016, 11, 1), 6))
    assert (table.history, table.label) == (["m11", "m12", "m1", "m2", "m3"], "m4")
    assert_rows(table.frame, currency_table(ledger, "expense").frame.collect())


def test_multi_mode_features_match_single_mode_features(odd):
    activity_df, _ = scaled_activity(odd, MODES)
    tables_by_mode = features.scaled_features(
        activity_df, Scaler.fit(enriched_history(odd)), HISTORY, MODES
    )
    for mode in MODES:
        assert sorted(tables_by_mode[mode].frame.collect()) == sorted(
            scaled_table(odd, mode).frame.collect()
        )


def test_vectors_match_feature_name_order_and_shift_by_one_month(ledger):
    table = currency_table(ledger, "income")
    user_df = (
        table.with_vectors()
        .withColumn("label", F.col("m7").cast("double"))
        .filter("user_id = 'u2'")
    )
    user = user_df.withColumn("slid", features.shift_history_window(5)).first()
    values = user.asDict() | {
        f"category_{index}": count for index, count in enumerate(user.category_counts)
    }
    assert user.features == [values[name] for name in table.feature_names]
    assert len(user.features) == table.n_categories + 22
    assert user.slid == [0, 300, 200, 100, 150, *user.features[5:]]


def test_scaler_and_vocabulary_save_load_round_trip(ledger, out):
    scaler = Scaler.fit(enriched_history(ledger))
    scaler.save(out)
    scaler.vocabulary.save(out)
    assert (scaler.amount.mean, scaler.amount.std) == (100, EXPECTED_STDDEV)
    assert Scaler.load(out) == scaler
    assert Vocabulary.load(out) == Vocabulary.fit(enriched_history(ledger))


def test_scaler_keeps_cent_precision_for_largest_amounts(spark, tmp_path):
    rows = [
        samples.transaction(
            "u", "2016-03-01", "PAY", None, Decimal(f"9999999999999999.9{d}")
        )
        for d in "79"
    ]
    scaler = Scaler.fit(
        enriched_history(samples.write_tables(spark, tmp_path, bank_transactions=rows))
    )
    assert scaler.amount.std == pytest.approx(0.01, rel=1e-12)


def test_feature_view_rejects_unknown_mode_and_short_history():
    with pytest.raises(ValueError, match="Unknown modes"):
        FeatureView("profit", HISTORY)
    with pytest.raises(ValueError, match="months"):
        FeatureView("income", Months(HISTORY.first, 2))
