"""Test profiles and monthly features on synthetic datasets small enough to verify by hand."""

import math
from datetime import date
from decimal import Decimal

import pytest

from ledgercast.months import HISTORY
from ledgercast.operators import cashflow, diagnostics
from ledgercast.sources.tables import small_table


def _payments(spark, counts_by_amount: dict[int, int]):
    rows = [
        ("Out", Decimal(amount), n_rows) for amount, n_rows in counts_by_amount.items()
    ]
    return small_table(
        spark, rows, "direction string, amount decimal(18,2), n_rows bigint"
    )


@pytest.fixture(scope="module")
def panel(spark):
    """Return a single-user panel with monthly net cash flows of 20, -10, -30, 0, 50 and -5."""
    months = zip(
        HISTORY.periods,
        map(Decimal, [30, 20, 0, 0, 50, 10]),
        map(Decimal, [10, 30, 30, 0, 0, 15]),
    )
    rows = [
        ("u", period, income, expense, income - expense)
        for period, income, expense in months
    ]
    amount_fields = ", ".join(
        f"{mode} decimal(18,2)" for mode in ("income", "expense", "net")
    )
    return small_table(spark, rows, f"user_id string, period date, {amount_fields}")


def test_rolling_average_spans_five_months_and_flags_are_null_without_enough_history(
    panel,
):
    months = (
        cashflow.rolling_features(panel)
        .filter("mode = 'income'")
        .orderBy("period")
        .collect()
    )
    assert [row.avg for row in months] == pytest.approx([30, 25, 50 / 3, 12.5, 20, 16])
    assert [row.diff_avg for row in months] == pytest.approx(
        [0, -5, -50 / 3, -12.5, 30, -6]
    )
    assert [row.two_empty_month for row in months] == [None, 0, 0, 1, 0, 0]
    assert [row.desc_1_month for row in months] == [None, 1, 1, 0, 0, 1]
    assert [row.desc_2_month for row in months] == [None, None, 1, 0, 0, 0]
    assert [row.two_unprofit_month for row in months] == [None, 0, 1, 0, 0, 0]


def test_break_even_month_ends_unprofitable_streak(panel):
    streaks_df = cashflow.unprofitable_streaks(panel, HISTORY).select(
        "first_period", "n_months", "shortfall", "ongoing"
    )
    assert sorted(streaks_df.collect()) == [
        (date(2016, 3, 1), 2, 40, False),
        (date(2016, 7, 1), 1, 5, True),
    ]


def test_label_correlation_for_quadratic_tied_and_constant_features(spark):
    rows = [
        (f"u{label}", "income", label, label**2, label // 2, 7) for label in range(4)
    ]
    users_df = small_table(
        spark,
        rows,
        "user_id string, mode string, m7 int, square int, half int, same int",
    )
    correlations = diagnostics.label_correlation(
        users_df, "mode", ["square", "half", "same"], "m7"
    ).collect()
    assert {row.feature: (row.pearson, row.spearman) for row in correlations} == {
        "square": pytest.approx((15 / math.sqrt(5 * 49), 1)),
        "half": pytest.approx((2 / math.sqrt(5), 2 / math.sqrt(5))),
        "same": (None, None),
    }
