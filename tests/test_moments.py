"""Tests that power sums are exact with both decimal and integer aggregation."""

from decimal import Decimal

from ledgercast.functions.moments import power_sums, power_sums_of_cents
from ledgercast.functions.money import AMOUNT_TYPE, with_cents


def test_power_sums_of_cents_match_decimal_power_sums(spark):
    magnitudes = [
        "0",
        "0.01",
        "9.99",
        "10.00",
        "1234.56",
        "9999.99",
        "10000.00",
        "10000.01",
        "9999999999999999.99",
    ]
    amounts = [
        None,
        *(sign * Decimal(magnitude) for magnitude in magnitudes for sign in (1, 1, -1)),
    ]
    rows = [(key, amount) for amount in amounts for key in (str(amount), "all")]
    grouped = with_cents(
        spark.createDataFrame(rows, f"key string, amount {AMOUNT_TYPE}")
    ).groupBy("key")
    actual_df = grouped.agg(
        *(column.alias(name) for name, column in power_sums_of_cents().items())
    )
    expected_df = grouped.agg(*power_sums())
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
