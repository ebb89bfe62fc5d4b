"""Plain Python reference implementations of the currency features and forecasts, for clarity and small inputs."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import numpy as np

from ledgercast.sources.tables import Tables

SIGNS = {"income": {"In": 1}, "expense": {"Out": 1}, "net": {"In": 1, "Out": -1}}


class Entry(NamedTuple):
    month: int
    direction: str | None
    amount: Decimal
    categories: list[tuple[int, str]]


def min_norm_least_squares(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    weights = np.linalg.lstsq(
        features - features.mean(0), labels - labels.mean(), rcond=1e-12
    )[0]
    return labels.mean() - features.mean(0) @ weights, weights


def entries_by_user(
    tables: Tables, rows: list, months: range
) -> dict[str, list[Entry]]:
    """Group the transactions dated in the given months of 2016 by user."""
    types_by_code = {row.type_code: row for row in tables.types.collect()}
    mcc_groups = dict(tables.groups.collect())
    entries = defaultdict(list)
    for row in rows:
        txn_date = row.transaction_date or date.min
        if row.user_id is None or txn_date.year != 2016 or txn_date.month not in months:
            continue
        txn_type = types_by_code.get(row.transaction_type)
        categories = [(2, mcc_groups.get(row.mcc_group, "non-card"))]
        categories += (
            [(0, txn_type.explanation), (1, txn_type.agent)] if txn_type else []
        )
        entries[row.user_id].append(
            Entry(
                txn_date.month,
                txn_type and txn_type.direction,
                row.amount or 0,
                categories,
            )
        )
    return entries


def month_total(entries: list[Entry], mode: str, month: int) -> Decimal:
    return sum(
        (
            SIGNS[mode].get(e.direction, 0) * e.amount
            for e in entries
            if e.month == month
        ),
        Decimal(0),
    )


def feature_vector(
    entries: list[Entry], mode: str, months: range, vocabulary: list
) -> list[float]:
    totals = [month_total(entries, mode, month) for month in months]
    matching_entries = [
        e
        for e in entries
        if e.month in months and (mode == "net" or e.direction in SIGNS[mode])
    ]
    vector = totals + [
        sum(category in e.categories for e in matching_entries)
        for category in vocabulary
    ]
    if mode != "net":
        mean = sum(totals) / len(totals)
        net_totals = [month_total(entries, "net", month) for month in months]
        vector += [mean, totals[-1] == 0, totals[-1] == totals[-2] == 0]
        vector += [totals[-1] < totals[-2], totals[-1] < totals[-2] < totals[-3]]
        vector += (
            [total - mean for total in totals]
            + net_totals
            + [net_totals[-1] < 0, max(net_totals[-2:]) < 0]
        )
    return [float(value) for value in vector]


class Forecaster:
    """A linear model trained to predict the sixth month's total from the preceding five months."""

    def __init__(self, users: dict[str, list[Entry]], mode: str, months: range):
        self.mode = mode
        self.vocabulary = sorted(
            {c for entries in users.values() for e in entries for c in e.categories}
        )
        features = [
            feature_vector(entries, mode, months[:-1], self.vocabulary)
            for entries in users.values()
        ]
        labels = [
            float(month_total(entries, mode, months[-1])) for entries in users.values()
        ]
        self.intercept, self.weights = min_norm_least_squares(
            np.array(features), np.array(labels)
        )

    def forecast(self, entries: list[Entry], months: range) -> float:
        return self.intercept + self.weights @ feature_vector(
            entries, self.mode, months, self.vocabulary
        )
