"""Transaction history for feature engineering: rows with a user ID and a date in the selected months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgercast.months import HISTORY, Months
from ledgercast.operators import cashflow, features
from ledgercast.operators.encoding import Scaler, Vocabulary
from ledgercast.operators.enrichment import (
    deduplicate_messages,
    enrich,
    usable,
    with_direction,
)
from ledgercast.operators.features import FeatureTable, FeatureView
from ledgercast.operators.grouping import aggregate_by_user
from ledgercast.sources.tables import Tables


def history_with_direction(tables: Tables, months: Months = HISTORY) -> DataFrame:
    return with_direction(usable(tables.transactions, months), tables.types)


def enriched_history(tables: Tables, months: Months = HISTORY) -> DataFrame:
    return enrich(usable(tables.transactions, months), tables.types, tables.groups)


def enriched_feed(tables: Tables, months: Months) -> DataFrame:
    """Return the valid feed messages dated within ``months``, deduplicated and enriched."""
    return enrich(
        deduplicate_messages(usable(tables.feed, months)), tables.types, tables.groups
    )


def feed_totals(tables: Tables, months: Months) -> DataFrame:
    """Return one row per user with monthly totals from the feed.

    Duplicate messages share a user ID, so partitioning by user co-locates them for deduplication.
    """

    def aggregate_totals(messages: DataFrame) -> DataFrame:
        return cashflow.aggregate_user_months(
            enrich(deduplicate_messages(messages), tables.types, tables.groups), months
        )

    return aggregate_by_user(usable(tables.feed, months), aggregate_totals)


def mode_totals(tables: Tables, months: Months = HISTORY) -> DataFrame:
    """Return one row per user and mode with monthly totals."""
    return cashflow.unpivot_by_mode(
        cashflow.aggregate_user_months(history_with_direction(tables, months), months),
        months,
    )


def lookup_labels(tables: Tables) -> Vocabulary:
    return Vocabulary.of_lookups(tables.types, tables.groups)


def scaled_activity(
    tables: Tables, modes: Sequence[str], months: Months = HISTORY
) -> tuple[DataFrame, Scaler]:
    """Return the per-user aggregates for the scaled features of ``modes``, and a scaler fitted on the same history."""
    return features.fit_scaled_activity(
        enriched_history(tables, months), lookup_labels(tables), months, modes
    )


def scaled_table(
    tables: Tables, mode: str, months: Months = HISTORY, scale: bool = True
) -> FeatureTable:
    """Build the scaled features for ``mode``. With ``scale=False``, the same columns hold raw sums and counts."""
    activity, scaler = scaled_activity(tables, [mode], months)
    scaler = scaler if scale else Scaler.identity(scaler.vocabulary)
    return features.scaled_features(activity, scaler, months, [mode])[mode]


def fit_currency_table(
    tables: Tables, mode: str, months: Months = HISTORY
) -> tuple[FeatureTable, Vocabulary]:
    """Return the currency features for ``mode``, with the last month as the label, and the fitted vocabulary."""
    history = enriched_history(tables, months)
    view = FeatureView(mode, months.without_last())
    tables_by_view, vocabulary = features.fit_currency_features(
        history, lookup_labels(tables), months, [view]
    )
    return tables_by_view[view], vocabulary


def currency_table(tables: Tables, mode: str, months: Months = HISTORY) -> FeatureTable:
    return fit_currency_table(tables, mode, months)[0]
