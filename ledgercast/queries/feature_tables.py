"""Queries that return the per-user feature tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.reshape import union_with_label
from ledgercast.months import HISTORY
from ledgercast.operators import diagnostics, features
from ledgercast.operators.cashflow import DIRECTIONS
from ledgercast.operators.encoding import Vocabulary
from ledgercast.operators.features import FeatureView
from ledgercast.plans.history import (
    currency_table,
    history_with_direction,
    enriched_history,
    lookup_labels,
    scaled_table,
)
from ledgercast.queries import common_sql as sql
from ledgercast.sources.tables import Tables


def income_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user income features in currency units, using July only as the label to avoid target leakage."""
    return currency_table(Tables(spark, data_dir), "income").frame


def expense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user expense features in currency units, using July only as the label to avoid target leakage."""
    return currency_table(Tables(spark, data_dir), "expense").frame


def net_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user monthly net cash flow in currency units and category counts, with July as the label."""
    return currency_table(Tables(spark, data_dir), "net").frame


def income_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user income features aggregated from standardized transactions."""
    return scaled_table(Tables(spark, data_dir), "income").frame


def expense_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user expense features aggregated from standardized transactions."""
    return scaled_table(Tables(spark, data_dir), "expense").frame


def net_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user monthly net cash flow and category sums from standardized transactions."""
    return scaled_table(Tables(spark, data_dir), "net").frame


def income_features_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same columns as ``income_features_scaled`` with scaling disabled, using raw sums and counts."""
    return scaled_table(Tables(spark, data_dir), "income", scale=False).frame


def roll_forward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute income and expense features for March to July as input to the August forecast."""
    source_tables = Tables(spark, data_dir)
    recent_months = HISTORY.without_first()
    views = [FeatureView(mode, recent_months) for mode in DIRECTIONS]
    feature_tables, _ = features.fit_currency_features(
        enriched_history(source_tables), lookup_labels(source_tables), HISTORY, views
    )
    features_df = union_with_label(
        "mode",
        {
            view.mode: features.rename_months_to_lags(table, recent_months)
            for view, table in feature_tables.items()
        },
    )
    return features_df.select("user_id", "mode", *features_df.columns[2:])


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each engineered income and expense feature with the July label."""
    views = [FeatureView(mode, HISTORY.without_last()) for mode in DIRECTIONS]
    feature_tables = features.currency_features(
        enriched_history(Tables(spark, data_dir)), Vocabulary(()), HISTORY, views
    )
    reference_table = feature_tables[views[0]]
    features_df = union_with_label(
        "mode", {view.mode: table.frame for view, table in feature_tables.items()}
    )
    return diagnostics.label_correlation(
        features_df,
        "mode",
        [*reference_table.history, *reference_table.derived],
        reference_table.label,
    )


def scaling_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in monthly totals caused by summing scaled amounts and inverse-transforming the sum."""
    return diagnostics.scaling_distortion(
        history_with_direction(Tables(spark, data_dir)), HISTORY
    )


def _monthly_select_sql(
    template: str, months: Sequence[int], suffixes: Sequence[int] | None = None
) -> str:
    """Build one SELECT expression per month; ``place`` is the 1-based index into per-user lists starting in February."""
    return ", ".join(
        template.format(place=month - 1, label=suffix)
        for month, suffix in zip(months, suffixes or months)
    )


def _trend_sql(months: Sequence[int], suffixes: Sequence[int] | None = None) -> str:
    """Build the trend columns that follow the category array from lists ``m``, ``balance`` and their ``exact_`` variants."""
    last_index = months[-1] - 1
    return f"""
       list_sum(m[{last_index - 4}:{last_index}]) * 0.2 AS avg,
       CAST(exact_m[{last_index}] = 0 AS INTEGER) AS one_empty_month,
       one_empty_month * CAST(exact_m[{last_index - 1}] = 0 AS INTEGER) AS two_empty_month,
       CAST(exact_m[{last_index}] < exact_m[{last_index - 1}] AS INTEGER) AS desc_1_month,
       desc_1_month * CAST(exact_m[{last_index - 1}] < exact_m[{last_index - 2}] AS INTEGER) AS desc_2_month,
       {_monthly_select_sql("m[{place}] - avg AS diff_avg_{label}", months, suffixes)},
       {_monthly_select_sql("balance[{place}] AS in_out_{label}", months, suffixes)},
       CAST(exact_balance[{last_index}] < 0 AS INTEGER) AS one_unprofit_month,
       one_unprofit_month * CAST(exact_balance[{last_index - 1}] < 0 AS INTEGER) AS two_unprofit_month"""


def _slot_counts_sql(count_filter: str) -> str:
    return f"""
slot_counts AS (
    SELECT user_id, slot, count(hit.category) AS n_set, any_value(n_counted) AS n_counted
    FROM (
        SELECT *, unnest((SELECT list(slot) FROM vocabulary)) AS slot
        FROM (SELECT user_id, count(*) FILTER ({count_filter}) AS n_counted FROM history GROUP BY user_id)
    )
    LEFT JOIN (SELECT * FROM categorized JOIN vocabulary USING (feature, category) WHERE {count_filter}) hit
        USING (user_id, slot)
    GROUP BY user_id, slot
)"""


def _currency_sql(mode: str, count_filter: str, columns: str) -> str:
    return f"""
WITH {sql.VOCABULARY}, {sql.MONTHLY}, {_slot_counts_sql(count_filter)}
SELECT user_id, {columns}
FROM (
    SELECT user_id, list({mode} ORDER BY month) AS m, list(net ORDER BY month) AS balance,
           m AS exact_m, balance AS exact_balance
    FROM panel GROUP BY user_id
)
JOIN (SELECT user_id, list(n_set ORDER BY slot) AS category_counts FROM slot_counts GROUP BY user_id) USING (user_id)
"""


_STANDARDIZED = {
    "amount": "(amount - avg(amount) OVER ()) / nullif(stddev_pop(amount) OVER (), 0)",
    "exact": "cents * count(cents) OVER () - sum(cents) OVER ()",
    "category": "coalesce((n_set - n_counted * mean) / nullif(std, 0), 0)",
}
_UNSCALED = {
    "amount": "CAST(amount AS DOUBLE)",
    "exact": "cents",
    "category": "CAST(n_set AS DOUBLE)",
}


def _scaled_sql(
    sign: str,
    count_filter: str,
    columns: str,
    scaling: Mapping[str, str] = _STANDARDIZED,
) -> str:
    """Build SQL that sums scaled transactions weighted by ``sign``; flags use exact comparisons on integer cents."""
    return f"""
WITH {sql.SCALER}, {_slot_counts_sql(count_filter)},
scaled AS (
    SELECT user_id, month, CAST(direction = 'In' AS INTEGER) AS is_in, CAST(direction = 'Out' AS INTEGER) AS is_out,
           {scaling["amount"]} AS z, {scaling["exact"]} AS exact
    FROM (SELECT *, CAST(CAST(amount AS DECIMAL(28, 2)) * 100 AS HUGEINT) AS cents FROM history)
),
sums AS (
    SELECT user_id, month, coalesce(sum(({sign}) * z), 0) AS m, coalesce(sum(({sign}) * exact), 0) AS exact_m,
           coalesce(sum((is_out - is_in) * z), 0) AS balance,
           coalesce(sum((is_out - is_in) * exact), 0) AS exact_balance
    FROM (SELECT user_id, unnest(range(2, 8)) AS month FROM (SELECT DISTINCT user_id FROM history))
    LEFT JOIN scaled USING (user_id, month)
    GROUP BY user_id, month
)
SELECT user_id, {columns}
FROM (SELECT user_id, list(COLUMNS(* EXCLUDE (user_id, month)) ORDER BY month) FROM sums GROUP BY user_id)
JOIN (
    SELECT user_id, list({scaling["category"]} ORDER BY slot) AS category_sums
    FROM slot_counts JOIN indicator_scaler USING (slot) GROUP BY user_id
) USING (user_id)
"""


_MONTH_COLUMNS = _monthly_select_sql("m[{place}] AS m{label}", range(2, 8))
_NET_COLUMNS = _monthly_select_sql("m[{place}] AS net_{label}", range(2, 8))
_TREND_COLUMNS = _trend_sql(range(2, 7))

INCOME_FEATURES_SQL = _currency_sql(
    "income",
    "direction = 'In' AND month < 7",
    f"{_MONTH_COLUMNS}, category_counts, {_TREND_COLUMNS}",
)
EXPENSE_FEATURES_SQL = _currency_sql(
    "expense",
    "direction = 'Out' AND month < 7",
    f"{_MONTH_COLUMNS}, category_counts, {_TREND_COLUMNS}",
)
NET_FEATURES_SQL = _currency_sql("net", "month < 7", f"{_NET_COLUMNS}, category_counts")

INCOME_FEATURES_SCALED_SQL = _scaled_sql(
    "is_in", "direction = 'In'", f"{_MONTH_COLUMNS}, category_sums, {_TREND_COLUMNS}"
)
EXPENSE_FEATURES_SCALED_SQL = _scaled_sql(
    "is_out", "direction = 'Out'", f"{_MONTH_COLUMNS}, category_sums, {_TREND_COLUMNS}"
)
NET_FEATURES_SCALED_SQL = _scaled_sql(
    "is_in - is_out", "true", f"{_NET_COLUMNS}, category_sums"
)
INCOME_FEATURES_UNSCALED_SQL = _scaled_sql(
    "is_in",
    "direction = 'In'",
    f"{_MONTH_COLUMNS}, category_sums, {_TREND_COLUMNS}",
    _UNSCALED,
)

_LAG_COLUMNS = _monthly_select_sql(
    "m[{place}] AS lag_{label}", range(3, 8), range(4, -1, -1)
)
_LAG_TREND_COLUMNS = _trend_sql(range(3, 8), range(4, -1, -1))
ROLL_FORWARD_FEATURES_SQL = " UNION ALL ".join(
    "({})".format(
        _currency_sql(
            mode,
            f"direction = '{direction}' AND month > 2",
            f"'{mode}' AS mode, {_LAG_COLUMNS}, category_counts, {_LAG_TREND_COLUMNS}",
        )
    )
    for mode, direction in DIRECTIONS.items()
)

FEATURE_LABEL_CORRELATION_SQL = f"""
WITH users AS (
    SELECT 'income' AS mode, * FROM ({INCOME_FEATURES_SQL})
    UNION ALL SELECT 'expense', * FROM ({EXPENSE_FEATURES_SQL})
),
pairs AS (
    UNPIVOT (SELECT mode, CAST(COLUMNS(* EXCLUDE (mode, user_id, category_counts)) AS DOUBLE) FROM users)
    ON COLUMNS(* EXCLUDE (mode, m7)) INTO NAME feature VALUE value
),
ranked AS (
    SELECT *, rank() OVER by_value + count(*) OVER by_value AS value_rank,
           rank() OVER by_label + count(*) OVER by_label AS label_rank
    FROM pairs
    WINDOW by_value AS (PARTITION BY mode, feature ORDER BY value),
           by_label AS (PARTITION BY mode, feature ORDER BY m7)
)
SELECT mode, feature, count(*) AS n_users,
       CASE WHEN min(value) < max(value) AND min(m7) < max(m7) THEN corr(value, m7) END AS pearson,
       CASE WHEN min(value) < max(value) AND min(m7) < max(m7) THEN corr(value_rank, label_rank) END AS spearman
FROM ranked GROUP BY mode, feature
"""

SCALING_DISTORTION_SQL = f"""
WITH {sql.HISTORY},
grid AS (
    SELECT *, unnest(['In', 'Out']) AS direction
    FROM (SELECT user_id, unnest(range(2, 8)) AS month FROM (SELECT DISTINCT user_id FROM history))
),
cells AS (
    SELECT direction, month, coalesce(sum(amount), 0) AS total,
           total - (count(amount) - 1) * (SELECT avg(amount) FROM history) AS restored
    FROM grid LEFT JOIN history USING (user_id, month, direction)
    GROUP BY user_id, direction, month
)
SELECT direction, make_date(2016, month, 1) AS period, count(total) AS n_users, coalesce(sum(total), 0) AS true_total,
       sum(restored) AS restored_total, avg(abs(restored - total)) AS mean_abs_gap,
       max(abs(restored - total)) AS max_abs_gap, count(*) FILTER (total > 0 AND restored < 0) AS n_negative
FROM (SELECT *, unnest(range(2, 8)) AS month FROM (SELECT unnest(['In', 'Out']) AS direction))
LEFT JOIN cells USING (direction, month)
GROUP BY direction, month
"""
