"""Queries on each user's monthly income, expenses and net cash flow."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.months import HISTORY
from ledgercast.operators import cashflow, credit
from ledgercast.operators.enrichment import usable, with_direction
from ledgercast.plans.history import history_with_direction, enriched_history
from ledgercast.queries import common_sql as sql
from ledgercast.sources.tables import Tables


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income, expenses, net cash flow and row counts per user and month, zero-filling inactive months."""
    return cashflow.monthly_panel(
        history_with_direction(Tables(spark, data_dir)), HISTORY
    )


MONTHLY_CASHFLOW_SQL = f"WITH {sql.PANEL} SELECT * EXCLUDE (month) FROM panel"


def monthly_direction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and amounts by user, month and direction over the table's full date range."""
    tables = Tables(spark, data_dir)
    return cashflow.direction_totals(
        with_direction(usable(tables.transactions), tables.types)
    )


MONTHLY_DIRECTION_TOTALS_SQL = """
SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS period, direction,
       count(*) AS n_rows, coalesce(sum(amount), 0) AS total
FROM bank_transactions JOIN transaction_types ON transaction_type = type_code
WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
"""


def pivot_month_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per user with income and expense columns for each month."""
    return cashflow.pivot_by_month_direction(
        history_with_direction(Tables(spark, data_dir)), HISTORY
    )


_PIVOT_CELLS = ", ".join(
    f"sum(income) FILTER (month = {month}) AS m{month}_in, sum(expense) FILTER (month = {month}) AS m{month}_out"
    for month in range(2, 8)
)
PIVOT_MONTH_DIRECTION_SQL = (
    f"WITH {sql.PANEL} SELECT user_id, {_PIVOT_CELLS} FROM panel GROUP BY user_id"
)


def rolling_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing average and warning flags per month, so any month can serve as the forecast origin."""
    return cashflow.rolling_features(monthly_cashflow(spark, data_dir))


ROLLING_MONTH_FEATURES_SQL = f"""
WITH {sql.PANEL},
single AS (
    SELECT user_id, mode, period, total, avg(total) OVER (w ROWS 4 PRECEDING) AS avg,
           CAST(total = 0 AS INTEGER) AS is_empty, CAST(total < lag(total) OVER w AS INTEGER) AS fell,
           CAST(net < 0 AS INTEGER) AS lost
    FROM totals WHERE mode <> 'net'
    WINDOW w AS (PARTITION BY user_id, mode ORDER BY period)
)
SELECT user_id, mode, period, total, avg, CASE WHEN abs(total - avg) < 1e-9 THEN 0 ELSE total - avg END AS diff_avg,
       is_empty AS one_empty_month, is_empty * lag(is_empty) OVER w AS two_empty_month,
       fell AS desc_1_month, fell * lag(fell) OVER w AS desc_2_month,
       lost AS one_unprofit_month, lost * lag(lost) OVER w AS two_unprofit_month
FROM single
WINDOW w AS (PARTITION BY user_id, mode ORDER BY period)
"""


def creditworthiness_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's July totals with a label indicating positive net cash flow."""
    return credit.labels(
        cashflow.aggregate_user_months(
            history_with_direction(Tables(spark, data_dir)), HISTORY
        ),
        HISTORY,
    )


CREDITWORTHINESS_LABELS_SQL = f"""
WITH {sql.PANEL}
SELECT user_id, income, expense, net, CAST(net > 0 AS INTEGER) AS creditworthy FROM panel WHERE month = 7
"""


def unprofitable_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive months with negative net cash flow."""
    return cashflow.unprofitable_streaks(monthly_cashflow(spark, data_dir), HISTORY)


UNPROFITABLE_STREAKS_SQL = f"""
WITH {sql.PANEL}
SELECT user_id, min(period) AS first_period, max(period) AS last_period, CAST(count(*) AS INTEGER) AS n_months,
       -sum(net) AS shortfall, max(month) = 7 AS ongoing
FROM (SELECT *, count(*) FILTER (net >= 0) OVER (PARTITION BY user_id ORDER BY month) AS breaks FROM panel)
WHERE net < 0 GROUP BY user_id, breaks
"""


def one_sided_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no income rows or no expense rows, whose forecasts would be based on zero-filled totals."""
    return cashflow.find_single_direction_users(
        history_with_direction(Tables(spark, data_dir))
    )


ONE_SIDED_USERS_SQL = f"""
WITH {sql.HISTORY},
users AS (
    SELECT user_id, count(*) FILTER (direction = 'In') AS n_in, count(*) FILTER (direction = 'Out') AS n_out,
           count(*) - n_in - n_out AS n_other, coalesce(sum(amount) FILTER (direction IN ('In', 'Out')), 0) AS total,
           max(transaction_date) AS last_date
    FROM history GROUP BY user_id
)
SELECT user_id, CASE WHEN n_in + n_out = 0 THEN 'both' WHEN n_in = 0 THEN 'income' ELSE 'expense' END AS missing,
       * EXCLUDE (user_id)
FROM users WHERE n_in = 0 OR n_out = 0
"""


def monthly_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly expenses by merchant category, with share of total and month-over-month change."""
    return cashflow.spend_by_category(
        enriched_history(Tables(spark, data_dir)), HISTORY
    )


MONTHLY_SPEND_BY_CATEGORY_SQL = f"""
WITH {sql.HISTORY},
spent AS (SELECT * FROM history WHERE direction = 'Out'),
cells AS (
    SELECT mcc_explanation, make_date(2016, month, 1) AS period, coalesce(sum(amount), 0) AS expense,
           count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, unnest(range(2, 8)) AS month FROM (SELECT DISTINCT mcc_explanation FROM spent))
    LEFT JOIN spent USING (mcc_explanation, month)
    GROUP BY mcc_explanation, month
)
SELECT *, expense / nullif(sum(expense) OVER (PARTITION BY period), 0) AS share,
       expense - lag(expense) OVER (PARTITION BY mcc_explanation ORDER BY period) AS change
FROM cells
"""
