"""Data profiling queries for the transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.months import HISTORY
from ledgercast.operators import amounts, categories, columns, quality
from ledgercast.operators.enrichment import enrich, with_direction
from ledgercast.plans import exploration
from ledgercast.plans.history import enriched_feed, enriched_history
from ledgercast.queries import common_sql as sql
from ledgercast.session import materialize
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables


def _load_transactions_with_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_direction(tables.transactions, tables.types)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling tables and return summary statistics for income, expenses and all rows."""
    return exploration.explore(
        Tables(spark, data_dir), Folder.scratch(spark, "exploration")
    )


def _most_frequent_sql(column: str) -> str:
    return f"""(
           SELECT {column} FROM scoped s WHERE s.scope = scopes.scope AND {column} IS NOT NULL
           GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


EXPLORATION_REPORT_SQL = f"""
WITH {sql.ENRICHED},
scopes AS (SELECT unnest(['In', 'Out', 'all']) AS scope),
scoped AS (SELECT *, unnest([direction, 'all']) AS scope FROM enriched)
SELECT scopes.scope, count(mcc_group) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(mcc_group) FILTER (
           user_id IS NULL OR transaction_date IS NULL OR amount IS NULL OR transaction_type IS NULL
       ) AS n_incomplete,
       coalesce(sum(amount), 0) AS total_amount, avg(amount) AS mean_amount,
       median(CAST(amount AS DOUBLE)) AS median_amount, avg(CAST(amount <= 100 AS INTEGER)) AS small_share,
       {_most_frequent_sql("transaction_type")} AS top_type,
       {_most_frequent_sql("agent")} AS top_agent,
       {_most_frequent_sql("mcc_explanation")} AS top_mcc
FROM scopes LEFT JOIN scoped ON scopes.scope = scoped.scope
GROUP BY scopes.scope
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the merchant group and the two export tags, ranked by frequency."""
    return columns.ranked_value_counts(
        Tables(spark, data_dir).transactions, exploration.COUNTED_COLUMNS
    )


VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM (
    UNPIVOT (SELECT CAST(mcc_group AS VARCHAR) AS mcc_group, dataset_transaction, dataset_user FROM bank_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
GROUP BY column_name, value
"""


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are constant and write the transactions without them."""
    transactions = Tables(spark, data_dir).transactions
    output_dir = Folder.scratch(spark, "constants")
    report = output_dir.write("constant_columns", columns.constancy(transactions))
    non_constant_df = columns.drop_constant(transactions, report)
    if non_constant_df.columns:
        output_dir.write("transactions", non_constant_df)
    return report


CONSTANT_COLUMNS_SQL = """
SELECT column_name, summary.n_values <= 1 AS is_constant,
       CASE WHEN summary.n_values = 1 THEN summary.value END AS only_value, summary.n_filled AS n_filled
FROM (
    UNPIVOT (
        SELECT {'n_values': count(DISTINCT COLUMNS(*)), 'value': CAST(min(COLUMNS(*)) AS VARCHAR),
                'n_filled': count(COLUMNS(*))}
        FROM bank_transactions
    ) ON COLUMNS(*) INTO NAME column_name VALUE summary
)
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after enrichment to show lookup coverage."""
    return exploration.nulls_by_stage(Tables(spark, data_dir))


def _null_counts_sql(stage: str, table: str) -> str:
    return f"""
SELECT '{stage}' AS stage, column_name, n_null, n_rows, n_null / nullif(n_rows, 0) AS null_share
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM {table})
    ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_null
)"""


NULL_COUNTS_SQL = f"WITH {sql.ENRICHED} {_null_counts_sql('raw', 'bank_transactions')} UNION ALL {_null_counts_sql('enriched', 'enriched')}"


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of income and expense amounts."""
    return amounts.describe(
        amounts.amount_counts(_load_transactions_with_direction(spark, data_dir))
    )


DESCRIBE_AMOUNTS_SQL = f"""
WITH {sql.ENRICHED}
SELECT direction, count(amount) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amount AS DOUBLE), 0.75) AS p75, max(amount) AS max_amount
FROM (SELECT unnest(['In', 'Out']) AS direction) LEFT JOIN enriched USING (direction)
GROUP BY direction
"""

_SERIES = f"""{sql.ENRICHED},
series AS (
    SELECT direction, scope, CAST(amount AS DECIMAL(28, 2)) AS amount
    FROM (SELECT *, unnest(['all', 'small']) AS scope FROM enriched)
    WHERE direction IN ('In', 'Out') AND amount IS NOT NULL AND (scope = 'all' OR amount <= 100)
)"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income and expense histograms with 20 equal-width bins, for all amounts and for those up to 100."""
    return amounts.histogram(
        materialize(
            amounts.amount_counts(_load_transactions_with_direction(spark, data_dir))
        )
    )


AMOUNT_HISTOGRAM_SQL = f"""
WITH {_SERIES},
bins AS (
    SELECT direction, scope, CAST(bin AS INTEGER) AS bin,
           low + (high - low) * (bin - 1) * 0.05 AS lower_edge, low + (high - low) * bin * 0.05 AS upper_edge
    FROM (
        SELECT direction, scope, CASE WHEN min(amount) = max(amount) THEN 0.5 ELSE 0 END AS margin,
               min(amount) - margin AS low, max(amount) + margin AS high, unnest(range(1, 21)) AS bin
        FROM series GROUP BY direction, scope
    )
)
SELECT direction, scope, bin, CAST(lower_edge AS DOUBLE) AS lower_edge, CAST(upper_edge AS DOUBLE) AS upper_edge,
       count(*) FILTER (amount >= lower_edge AND (amount < upper_edge OR bin = 20)) AS n_rows
FROM bins JOIN series USING (direction, scope)
GROUP BY ALL
"""


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of income and expenses, for all amounts and for those up to 100."""
    return amounts.density(
        materialize(
            amounts.amount_counts(_load_transactions_with_direction(spark, data_dir))
        )
    )


AMOUNT_DENSITY_SQL = f"""
WITH {_SERIES},
points AS (
    SELECT direction, scope, CAST(point AS INTEGER) AS point, low + (high - low) * point / 199 AS x, bandwidth
    FROM (
        SELECT direction, scope, min(amount) AS low, max(amount) AS high,
               stddev_samp(amount) / pow(count(*), 0.2) AS bandwidth, unnest(range(200)) AS point
        FROM series GROUP BY direction, scope HAVING low < high
    )
),
curves AS (
    SELECT direction, scope, point, x, bandwidth,
           sum(n * exp(-pow((x - amount) / bandwidth, 2) / 2)) / sum(n) / bandwidth / sqrt(2 * pi()) AS density
    FROM points JOIN (SELECT *, count(*) AS n FROM series GROUP BY ALL) USING (direction, scope)
    GROUP BY direction, scope, point, x, bandwidth
)
SELECT * REPLACE (CASE WHEN density < 1e-15 THEN 0 ELSE density END AS density) FROM curves
"""


def filter_small_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income and expense transactions with an amount of at most 100."""
    return amounts.small_amounts(
        _load_transactions_with_direction(spark, data_dir)
    ).drop("dataset_transaction", "dataset_user")


FILTER_SMALL_AMOUNTS_SQL = """
SELECT user_id, transaction_date, transaction_type, mcc_group, amount, direction
FROM bank_transactions JOIN transaction_types ON transaction_type = type_code
WHERE direction IN ('In', 'Out') AND amount <= 100
"""


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by merchant category, type, agent and calendar month."""
    tables = Tables(spark, data_dir)
    return categories.distribution(
        enrich(tables.transactions, tables.types, tables.groups)
    )


CATEGORY_DISTRIBUTION_SQL = f"""
WITH {sql.ENRICHED}
SELECT feature, category, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM (SELECT {sql.UNNEST_CATEGORIES} FROM enriched UNION ALL SELECT 'month', CAST(month AS VARCHAR) FROM enriched)
WHERE category IS NOT NULL GROUP BY feature, category
"""


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's transactions per type, agent and merchant category, split by direction."""
    return categories.user_profile(enriched_history(Tables(spark, data_dir)))


CATEGORY_PROFILE_SQL = f"""
WITH {sql.VOCABULARY}
SELECT user_id, feature, category, count(*) FILTER (direction = 'In') AS n_in,
       count(*) FILTER (direction = 'Out') AS n_out, count(*) AS n_all
FROM categorized GROUP BY ALL
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's August category distribution with that of the training data."""
    tables = Tables(spark, data_dir)
    return categories.drift(
        enriched_history(tables), enriched_feed(tables, HISTORY.following)
    )


CATEGORY_DRIFT_SQL = f"""
WITH {sql.VOCABULARY}, {sql.MESSAGES},
august AS (
    SELECT feature, category, count(*) AS n_august
    FROM (SELECT {sql.UNNEST_CATEGORIES} FROM messages WHERE user_id IS NOT NULL AND period = DATE '2016-08-01')
    WHERE category IS NOT NULL GROUP BY ALL
)
SELECT feature, category, coalesce(n_rows, 0) AS n_history, coalesce(n_august, 0) AS n_new,
       n_history / sum(n_rows) OVER (PARTITION BY feature) AS history_share,
       n_new / sum(n_august) OVER (PARTITION BY feature) AS new_share,
       CASE WHEN n_history = 0 THEN 'unseen' WHEN n_new = 0 THEN 'gone' ELSE 'both' END AS status
FROM vocabulary FULL JOIN august USING (feature, category)
"""


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes missing from the lookup tables, with the total amount and number of users affected."""
    tables = Tables(spark, data_dir)
    return quality.unknown_codes(tables.transactions, tables.types, tables.groups)


UNKNOWN_CODES_SQL = """
SELECT column_name, code, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       coalesce(sum(amount), 0) AS total_amount, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM (
    SELECT 'transaction_type' AS column_name, transaction_type AS code, *
    FROM bank_transactions ANTI JOIN transaction_types ON transaction_type = type_code
    UNION ALL
    SELECT 'mcc_group', CAST(mcc_group AS VARCHAR), * FROM bank_transactions ANTI JOIN mcc_groups USING (mcc_group)
)
WHERE code IS NOT NULL GROUP BY column_name, code
"""


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transactions and how much they may inflate the totals."""
    return quality.repeated_transactions(Tables(spark, data_dir).transactions)


REPEATED_TRANSACTIONS_SQL = """
SELECT user_id, transaction_date, transaction_type, mcc_group, amount, count(*) AS n_rows,
       CAST(amount AS DECIMAL(28, 2)) * (count(*) - 1) AS excess_amount
FROM bank_transactions
GROUP BY user_id, transaction_date, transaction_type, mcc_group, amount HAVING count(*) > 1
"""
