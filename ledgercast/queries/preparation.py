"""Queries that validate, enrich and encode transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.moments import snap_to_zero_sql
from ledgercast.months import HISTORY
from ledgercast.operators.columns import numeric_summary
from ledgercast.operators.encoding import Scaler, Vocabulary
from ledgercast.operators.users import with_user_count
from ledgercast.plans import preparation
from ledgercast.plans.history import enriched_feed, enriched_history
from ledgercast.queries import common_sql as sql
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate usable from unusable transactions, and count the rows and users that fail each validation rule."""
    return preparation.validate_history(
        Tables(spark, data_dir), Folder.scratch(spark, "validation")
    )


VALIDATE_TRANSACTIONS_SQL = """
WITH faults AS (
    UNPIVOT (
        SELECT user_id, user_id IS NULL AS null_user, transaction_date IS NULL AS null_date,
               transaction_date NOT BETWEEN DATE '2016-02-01' AND DATE '2016-07-31' AS date_out_of_range,
               null_user OR null_date OR date_out_of_range AS unusable,
               amount IS NULL AS null_amount, amount < 0 AS negative_amount, transaction_type IS NULL AS null_type,
               transaction_type NOT IN (SELECT type_code FROM transaction_types) AS unknown_type,
               mcc_group NOT IN (SELECT mcc_group FROM mcc_groups) AS unknown_mcc
        FROM bank_transactions
    ) ON COLUMNS(* EXCLUDE user_id) INTO NAME rule VALUE broken
),
rules AS (
    SELECT unnest(['null_user', 'null_date', 'date_out_of_range', 'unusable', 'null_amount', 'negative_amount',
                   'null_type', 'unknown_type', 'unknown_mcc']) AS rule
)
SELECT rule, count(*) FILTER (broken) AS n_rows, count(DISTINCT user_id) FILTER (broken) AS n_users,
       count(*) FILTER (broken) / nullif((SELECT count(*) FROM bank_transactions), 0) AS share
FROM rules LEFT JOIN faults USING (rule) GROUP BY rule
"""


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every transaction with its lookup labels, direction, agent and month, and save the result."""
    return preparation.store_enriched(
        Tables(spark, data_dir), Folder.scratch(spark, "enriched")
    )


ENRICHED_TRANSACTIONS_SQL = f"WITH {sql.ENRICHED} SELECT * FROM enriched"


def user_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the user spine that every feature table and forecast must cover."""
    return with_user_count(
        preparation.store_users(Tables(spark, data_dir), Folder.scratch(spark, "users"))
    )


USER_SPINE_SQL = f"""
WITH {sql.HISTORY}
SELECT user_id, count(*) AS n_rows, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) OVER () AS n_users
FROM history GROUP BY user_id
"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the ordered category vocabulary that defines the indicator columns."""
    return Vocabulary.fit(enriched_history(Tables(spark, data_dir))).save(
        Folder.scratch(spark, "vocabulary")
    )


CATEGORY_VOCABULARY_SQL = f"WITH {sql.VOCABULARY} SELECT * FROM vocabulary"


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categories of every usable transaction, leaving the amount unscaled."""
    history_df = enriched_history(Tables(spark, data_dir))
    return (
        Vocabulary.fit(history_df)
        .one_hot(history_df)
        .select("user_id", "month", "direction", "amount", "indicators")
    )


ONE_HOT_ENCODE_SQL = f"""
WITH {sql.VOCABULARY}
SELECT user_id, month, direction, amount,
       [CAST(list_contains(own, entry) AS INTEGER) FOR entry IN entries] AS indicators
FROM (
    SELECT *, (SELECT list(feature || '=' || category ORDER BY slot) FROM vocabulary) AS entries,
           ['transaction_type=' || transaction_type, 'agent=' || agent, 'mcc_explanation=' || mcc_explanation] AS own
    FROM history
)
"""


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the mean and standard deviation of the amount and of every indicator."""
    scaler_df = Scaler.fit(enriched_history(Tables(spark, data_dir))).save(
        Folder.scratch(spark, "scaler")
    )
    return scaler_df.drop("total", "squares")


FIT_SCALER_SQL = f"""
WITH {sql.SCALER}
SELECT 'amount' AS feature, '' AS category, * FROM amount_scaler
UNION ALL SELECT * EXCLUDE (slot) FROM indicator_scaler
"""


def base_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the encoded, standardized transactions and return each with the z-scores of its active indicators."""
    base_df = preparation.store_base_dataset(
        Tables(spark, data_dir), Folder.scratch(spark, "base")
    )
    return base_df.select(
        "user_id", "month", "direction", "amount_z", "type_z", "agent_z", "mcc_z"
    )


BASE_DATASET_SQL = f"""
WITH {sql.SCALER},
when_set AS (SELECT feature, category, coalesce((1 - mean) / nullif(std, 0), 0) AS z FROM indicator_scaler)
SELECT user_id, month, direction,
       (amount - (SELECT mean FROM amount_scaler))
           / (SELECT coalesce(nullif(std, 0), 1) FROM amount_scaler) AS amount_z,
       t.z AS type_z, a.z AS agent_z, m.z AS mcc_z
FROM history
LEFT JOIN when_set t ON t.feature = 'transaction_type' AND t.category = transaction_type
LEFT JOIN when_set a ON a.feature = 'agent' AND a.category = agent
LEFT JOIN when_set m ON m.feature = 'mcc_explanation' AND m.category = mcc_explanation
"""


def scaled_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each numeric column in the standardized August feed.

    The scaler is fitted on the history, where these are 0 and 1, so drift from those values signals a need to refit.
    """
    tables = Tables(spark, data_dir)
    scaled_df = Scaler.fit(enriched_history(tables)).standardize(
        enriched_feed(tables, HISTORY.following)
    )
    summary_df = numeric_summary(
        scaled_df, exclude=["month", "type_z", "agent_z", "mcc_z"]
    )
    return summary_df.selectExpr(
        "column_name", "n", f"{snap_to_zero_sql('mean')} AS mean", "std"
    )


SCALED_FEED_SUMMARY_SQL = f"""
WITH {sql.SCALER}, {sql.MESSAGES},
august AS (SELECT * FROM messages WHERE user_id IS NOT NULL AND period = DATE '2016-08-01'),
cells AS (
    SELECT 'category_' || slot AS column_name, CAST(a.category IS NOT DISTINCT FROM s.category AS DOUBLE) AS value,
           mean AS centre, std AS spread
    FROM (SELECT {sql.UNNEST_CATEGORIES} FROM august) a JOIN indicator_scaler s USING (feature)
    UNION ALL
    SELECT 'amount_z', amount, (SELECT mean FROM amount_scaler), (SELECT std FROM amount_scaler) FROM august
)
SELECT column_name, count(z) AS n, avg(z) AS mean, stddev_pop(z) AS std
FROM (SELECT column_name, (value - centre) / coalesce(nullif(spread, 0), 1) AS z FROM cells)
GROUP BY column_name
"""


def encode_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and scale the feed with the vocabulary and scaler saved from the history, then inverse-transform the amounts."""
    tables = Tables(spark, data_dir)
    encoding_dir = Folder.scratch(spark, "encoding")
    preparation.store_encoding(tables, encoding_dir)
    return preparation.encode_feed(tables, encoding_dir)


ENCODE_NEW_TRANSACTIONS_SQL = f"""
WITH {sql.SCALER}, {sql.MESSAGES},
slotted AS (
    SELECT message_id, amount, list(slot) AS slots, count(category) - count(slot) AS n_unseen,
           (SELECT count(*) FROM vocabulary) AS n_slots
    FROM (SELECT message_id, amount, {sql.UNNEST_CATEGORIES} FROM messages)
    LEFT JOIN vocabulary USING (feature, category)
    GROUP BY message_id, amount
)
SELECT message_id, [CAST(list_contains(slots, slot) AS INTEGER) FOR slot IN range(n_slots)] AS indicators,
       CAST(n_unseen AS INTEGER) AS n_unseen,
       (amount - (SELECT mean FROM amount_scaler))
           / (SELECT coalesce(nullif(std, 0), 1) FROM amount_scaler) AS amount_z,
       CASE WHEN (SELECT n FROM amount_scaler) > 0 THEN CAST(amount AS DOUBLE) END AS amount_restored
FROM slotted
"""
