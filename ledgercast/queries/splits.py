"""Queries that split users into training, validation and test sets."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.months import HISTORY
from ledgercast.operators import users
from ledgercast.operators.enrichment import usable
from ledgercast.plans.history import currency_table
from ledgercast.plans.training import Examples, store_matrices
from ledgercast.queries import common_sql as sql
from ledgercast.session import materialize
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_spine(
        usable(Tables(spark, data_dir).transactions, HISTORY)
    ).select("user_id", "n_rows")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign 20% of users to the holdout set and 10% of the rest to the validation set."""
    return users.with_random_split(materialize(_users(spark, data_dir))).select(
        "user_id", "split", "n_rows"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of users with a reproducible random split."""
    return users.merge_validation_into_train(validation_split(spark, data_dir))


def tail_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number users in ID order and assign the last 20% to the validation set, without random shuffling."""
    return users.with_tail_split(_users(spark, data_dir).select("user_id"))


TAIL_VALIDATION_SPLIT_SQL = f"""
WITH {sql.HISTORY}
SELECT user_id, row_number() OVER (ORDER BY user_id) AS position,
       CASE WHEN position <= 4 * count(*) OVER () // 5 THEN 'train' ELSE 'validation' END AS split
FROM (SELECT DISTINCT user_id FROM history)
"""


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labeled income feature vectors for the train and holdout sets, keeping user IDs."""
    examples = Examples.of(currency_table(Tables(spark, data_dir), "income"))
    return store_matrices(examples, Folder.scratch(spark, "matrices"))
