"""Approximate queries that accept a bounded error to avoid a full sort or shuffle."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.months import HISTORY
from ledgercast.operators import sketches
from ledgercast.operators.baselines import recent_average
from ledgercast.operators.enrichment import usable, with_merchant_labels
from ledgercast.plans.history import history_with_direction, mode_totals
from ledgercast.session import materialize
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of income and expense amounts per month and overall, with at most 0.1% rank error."""
    return sketches.amount_quartiles(history_with_direction(Tables(spark, data_dir)))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per month and merchant category. Rollups use only the stored sketches."""
    tables = Tables(spark, data_dir)
    user_sketches = sketches.user_sketches(
        with_merchant_labels(usable(tables.transactions, HISTORY), tables.groups)
    )
    return sketches.active_users(
        Folder.scratch(spark, "sketches").write("users", user_sketches)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with at least 0.1% of all transactions, who skew the scaler and the models."""
    return sketches.heavy_users(usable(Tables(spark, data_dir).transactions, HISTORY))


def approx_cashflow_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each user's recent average monthly income, expenses and net, to within 0.01."""
    averages = mode_totals(Tables(spark, data_dir)).select(
        "user_id", "mode", recent_average(HISTORY).alias("avg")
    )
    return sketches.with_percentile(materialize(averages), "mode", "avg")
