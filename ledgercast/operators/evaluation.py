"""Model evaluation metrics. A *scored* table has the columns ``user_id``, ``actual`` and ``prediction``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.moments import is_non_constant
from ledgercast.functions.reshape import explode_records
from ledgercast.operators.ordering import cumulative_counts, quantile

PREVIEW_USERS = 100


def _error() -> Column:
    return (F.col("prediction") - F.col("actual")).cast("double")


def regression_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 per group. For constant actuals, R2 is 1 for a perfect fit and 0 otherwise."""
    mse = F.avg(_error() * _error())
    r2 = F.when(
        is_non_constant("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
    ).otherwise((mse == 0).cast("double"))
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n_users"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(_error())).alias("mae"),
        r2.alias("r2"),
    )


def rank_by_mse(metrics: DataFrame, partition_col: str) -> DataFrame:
    """Add ``rank`` within each ``partition_col`` group, starting at 1 for the lowest MSE. Ties share a rank."""
    return metrics.withColumn(
        "rank", F.rank().over(Window.partitionBy(partition_col).orderBy("mse"))
    )


def error_profile(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute bias, MAE, RMSE and the exact median absolute error per group. Scales to groups of any size."""
    error_counts = scored.groupBy(*keys, F.abs(_error()).alias("size")).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("prediction") - F.col("actual")).alias("signed"),
    )
    return (
        cumulative_counts(error_counts, keys, "size")
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_users"),
            F.expr("double(sum(signed)) / sum(n_rows)").alias("bias"),
            F.expr("sum(n_rows * size) / sum(n_rows)").alias("mae"),
            F.expr("sqrt(sum(n_rows * size * size) / sum(n_rows))").alias("rmse"),
            quantile("size", 0.5).alias("median_ae"),
        )
    )


def compare_models(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Compute holdout metrics per ``model``, plus the median absolute error of a training-mean baseline.

    ``holdout`` is a scored table and is read twice. ``train`` holds the ``label`` of every training user.
    """
    predictions = explode_records(
        [
            {"is_baseline": "false", "prediction": "prediction"},
            {"is_baseline": "true", "prediction": "train_mean"},
        ]
    )
    with_baseline = holdout.withColumn("train_mean", train.agg(F.avg("label")).scalar())
    medians = (
        error_profile(
            with_baseline.select("model", "actual", predictions),
            ["model", "is_baseline"],
        )
        .groupBy("model")
        .agg(
            F.expr("max(median_ae) FILTER (WHERE NOT is_baseline)").alias("median_ae"),
            F.expr("max(median_ae) FILTER (WHERE is_baseline)").alias(
                "baseline_median_ae"
            ),
        )
    )
    return (
        regression_metrics(holdout, ["model"])
        .join(medians, "model")
        .withColumns(
            {"n_train": train.agg(F.count("*")).scalar(), "n_holdout": F.col("n_users")}
        )
        .select(
            "model",
            "n_train",
            "n_holdout",
            "mse",
            "rmse",
            "mae",
            "median_ae",
            "r2",
            "baseline_median_ae",
        )
    )


def with_actual_range(scored: DataFrame, key: str) -> DataFrame:
    """Add each row's ``residual`` and its group's min and max actuals, the endpoints of the perfect-prediction line.

    The input is read twice. ``key`` identifies a mode or a model, so the ranges are small enough to broadcast.
    """
    ranges = scored.groupBy(key).agg(
        F.min("actual").alias("min_actual"), F.max("actual").alias("max_actual")
    )
    residual = (F.col("actual") - F.col("prediction")).cast(
        scored.schema["prediction"].dataType
    )
    return scored.join(F.broadcast(ranges), key).select(
        *scored.columns, residual.alias("residual"), "min_actual", "max_actual"
    )


def first_users(users: DataFrame, size: int = PREVIEW_USERS) -> DataFrame:
    """Return the first ``size`` rows by ``user_id`` with a zero-based ``point`` index. Expects one row per user."""
    row_index = F.row_number().over(Window.orderBy("user_id")) - 1
    return users.orderBy("user_id").limit(size).withColumn("point", row_index)
