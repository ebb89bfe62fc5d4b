"""Feature diagnostics: correlation with the label and distortion introduced by scaling."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.moments import is_non_constant
from ledgercast.functions.money import TOTAL_TYPE
from ledgercast.functions.reshape import explode_records
from ledgercast.months import Months
from ledgercast.operators import cashflow
from ledgercast.operators.cashflow import DIRECTIONS, month_columns
from ledgercast.operators.ordering import cumulative_counts, with_running_total
from ledgercast.sources.tables import small_table

# Salt the join key into this many buckets to avoid skew from common label values, such as zero income.
_SALT_BUCKETS = 256


def _correlation(covariance: Column, variance_x: Column, variance_y: Column) -> Column:
    """Return the correlation, clamped to [-1, 1] against rounding error, or null if either variable is constant."""
    ratio = F.try_divide(covariance, F.sqrt(variance_x * variance_y))
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def _centred_rank(preceding_count: Column, cumulative_count: Column) -> Column:
    """Return the average rank of a group of tied values minus the overall average rank."""
    return (preceding_count + cumulative_count - F.col("overall")) / 2


def _with_label_rank(users: DataFrame, key: str, label: str) -> DataFrame:
    salted = users.withColumn(
        "salt", F.pmod(F.xxhash64("user_id"), F.lit(_SALT_BUCKETS))
    )
    counts = salted.groupBy(key, label, "salt").agg(F.count("*").alias("n_rows"))
    tie_window = Window.partitionBy(key, label)
    rank = _centred_rank(
        F.min(F.col("running") - F.col("n_rows")).over(tie_window),
        F.max("running").over(tie_window),
    )
    ranks = with_running_total(counts, [key], [label, "salt"], F.col("n_rows"))
    return salted.join(
        ranks.select(key, label, "salt", rank.alias("label_rank")), [key, label, "salt"]
    )


def label_correlation(
    users: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each feature with the label, grouped by ``key``.

    Ties get their average rank. Label ranks are summed per distinct feature value before those values are
    ranked, which avoids joining feature ranks back to users. The input is scanned three times.
    """
    covariance = F.when(
        is_non_constant("value") & is_non_constant("label"),
        F.covar_pop("value", "label"),
    )
    variances = F.var_pop("value"), F.var_pop("label")
    pearson_by_feature = (
        users.selectExpr(
            key,
            f"double({label}) AS label",
            *(f"double({name}) AS {name}" for name in features),
        )
        .unpivot([key, "label"], list(features), "feature", "value")
        .groupBy(key, "feature")
        .agg(
            F.count("*").alias("n_users"),
            _correlation(covariance, *variances).alias("pearson"),
        )
    )
    value_stats = (
        _with_label_rank(users, key, label)
        .unpivot([key, "label_rank"], list(features), "feature", "value")
        .groupBy(key, "feature", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label_rank").alias("label_ranks"),
            F.sum(F.pow("label_rank", 2)).alias("label_squares"),
        )
    )
    rank = _centred_rank(F.col("running") - F.col("n_rows"), F.col("running"))
    spearman = _correlation(
        F.sum(rank * F.col("label_ranks")),
        F.sum(rank * rank * F.col("n_rows")),
        F.sum("label_squares"),
    )
    spearman_by_feature = (
        cumulative_counts(value_stats, [key, "feature"], "value")
        .groupBy(key, "feature")
        .agg(spearman.alias("spearman"))
    )
    return pearson_by_feature.join(spearman_by_feature, [key, "feature"])


def scaling_distortion(transactions: DataFrame, months: Months) -> DataFrame:
    """Measure the error in monthly totals when amounts are standardized, summed, and inverse-transformed only once.

    For ``n`` amounts with sum ``S``, the restored total is ``S - (n - 1) * mean``.
    """
    global_stats = transactions.agg(
        F.expr("struct(count(amount) AS n, sum(amount) AS total)")
    ).scalar()
    month_direction_rows = explode_records(
        {
            "direction": f"'{direction}'",
            "period": f"DATE'{month.first}'",
            "total": month_columns(mode, month)[0],
            "extra_means": f"{month_columns(f'n_{mode}', month)[0]} - 1",
        }
        for mode, direction in DIRECTIONS.items()
        for month in months.each()
    )
    # Scale totals and errors by the global amount count so that they stay exact until the final division.
    errors = (
        cashflow.aggregate_user_months(
            transactions, months, **cashflow.monthly_amount_counts(months)
        )
        .select(month_direction_rows, global_stats.alias("overall"))
        .selectExpr("*", "overall.n AS n", "extra_means * overall.total AS gap")
    )
    error_stats = errors.groupBy("direction", "period").agg(
        F.count("*").alias("n_users"),
        F.sum("total").cast(TOTAL_TYPE).alias("true_total"),
        F.expr("try_divide(double(sum(total * n - gap)), max(n))").alias(
            "restored_total"
        ),
        F.expr("try_divide(avg(double(abs(gap))), max(n))").alias("mean_abs_gap"),
        F.expr("try_divide(max(double(abs(gap))), max(n))").alias("max_abs_gap"),
        F.expr("count_if(total > 0 AND total * n < gap)").alias("n_negative"),
    )
    all_keys = product(DIRECTIONS.values(), months.periods)
    spine = small_table(
        transactions.sparkSession, all_keys, "direction string, period date"
    )
    return spine.join(error_stats, spine.columns, "left").fillna(
        0, ["n_users", "true_total", "n_negative"]
    )
