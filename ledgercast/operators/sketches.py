"""Approximate aggregates from fixed-size sketches, for queries whose exact result needs a sort or a large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.moments import double_array_sql
from ledgercast.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from ledgercast.operators.amounts import QUARTILES
from ledgercast.operators.cashflow import IS_FLOW

# Accuracy for percentile_approx. The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# 2**15 HyperLogLog registers give a distinct count with a standard error of 0.6%.
_REGISTER_BITS = 15


def _month() -> Column:
    return F.trunc("transaction_date", "month").alias("month")


def _month_label() -> Column:
    return F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("month")


def amount_quartiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate quartiles of income and expense amounts, per month and across all months."""
    probabilities = [percent / 100 for percent in QUARTILES]
    summaries = (
        transactions.filter(f"{IS_FLOW} AND amount IS NOT NULL")
        .select("direction", _month(), "amount")
        .groupingSets([["direction", "month"], ["direction"]], "direction", "month")
        .agg(
            F.count("*").alias("n"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
            F.percentile_approx(
                F.col("amount").cast("double"), probabilities, _RANK_ACCURACY
            ).alias("estimates"),
        )
    )
    # Clamp to the true min and max: the sketch stores doubles, which can round very large amounts out of range.
    estimate = F.least(
        F.greatest(F.col("estimate").cast(TOTAL_TYPE), "low"), "high"
    ).cast(AMOUNT_TYPE)
    quartiles = F.explode(F.map_from_arrays(F.lit(list(QUARTILES)), "estimates")).alias(
        "percent", "estimate"
    )
    return summaries.select("*", quartiles).select(
        "direction", _month_label(), "percent", "n", estimate.alias("estimate")
    )


def user_sketches(transactions: DataFrame) -> DataFrame:
    """Compute a row count and a mergeable HyperLogLog sketch of distinct users per month and merchant category."""
    # Hash IDs first because hll_sketch_agg ignores empty strings.
    return transactions.groupBy(_month(), "mcc_explanation").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _REGISTER_BITS).alias("users"),
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Merge :func:`user_sketches` into estimates per month and category, per month, per category and in total."""
    levels = F.lit(["month_category", "month", "category", "total"])
    return (
        sketches.cube("month", "mcc_explanation")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
        .fillna({"mcc_explanation": "all"})
        .select("level", _month_label(), "mcc_explanation", "n_rows", "approx_users")
    )


def heavy_users(transactions: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the heavy hitters: users who account for at least ``1 / share_denominator`` of all rows.

    Counts are exact, since map-side aggregation already reduces a hot key to one row per task.
    """
    counts = transactions.groupBy("user_id").agg(F.count("*").alias("approx_rows"))
    n_total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.withColumn("n_total", n_total).filter(
        F.col("approx_rows") * share_denominator >= F.col("n_total")
    )


def with_percentile(
    df: DataFrame, key: str, value_col: str, n_quantiles: int = 200
) -> DataFrame:
    """Add ``percentile``, the approximate fraction of the group's rows with a value at or below this row's.

    The error is at most slightly above ``1 / n_quantiles``. The input is read twice. ``key`` identifies a mode
    or a model, so the per-group quantiles are small enough to broadcast.
    """
    numeric_df = df.withColumn("_number", F.col(value_col).cast("double"))
    probabilities = F.expr(
        double_array_sql(i / n_quantiles for i in range(1, n_quantiles + 1))
    )
    quantiles = numeric_df.groupBy(key).agg(
        F.percentile_approx("_number", probabilities, _RANK_ACCURACY).alias("marks")
    )
    bucket = F.size(F.filter("marks", lambda boundary: boundary <= F.col("_number")))
    return numeric_df.join(F.broadcast(quantiles), key).select(
        *df.columns, (bucket / n_quantiles).alias("percentile")
    )
