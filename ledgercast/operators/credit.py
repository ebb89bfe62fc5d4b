"""Credit labels and decisions. A user is creditworthy in a month if their income exceeds their expenses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.money import count_where
from ledgercast.functions.reshape import explode_records
from ledgercast.months import Months
from ledgercast.operators.cashflow import MODES, month_columns
from ledgercast.sources.tables import small_table


def creditworthy(net_col: str) -> Column:
    """Return 1 if the net is strictly positive and 0 if it is zero or negative."""
    return (F.col(net_col) > 0).cast("int")


def decision(approved: Column) -> Column:
    return F.when(approved, "approve").otherwise("deny")


def labels(user_months: DataFrame, months: Months) -> DataFrame:
    """Return each user's totals for the last month and the resulting ``creditworthy`` label."""
    last_month_cols = [
        F.col(month_columns(mode, months)[-1]).alias(mode) for mode in MODES
    ]
    return user_months.select("user_id", *last_month_cols).withColumn(
        "creditworthy", creditworthy("net")
    )


def confusion(decisions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each group's confusion matrix of ``decision`` vs. ``creditworthy``, with accuracy, precision and recall."""
    outcomes = {
        "tp": ("approve", 1),
        "fp": ("approve", 0),
        "fn": ("deny", 1),
        "tn": ("deny", 0),
    }
    counts = [
        count_where(f"decision = '{predicted}' AND creditworthy = {actual}").alias(name)
        for name, (predicted, actual) in outcomes.items()
    ]
    return (
        decisions.groupBy(*group_cols)
        .agg(*counts)
        .selectExpr(
            "*",
            "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
        )
    )


def rule_confusion_matrix(user_months: DataFrame, months: Months) -> DataFrame:
    """Evaluate two approval rules against the last month with :func:`confusion`.

    'last_month' requires a positive net in the previous month, and 'average' a positive sum over all prior months.
    """
    *history, target = month_columns("net", months)
    net_by_rule = {"last_month": history[-1], "average": " + ".join(history)}
    rule_rows = explode_records(
        {"rule": f"'{rule}'", "approved": f"{net} > 0"}
        for rule, net in net_by_rule.items()
    )
    labeled = user_months.select(rule_rows, creditworthy(target).alias("creditworthy"))
    # Placeholder rows don't affect the counts, but keep every rule in the result when the input is empty.
    placeholders = small_table(
        user_months.sparkSession, [[rule] for rule in net_by_rule], "rule string"
    )
    decisions = labeled.withColumn("decision", decision(F.col("approved")))
    return confusion(
        decisions.unionByName(placeholders, allowMissingColumns=True), ["rule"]
    )


def decide_from_forecasts(forecasts: DataFrame) -> DataFrame:
    """Derive two credit decisions per user: one from forecast income vs. expenses, and one from the forecast net."""
    per_user = forecasts.groupBy("user_id").agg(
        F.expr("max(last_total) FILTER (WHERE mode = 'net')").alias("last_net"),
        *[
            F.expr(f"max(forecast) FILTER (WHERE mode = '{mode}')").alias(
                f"forecast_{mode}"
            )
            for mode in MODES
        ],
    )
    decisions = per_user.withColumns(
        {
            "decision": decision(F.col("forecast_expense") <= F.col("forecast_income")),
            "net_decision": decision(F.col("forecast_net") > 0),
        }
    )
    return decisions.withColumn("agree", F.col("decision") == F.col("net_decision"))
