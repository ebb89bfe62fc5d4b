"""Baseline predictors that require no training, used to benchmark the models.

These operators take the output of :func:`ledgercast.operators.cashflow.unpivot_by_mode`.
"""

from pyspark.sql import Column, DataFrame

from ledgercast.functions.money import average
from ledgercast.functions.reshape import explode_records
from ledgercast.months import Months
from ledgercast.operators.cashflow import month_columns


def recent_average(months: Months) -> Column:
    """Return the mean total of all months except the first, as a naive forecast for the next month."""
    return average(month_columns("total", months.without_first()))


def predict_by_average(mode_totals: DataFrame, months: Months) -> DataFrame:
    """Return the last month's total as ``actual`` and the mean of the preceding months as ``prediction``."""
    *history, target = month_columns("total", months)
    return (
        mode_totals.withColumn("prediction", average(history))
        .withColumnRenamed(target, "actual")
        .drop(*history)
    )


def predict_baselines(mode_totals: DataFrame, months: Months) -> DataFrame:
    """Predict the last month with two baselines: 'last_month' (the previous total) and 'average' (the historical mean)."""
    *history, target = month_columns("total", months)
    predictions = {"last_month": history[-1], "average": "average"}
    model_rows = explode_records(
        {"model": f"'{name}'", "prediction": value}
        for name, value in predictions.items()
    )
    scored = mode_totals.withColumn("average", average(history)).select("*", model_rows)
    return scored.withColumnRenamed(target, "actual").drop("average", *history)
