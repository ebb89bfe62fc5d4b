"""Queries that evaluate the baselines a trained model must outperform."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.months import HISTORY
from ledgercast.operators import baselines, cashflow, credit, evaluation
from ledgercast.plans import study
from ledgercast.plans.history import history_with_direction, mode_totals
from ledgercast.queries import common_sql as sql
from ledgercast.session import materialize
from ledgercast.sources.tables import Tables


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute July MSE, RMSE, MAE and R2 for the last-month and five-month-average baselines, ranked per mode."""
    predictions = baselines.predict_baselines(
        mode_totals(Tables(spark, data_dir)), HISTORY
    )
    return evaluation.rank_by_mse(
        evaluation.regression_metrics(predictions, ["mode", "model"]), "mode"
    )


REGRESSION_METRICS_SQL = f"""
WITH {sql.JULY}
SELECT mode, model, count(*) AS n_users, avg(pow(error, 2)) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(actual) = max(actual) THEN CAST(mse = 0 AS DOUBLE) ELSE 1 - mse / var_pop(actual) END AS r2,
       CAST(rank() OVER (PARTITION BY mode ORDER BY mse) AS INTEGER) AS rank
FROM (
    SELECT *, unnest(['last_month', 'average']) AS model,
           unnest([CAST(june - actual AS DOUBLE), CAST(earlier_average - actual AS DOUBLE)]) AS error
    FROM july
)
GROUP BY mode, model
"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's July total and five-month average, with the range of actuals for the identity line."""
    predictions = baselines.predict_by_average(
        mode_totals(Tables(spark, data_dir)), HISTORY
    )
    return evaluation.with_actual_range(materialize(predictions), "mode")


ACTUAL_VS_PREDICTED_SQL = f"""
WITH {sql.JULY}
SELECT user_id, mode, actual, earlier_average AS prediction, actual - earlier_average AS residual,
       min(actual) OVER (PARTITION BY mode) AS min_actual, max(actual) OVER (PARTITION BY mode) AS max_actual
FROM july
"""


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the July totals and five-month averages of the first 100 users."""
    preview_users = evaluation.first_users(
        cashflow.aggregate_user_months(
            history_with_direction(Tables(spark, data_dir)), HISTORY
        )
    )
    predictions = baselines.predict_by_average(
        cashflow.unpivot_by_mode(preview_users, HISTORY, "point"), HISTORY
    )
    return predictions.select("mode", "point", "user_id", "actual", "prediction")


PREDICTION_PREVIEW_SQL = f"""
WITH {sql.JULY}
SELECT mode, CAST(row_number() OVER (PARTITION BY mode ORDER BY user_id) - 1 AS INTEGER) AS point,
       user_id, actual, earlier_average AS prediction
FROM july QUALIFY point < 100
"""


def errors_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the five-month-average baseline, grouped by users' number of active months."""
    active_months = cashflow.count_active_months(HISTORY.without_last())
    wide_df = cashflow.aggregate_user_months(
        history_with_direction(Tables(spark, data_dir)),
        HISTORY,
        active_months=active_months,
    )
    predictions = baselines.predict_by_average(
        cashflow.unpivot_by_mode(wide_df, HISTORY, "active_months"), HISTORY
    )
    return evaluation.error_profile(predictions, ["mode", "active_months"])


ERRORS_BY_ACTIVITY_SQL = f"""
WITH {sql.JULY}
SELECT mode, active_months, count(*) AS n_users, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(pow(error, 2))) AS rmse, median(CAST(abs(error) AS DOUBLE)) AS median_ae
FROM (SELECT *, earlier_average - actual AS error FROM july)
GROUP BY mode, active_months
"""


def credit_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for two baseline credit rules, with a July surplus as the positive class."""
    wide_df = cashflow.aggregate_user_months(
        history_with_direction(Tables(spark, data_dir)), HISTORY
    )
    return credit.rule_confusion_matrix(wide_df, HISTORY)


CREDIT_RULE_CONFUSION_SQL = f"""
WITH {sql.JULY}
SELECT rule, count(*) FILTER (approved AND actual > 0) AS tp, count(*) FILTER (approved AND actual <= 0) AS fp,
       count(*) FILTER (NOT approved AND actual > 0) AS fn, count(*) FILTER (NOT approved AND actual <= 0) AS tn,
       (tp + tn) / nullif(count(actual), 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall
FROM (SELECT unnest(['last_month', 'average']) AS rule)
LEFT JOIN (
    SELECT actual, unnest(['last_month', 'average']) AS rule, unnest([june > 0, earlier_average > 0]) AS approved
    FROM july WHERE mode = 'net'
) USING (rule)
GROUP BY rule
"""


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-month linear model on May to July, refitting at the end of each preceding month."""
    return study.backtest(Tables(spark, data_dir))
