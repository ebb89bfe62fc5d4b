"""Queries that ingest CSV lines or write text output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.money import AVERAGE_TYPE, average
from ledgercast.functions.reshape import union_with_label
from ledgercast.months import HISTORY
from ledgercast.operators import cashflow, lookups
from ledgercast.operators.cashflow import MODES
from ledgercast.plans import ingestion
from ledgercast.plans.history import history_with_direction
from ledgercast.queries import common_sql as sql
from ledgercast.session import materialize, run_concurrently
from ledgercast.sources import exports
from ledgercast.sources.folder import Folder
from ledgercast.sources.forecast_text import read_forecast_text, write_forecast_text
from ledgercast.sources.tables import Tables


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw exports into a typed table partitioned by month, and quarantine invalid lines."""
    transactions_df, _ = ingestion.ingest_exports(
        Tables(spark, data_dir).export_lines, Folder.scratch(spark, "ingest")
    )
    return transactions_df.drop("line_id")


INGEST_TRANSACTION_CSV_SQL = (
    f"WITH {sql.EXPORTS} SELECT * EXCLUDE (line_id) FROM loaded"
)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected export line with its first validation error so the source branch can resubmit it."""
    return exports.rejected(
        exports.classify_lines(Tables(spark, data_dir).export_lines)
    )


CSV_REJECTED_LINES_SQL = f"""
WITH {sql.EXPORTS}
SELECT line_id, file_name, line_text, verdict AS reason FROM judged WHERE verdict NOT IN ('skipped', 'accepted')
"""


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines read, skipped, rejected and loaded per export file, and summarize the loaded users, amounts and dates."""
    return exports.audit_files(
        exports.classify_lines(Tables(spark, data_dir).export_lines)
    )


CSV_LOAD_AUDIT_SQL = f"""
WITH {sql.EXPORTS}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict NOT IN ('skipped', 'accepted')) AS n_rejected, count(user_id) AS n_accepted,
       count(DISTINCT user_id) AS n_users, coalesce(sum(amount), 0) AS total_amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM judged LEFT JOIN loaded USING (line_id, file_name)
GROUP BY file_name
"""


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type (number, date or text) from all of its values."""
    return exports.infer_column_types(Tables(spark, data_dir).export_lines)


INFER_CSV_COLUMN_TYPES_SQL = f"""
WITH {sql.EXPORTS},
kinds AS (
    SELECT position, CASE
        WHEN value IS NULL THEN 'empty'
        WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
        WHEN regexp_full_match(value, '-?[0-9]+[.][0-9]+') THEN 'decimal'
        WHEN regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND TRY_CAST(value AS DATE) >= DATE '0001-01-01' THEN 'date'
        ELSE 'text' END AS kind
    FROM (
        SELECT unnest(f) AS value, unnest(range(1, 8)) AS position
        FROM judged WHERE verdict NOT IN ('skipped', 'malformed')
    )
),
counted AS (
    SELECT column_name, position, count(*) FILTER (kind = 'empty') AS n_empty,
           count(*) FILTER (kind = 'integer') AS n_integer, count(*) FILTER (kind = 'decimal') AS n_decimal,
           count(*) FILTER (kind = 'date') AS n_date, count(*) FILTER (kind = 'text') AS n_text,
           greatest(n_integer + n_decimal, n_date, n_text) AS most
    FROM (SELECT unnest({exports.FIELDS}) AS column_name, unnest([1, 2, 3, 4, 5, 6, 7]) AS position)
    LEFT JOIN kinds USING (position)
    GROUP BY column_name, position
)
SELECT * EXCLUDE (most),
       CASE most WHEN 0 THEN NULL WHEN n_integer + n_decimal THEN 'number' WHEN n_date THEN 'date'
            ELSE 'text' END AS inferred_type,
       n_integer + n_decimal + n_date + n_text - most AS n_misfit
FROM counted
"""


def refresh_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change file into the transaction type lookup and return each code with its change status."""
    tables = Tables(spark, data_dir)
    output_dir = Folder.scratch(spark, "types")
    refreshed_df = ingestion.refresh_lookup(
        tables.lookup_lines, lookups.TYPE_CHANGES, tables.types, output_dir
    )
    return lookups.with_change_status(refreshed_df, tables.types)


REFRESH_TRANSACTION_TYPES_SQL = f"""
WITH {sql.REFRESHED_TYPES}
SELECT r.*, CASE WHEN t.type_code IS NULL THEN 'inserted' WHEN r = t THEN 'unchanged' ELSE 'updated' END AS status
FROM refreshed_types r LEFT JOIN transaction_types t ON r.type_code = t.type_code
"""


def refresh_mcc_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change file into the MCC group lookup and return each group with its change status."""
    tables = Tables(spark, data_dir)
    output_dir = Folder.scratch(spark, "groups")
    refreshed_df = ingestion.refresh_lookup(
        tables.lookup_lines, lookups.GROUP_CHANGES, tables.groups, output_dir
    )
    return lookups.with_change_status(refreshed_df, tables.groups)


REFRESH_MCC_GROUPS_SQL = f"""
WITH changes AS (
    SELECT CAST(f[1] AS BIGINT) AS mcc_group, arg_max(f[2], line_id) AS label
    FROM (SELECT line_id, {sql.CSV_FIELDS} AS f FROM lookup_lines WHERE file_name = 'groups.csv')
    WHERE len(f) = 2 AND regexp_full_match(f[1], '[0-9]{{1,18}}') AND f[2] <> ''
    GROUP BY 1
)
SELECT mcc_group, coalesce(label, explanation) AS explanation,
       CASE WHEN explanation IS NULL THEN 'inserted' WHEN label <> explanation THEN 'updated'
            ELSE 'unchanged' END AS status
FROM mcc_groups FULL JOIN changes USING (mcc_group)
"""


def forecast_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each mode's five-month average as a text forecast, then read back and return the lines."""
    output_dir = Folder.scratch(spark, "text")
    average_cols = [
        average(cashflow.month_columns(mode, HISTORY.without_first())).alias(mode)
        for mode in MODES
    ]
    wide_df = cashflow.aggregate_user_months(
        history_with_direction(Tables(spark, data_dir)), HISTORY
    )
    forecasts_df = materialize(wide_df.select("user_id", *average_cols))
    forecasts_by_mode = {
        mode: forecasts_df.withColumnRenamed(mode, "forecast") for mode in MODES
    }
    run_concurrently(
        spark,
        *[
            partial(write_forecast_text, forecasts_by_mode[mode], output_dir, mode)
            for mode in MODES
        ],
    )
    return union_with_label(
        "mode",
        {mode: read_forecast_text(output_dir, mode, AVERAGE_TYPE) for mode in MODES},
    )


FORECAST_TEXT_SINK_SQL = f"""
WITH {sql.JULY}
SELECT mode, user_id, recent_average AS forecast, user_id || ' ' || recent_average AS line_text
FROM july WHERE NOT contains(user_id, chr(10)) AND NOT contains(user_id, chr(13))
"""
