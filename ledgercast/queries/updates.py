"""Streaming and incremental update queries. Each replays its input in several out-of-order batches."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.months import HISTORY
from ledgercast.operators.enrichment import usable
from ledgercast.operators.lookups import TYPE_CHANGES
from ledgercast.plans import incremental
from ledgercast.plans.currency import train_forecaster
from ledgercast.plans.ingestion import refresh_lookup
from ledgercast.plans.preparation import store_users
from ledgercast.queries import common_sql as sql
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables
from ledgercast.streaming.alerts import OverspendAlerts
from ledgercast.streaming.loading import ExportIngest, FeedEnrichment
from ledgercast.streaming.refresh import ForecastRefresh
from ledgercast.streaming.replay import split_into_batches, replay
from ledgercast.streaming.totals import DailyQuality, MonthlyCashflow


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of export lines with exactly-once semantics across restarts."""
    lines = Tables(spark, data_dir).export_lines
    return replay(
        ExportIngest(Folder.scratch(spark, "ingest")), split_into_batches(lines)
    )


STREAM_CSV_INGEST_SQL = f"WITH {sql.EXPORTS} SELECT * FROM loaded"


def stream_enrich_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and enrich feed messages, then append them to the output table."""
    tables = Tables(spark, data_dir)
    return replay(
        FeedEnrichment(Folder.scratch(spark, "enriched"), tables),
        split_into_batches(tables.feed),
    )


STREAM_ENRICH_FEED_SQL = (
    f"WITH {sql.MESSAGES} SELECT * EXCLUDE (booked_at, period) FROM messages"
)


def stream_monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's monthly income, expenses and net cash flow from the feed."""
    tables = Tables(spark, data_dir)
    return replay(
        MonthlyCashflow(Folder.scratch(spark, "cashflow"), tables),
        split_into_batches(tables.feed),
    )


_TOTALS = """coalesce(sum(amount) FILTER (direction = 'In'), 0) AS income,
       coalesce(sum(amount) FILTER (direction = 'Out'), 0) AS expense, income - expense AS net"""

STREAM_MONTHLY_CASHFLOW_SQL = f"""
WITH {sql.MESSAGES}
SELECT user_id, period, {_TOTALS}, count(*) AS n_messages
FROM messages WHERE user_id IS NOT NULL AND period IS NOT NULL GROUP BY user_id, period
"""


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed for duplicate, backdated, invalid and unmapped messages per booking day."""
    tables = Tables(spark, data_dir)
    return replay(
        DailyQuality(Folder.scratch(spark, "quality"), tables),
        split_into_batches(tables.feed),
    )


STREAM_DAILY_QUALITY_SQL = f"""
WITH {sql.MESSAGES}
SELECT CAST(booked_at AS DATE) AS booking_day, CAST(sum(n_copies) AS BIGINT) AS n_deliveries, count(*) AS n_messages,
       count(*) FILTER (user_id IS NULL OR transaction_date IS NULL) AS n_unusable,
       count(*) FILTER (transaction_date < date_trunc('month', booked_at)) AS n_backdated,
       count(*) - count(transaction_type) AS n_unknown_type, count(*) - count(amount) AS n_null_amount
FROM messages JOIN (SELECT message_id, count(*) AS n_copies FROM transaction_feed GROUP BY ALL) USING (message_id)
GROUP BY booking_day
"""


def stream_overspend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message at which each user's cumulative August spending exceeds their expected income."""
    tables = Tables(spark, data_dir)
    return replay(
        OverspendAlerts(Folder.scratch(spark, "alerts"), tables),
        split_into_batches(tables.feed),
    )


STREAM_OVERSPEND_ALERTS_SQL = f"""
WITH {sql.JULY}, {sql.MESSAGES}
SELECT user_id, message_id, CAST(booked_at AS DATE) AS booking_day, spent, recent_average AS expected_income
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY user_id ORDER BY booked_at, message_id) AS spent
    FROM messages WHERE period = DATE '2016-08-01' AND direction = 'Out' AND amount IS NOT NULL
)
JOIN july USING (user_id)
WHERE mode = 'income' AND spent > recent_average
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY booked_at, message_id) = 1
"""


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each user's September net forecast and credit flag using the saved model."""
    tables = Tables(spark, data_dir)
    output_dir = Folder.scratch(spark, "refresh")
    train_forecaster(tables, output_dir / "models", ["net"])
    job = ForecastRefresh(
        output_dir, tables, output_dir / "models", current=HISTORY.following
    )
    return replay(job, split_into_batches(tables.feed)).withColumnRenamed(
        "last_total", "august_net"
    )


def _merge_feed(summary: incremental.FeedSummary, feed: DataFrame) -> DataFrame:
    """Merge the feed in batches, reapply the first batch to simulate a retry, and return the resulting table."""
    batches = split_into_batches(feed)
    for batch in [*batches, batches[0]]:
        summary.apply(batch)
    return summary.table.read()


def upsert_monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and backdated transactions into the stored monthly totals without rereading the history."""
    tables = Tables(spark, data_dir)
    totals = incremental.monthly_totals(
        Folder.scratch(spark, "totals"), tables.transactions, tables.types
    )
    return incremental.with_origin_status(
        _merge_feed(totals, tables.feed), "unchanged", "updated", "inserted"
    )


UPSERT_MONTHLY_CASHFLOW_SQL = f"""
WITH {sql.ENRICHED}, {sql.MESSAGES}
SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS period, {_TOTALS}, count(*) AS n_rows,
       CASE count(message_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS status
FROM (SELECT * FROM enriched UNION ALL BY NAME SELECT * EXCLUDE (period) FROM messages)
WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY user_id, period
"""

_COUNTED_MESSAGES = """
    SELECT * FROM messages WHERE user_id IS NOT NULL AND period BETWEEN DATE '2016-02-01' AND DATE '2016-08-01'"""


def upsert_user_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the feed into the user spine and flag each as new, active or inactive ('quiet')."""
    tables = Tables(spark, data_dir)
    output_dir = Folder.scratch(spark, "users")
    users = incremental.user_list(
        output_dir, store_users(tables, output_dir), HISTORY.extended(1)
    )
    return incremental.with_origin_status(
        _merge_feed(users, tables.feed), "quiet", "active", "new"
    )


UPSERT_USER_SPINE_SQL = f"""
WITH {sql.HISTORY}, {sql.MESSAGES}
SELECT user_id, count(*) AS n_rows, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CASE count(message_id) WHEN 0 THEN 'quiet' WHEN count(*) THEN 'new' ELSE 'active' END AS status
FROM (SELECT * FROM history UNION ALL BY NAME {_COUNTED_MESSAGES})
GROUP BY user_id
"""


def incremental_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the amount scaler for each booking day, starting from saved historical statistics."""
    tables = Tables(spark, data_dir)
    output_dir = Folder.scratch(spark, "scaler")
    incremental.initialize_scaler(output_dir, usable(tables.transactions, HISTORY))
    return incremental.update_scaler(output_dir, tables.feed, HISTORY.extended(1))


INCREMENTAL_SCALER_SQL = f"""
WITH {sql.HISTORY}, {sql.MESSAGES},
amounts AS (
    SELECT CAST(booked_at AS DATE) AS day, amount FROM ({_COUNTED_MESSAGES}) WHERE amount IS NOT NULL
)
SELECT booking_day, count(*) FILTER (day = booking_day) AS n_added, count(amount) AS n, avg(amount) AS mean,
       stddev_pop(amount) AS std
FROM (SELECT DISTINCT day AS booking_day FROM amounts)
JOIN (SELECT * FROM amounts UNION ALL SELECT DATE '0001-01-01', amount FROM history) ON day <= booking_day
GROUP BY booking_day
"""


def restate_after_lookup_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored monthly totals after type codes are added or change direction; return the changed rows."""
    tables = Tables(spark, data_dir)
    output_dir = Folder.scratch(spark, "restatement")
    history = usable(tables.transactions, HISTORY)
    totals = incremental.RestatableTotals(output_dir)
    totals.build(history, tables.types)
    return totals.restate(
        history,
        refresh_lookup(tables.lookup_lines, TYPE_CHANGES, tables.types, output_dir),
    )


RESTATE_AFTER_LOOKUP_CHANGE_SQL = f"""
WITH {sql.REFRESHED_TYPES}
SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS period,
       coalesce(sum(amount) FILTER (t.direction = 'In'), 0) AS old_income,
       coalesce(sum(amount) FILTER (r.direction = 'In'), 0) AS new_income,
       coalesce(sum(amount) FILTER (t.direction = 'Out'), 0) AS old_expense,
       coalesce(sum(amount) FILTER (r.direction = 'Out'), 0) AS new_expense,
       (old_income > old_expense) <> (new_income > new_expense) AS sign_flipped
FROM bank_transactions
LEFT JOIN transaction_types t ON transaction_type = t.type_code
LEFT JOIN refreshed_types r ON transaction_type = r.type_code
WHERE user_id IS NOT NULL AND transaction_date BETWEEN DATE '2016-02-01' AND DATE '2016-07-31'
GROUP BY user_id, period HAVING old_income <> new_income OR old_expense <> new_expense
"""
