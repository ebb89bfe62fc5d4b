"""Alerts for users whose monthly spending exceeds their expected income."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgercast.functions.money import (
    AMOUNT_TYPE,
    AVERAGE_TYPE,
    TOTAL_TYPE,
    average,
    total,
)
from ledgercast.months import HISTORY, Months
from ledgercast.operators import cashflow
from ledgercast.operators.enrichment import deduplicate_messages, usable, with_direction
from ledgercast.operators.ordering import with_running_total
from ledgercast.operators.users import join_users
from ledgercast.plans.history import history_with_direction
from ledgercast.session import materialize
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables
from ledgercast.sources.versioned import AppendTable, KeyedTable
from ledgercast.streaming.job import StreamJob, build_upsert_writer

_PAYMENTS_SCHEMA = f"user_id string, booked_at timestamp_ntz, message_id bigint, amount {AMOUNT_TYPE}, booking_day date"
_ALERT_TYPE = (
    f"struct<booked_at: timestamp_ntz, message_id: bigint, spent: {TOTAL_TYPE}>"
)


def find_first_overspend(payments_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return an ``alert`` per overspending user: the first payment that takes spending above ``expected_income``.

    Users are known to have no alert before ``earliest``, so only payments from then on are needed. Prior
    spending is derived from ``net``, the sum of all the user's payments.
    """
    order_cols = ["booked_at", "message_id"]
    recent_payments_df = join_users(payments_df, users_df, "n_payments").filter(
        "booked_at >= earliest"
    )
    recent_payments_df = recent_payments_df.select(
        "user_id", "expected_income", "net", *order_cols, "amount"
    )
    return (
        with_running_total(recent_payments_df, ["user_id"], order_cols, F.col("amount"))
        .withColumn(
            "spent",
            (
                F.col("net")
                - F.col("overall").cast(TOTAL_TYPE)
                + F.col("running").cast(TOTAL_TYPE)
            ).cast(TOTAL_TYPE),
        )
        .filter("spent > expected_income")
        .groupBy("user_id")
        .agg(F.min(F.struct(*order_cols, "spent")).alias("alert"))
    )


class OverspendAlerts(StreamJob):
    """Detect overspending in the month after the history, against each known user's recent average monthly income.

    A late-arriving payment can move an alert earlier, and a late-arriving refund can delay or retract it. Payments
    are therefore persisted, and a user's alert is recomputed whenever one is booked before it. Each micro-batch
    reads only the payments on or after its earliest booking day.
    """

    def __init__(self, out: Folder, tables: Tables, months: Months = HISTORY):
        super().__init__(out)
        self._tables, self._months = tables, months
        self._payments = AppendTable(
            out / "payments",
            _PAYMENTS_SCHEMA,
            ["booking_day"],
            rising="unix_date(booking_day)",
        )
        totals_ddl = f"n_payments bigint, gross {TOTAL_TYPE}, net {TOTAL_TYPE}"
        schema = f"user_id string, expected_income {AVERAGE_TYPE}, {totals_ddl}, alert {_ALERT_TYPE}"
        self._users = KeyedTable(out / "alerts", schema, ["user_id"])

    def _expectations(self) -> DataFrame:
        history_df = cashflow.aggregate_user_months(
            history_with_direction(self._tables, self._months), self._months
        )
        avg_income = average(
            cashflow.month_columns("income", self._months.without_first())
        )
        initial_state = (
            "0L AS n_payments",
            f"0::{TOTAL_TYPE} AS gross",
            f"0::{TOTAL_TYPE} AS net",
            f"NULL::{_ALERT_TYPE} AS alert",
        )
        return history_df.withColumn("expected_income", avg_income).selectExpr(
            "user_id", "expected_income", *initial_state
        )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        version = self._users.version() + 1
        rebalanced_df = batch_df.withColumn("booking_day", F.to_date("booked_at")).hint(
            "rebalance", "booking_day"
        )
        new_payments_df = self._payments.append(rebalanced_df, version)
        batch_totals_df = new_payments_df.groupBy("user_id").agg(
            F.min("booked_at").alias("earliest"),
            F.count("*").alias("n_added"),
            total("amount > 0").alias("gross_added"),
            total().alias("net_added"),
        )
        updated_users_df = materialize(
            self._users.read(among=batch_totals_df)
            .join(batch_totals_df, "user_id")
            .withColumn("n_payments", F.col("n_payments") + F.col("n_added"))
            .withColumn(
                "gross", (F.col("gross") + F.col("gross_added")).cast(TOTAL_TYPE)
            )
            .withColumn("net", (F.col("net") + F.col("net_added")).cast(TOTAL_TYPE))
            .withColumn(
                "standing",
                F.when(F.col("alert.booked_at") < F.col("earliest"), F.col("alert")),
            )
            .drop("alert", "n_added", "gross_added", "net_added")
        )
        # Gross spending excludes refunds, so it is an upper bound on the running total.
        candidates_df = updated_users_df.filter(
            "standing IS NULL AND gross > expected_income"
        )
        min_booking_day = new_payments_df.selectExpr(
            f"min({self._payments.rising})"
        ).first()[0]
        alerts_df = find_first_overspend(
            self._payments.recent(min_booking_day, version), candidates_df
        )
        return updated_users_df.join(alerts_df, "user_id", "left").selectExpr(
            "user_id",
            "expected_income",
            "n_payments",
            "gross",
            "net",
            "coalesce(standing, alert) AS alert",
        )

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        if self._users.version() < 0:
            self._users.upsert(self._expectations())
        payments_df = (
            with_direction(usable(stream, self._months.following), self._tables.types)
            .filter(f"{cashflow.IS_EXPENSE} AND amount IS NOT NULL")
            .select("user_id", "booked_at", "message_id", "amount")
        )
        return build_upsert_writer(
            deduplicate_messages(payments_df),
            self._users,
            self._changes,
            first_version=1,
        )

    def result(self) -> DataFrame:
        alerts_df = self._users.read().filter("alert IS NOT NULL")
        booking_day = F.to_date("alert.booked_at").alias("booking_day")
        return alerts_df.select(
            "user_id", "alert.message_id", booking_day, "alert.spent", "expected_income"
        )
