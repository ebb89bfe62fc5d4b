"""Streaming aggregations. No watermark is set, because messages must be counted however late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgercast.functions.money import TOTAL_TYPE, count_where
from ledgercast.operators import cashflow
from ledgercast.operators.enrichment import deduplicate_messages, usable, with_direction
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables
from ledgercast.sources.versioned import KeyedTable
from ledgercast.streaming.job import StreamJob, build_upsert_writer

_MESSAGE_COUNTS = {
    "n_messages": "true",
    "n_unusable": "user_id IS NULL OR transaction_date IS NULL",
    "n_backdated": "transaction_date < trunc(to_date(booked_at), 'month')",
    "n_unknown_type": "direction IS NULL",
    "n_null_amount": "amount IS NULL",
}


class MonthlyCashflow(StreamJob):
    """Track month-to-date income, expenses and net per user. Backdated messages count in their transaction month."""

    def __init__(self, out: Folder, tables: Tables):
        super().__init__(out)
        self._types = tables.types
        schema = f"user_id string, period date, income {TOTAL_TYPE}, expense {TOTAL_TYPE}, net {TOTAL_TYPE}, n_messages bigint"
        self._totals = KeyedTable(out / "totals", schema, ["user_id", "period"])

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        totals_df = cashflow.active_months(
            with_direction(deduplicate_messages(usable(stream)), self._types)
        )
        return build_upsert_writer(
            totals_df.withColumnRenamed("n_rows", "n_messages"), self._totals
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class DailyQuality(StreamJob):
    """Count deliveries, distinct messages and messages failing each data quality check, per booking day."""

    def __init__(self, out: Folder, tables: Tables):
        super().__init__(out)
        self._types = tables.types
        schema = ", ".join(
            [
                "booking_day date",
                *(f"{name} bigint" for name in ("n_deliveries", *_MESSAGE_COUNTS)),
            ]
        )
        self._days = KeyedTable(out / "days", schema, ["booking_day"])

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        day_expr = "to_date(booked_at) AS booking_day"
        checks = (
            f"{condition} AS {name}" for name, condition in _MESSAGE_COUNTS.items()
        )
        messages_df = deduplicate_messages(
            with_direction(stream, self._types).selectExpr(
                "message_id", day_expr, *checks
            )
        )
        events_df = stream.selectExpr(day_expr, "true AS n_deliveries").unionByName(
            messages_df, allowMissingColumns=True
        )
        count_exprs = [
            count_where(name).alias(name) for name in ("n_deliveries", *_MESSAGE_COUNTS)
        ]
        return build_upsert_writer(
            events_df.groupBy("booking_day").agg(*count_exprs), self._days
        )

    def result(self) -> DataFrame:
        return self._days.read()
