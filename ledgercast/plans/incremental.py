"""Aggregate tables updated incrementally from the feed and lookup changes, without a full recompute."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions import moments
from ledgercast.functions.moments import SQUARES_TYPE
from ledgercast.functions.money import TOTAL_TYPE, total
from ledgercast.months import Months
from ledgercast.operators import cashflow
from ledgercast.operators.cashflow import DIRECTIONS
from ledgercast.operators.enrichment import deduplicate_messages, usable, with_direction
from ledgercast.operators.users import user_spine
from ledgercast.session import materialize
from ledgercast.sources import schemas
from ledgercast.sources.folder import Folder
from ledgercast.sources.versioned import AppendTable, AggregatingTable, KeyedTable

_POWER_SUMS_SCHEMA = f"n bigint, total {TOTAL_TYPE}, squares {SQUARES_TYPE}"


@dataclass(frozen=True)
class FeedSummary:
    """A keyed transaction summary updated from feed batches, counting each message exactly once.

    ``summarize`` aggregates transactions into table rows. Each batch appends its partial aggregates
    without reading the existing ones.
    """

    table: AggregatingTable
    messages: AppendTable
    summarize: Callable[[DataFrame], DataFrame]

    @classmethod
    def at(
        cls,
        folder: Folder,
        schema: str,
        keys: list[str],
        summarize: Callable,
        **table_options: Any,
    ) -> "FeedSummary":
        messages = AppendTable(
            folder / "messages", schemas.FEED.toDDL(), rising="message_id"
        )
        return cls(
            AggregatingTable(folder / "summary", schema, keys, **table_options),
            messages,
            summarize,
        )

    def apply(self, batch: DataFrame) -> None:
        """Deduplicate a batch and merge its unprocessed messages into the summary.

        Messages count as processed only up to the summary's committed version. If the job fails between
        the two writes, the next batch overwrites the uncommitted version, so nothing is lost or double-counted.
        """
        committed_version = self.table.version()
        # When IDs increase over time, files from older batches are pruned without being listed.
        processed_messages = self.messages.recent(
            batch.agg(F.min("message_id")).first()[0], committed_version
        )
        new_messages = deduplicate_messages(batch).join(
            processed_messages, "message_id", "left_anti"
        )
        self.table.upsert(
            self.summarize(self.messages.append(new_messages, committed_version + 1))
        )


def _initialize_summary(summary: FeedSummary, initial_df: DataFrame) -> FeedSummary:
    if summary.table.version() < 0:
        summary.table.upsert(
            initial_df.withColumn("n_messages", F.lit(0).cast("bigint"))
        )
    return summary


def _with_message_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_messages", F.col("n_rows"))


def with_origin_status(
    df: DataFrame, history_label: str, mixed_label: str, feed_label: str
) -> DataFrame:
    """Replace ``n_messages`` with a ``status`` giving the source of each key's transactions: history, feed or both."""
    status = F.when(F.col("n_messages") == 0, history_label).when(
        F.col("n_messages") < F.col("n_rows"), mixed_label
    )
    return df.withColumn("status", status.otherwise(feed_label)).drop("n_messages")


def monthly_totals(
    folder: Folder, transactions: DataFrame, types: DataFrame
) -> FeedSummary:
    """Return a summary of income, expenses and net per user and month. History is read only on the initial load."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return cashflow.active_months(with_direction(usable(df), types)).hint(
            "rebalance", "period"
        )

    schema = f"user_id string, period date, income {TOTAL_TYPE}, expense {TOTAL_TYPE}, net {TOTAL_TYPE}, n_rows bigint, n_messages bigint"
    summary = FeedSummary.at(
        folder,
        schema,
        ["user_id", "period"],
        lambda df: _with_message_count(aggregate_totals(df)),
        partition_by=["period"],
    )
    return _initialize_summary(summary, aggregate_totals(transactions))


def user_list(folder: Folder, users: DataFrame, months: Months) -> FeedSummary:
    """Return a per-user summary, initialized from ``users`` and updated by messages dated within ``months``."""
    summary = FeedSummary.at(
        folder,
        "user_id string, n_rows bigint, first_date date, last_date date, n_messages bigint",
        ["user_id"],
        lambda df: _with_message_count(user_spine(usable(df, months))),
        merges={"first_date": F.min, "last_date": F.max},
    )
    return _initialize_summary(summary, users)


def initialize_scaler(folder: Folder, history: DataFrame) -> None:
    """Write the power sums of historical amounts if not already stored; :func:`update_scaler` adds to them."""
    history_table = AppendTable(folder / "history", _POWER_SUMS_SCHEMA)
    if history_table.version() < 0:
        history_table.append(history.agg(*moments.power_sums()), 0)


def update_scaler(folder: Folder, batch: DataFrame, months: Months) -> DataFrame:
    """Merge a batch's amounts dated within ``months``; write and return scaler statistics as of each booking day."""

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        valid_df = usable(df, months).filter("amount IS NOT NULL")
        return valid_df.groupBy(F.to_date("booked_at").alias("booking_day")).agg(
            *moments.power_sums()
        )

    daily_summary = FeedSummary.at(
        folder,
        f"booking_day date, {_POWER_SUMS_SCHEMA}",
        ["booking_day"],
        aggregate_by_day,
    )
    daily_summary.apply(batch)
    # The history row has a null booking day, so it sorts first. The unpartitioned window has only one row per day.
    history = AppendTable(folder / "history", _POWER_SUMS_SCHEMA).read()
    running_sums = [
        F.sum(name).over(Window.orderBy("booking_day")).cast(dtype).alias(name)
        for name, dtype in history.dtypes
    ]
    versions = (
        daily_summary.table.read()
        .unionByName(history, allowMissingColumns=True)
        .select("booking_day", F.col("n").alias("n_added"), *running_sums)
        .filter("booking_day IS NOT NULL")
        .withColumns({"mean": moments.mean(), "std": moments.stddev_from_sums()})
    )
    return folder.write("versions", versions.drop("total", "squares"))


class RestatableTotals:
    """Monthly income and expenses, stored with a snapshot of the type lookup used to compute them."""

    def __init__(self, folder: Folder):
        schema = (
            f"user_id string, period date, income {TOTAL_TYPE}, expense {TOTAL_TYPE}"
        )
        self.table = KeyedTable(folder / "totals", schema, ["user_id", "period"])
        self._types = AppendTable(folder / "types", schemas.TYPES.toDDL())

    def _store(self, totals: DataFrame, types: DataFrame) -> None:
        self._types.append(types, self.table.version() + 1)
        self.table.upsert(totals)

    def build(self, transactions: DataFrame, types: DataFrame) -> None:
        self._store(
            cashflow.active_months(with_direction(transactions, types)).drop(
                "net", "n_rows"
            ),
            types,
        )

    def restate(self, transactions: DataFrame, types: DataFrame) -> DataFrame:
        """Restate the totals using an updated type lookup and return the changed rows.

        Only transactions whose type code changed direction are re-aggregated.
        """
        version = self.table.version()
        for name, lookup in (
            ("old_direction", self._types.between(version, version)),
            ("new_direction", types),
        ):
            transactions = with_direction(transactions, lookup).withColumnRenamed(
                "direction", name
            )
        reclassified = transactions.filter(
            "old_direction IS DISTINCT FROM new_direction"
        )
        deltas = reclassified.groupBy(
            "user_id", F.trunc("transaction_date", "month").alias("period")
        ).agg(
            *[
                (
                    total(f"new_direction = '{name}'")
                    - total(f"old_direction = '{name}'")
                ).alias(f"{mode}_shift")
                for mode, name in DIRECTIONS.items()
            ]
        )
        changed_totals = materialize(
            self.table.read()
            .join(
                deltas.filter("income_shift <> 0 OR expense_shift <> 0"),
                ["user_id", "period"],
            )
            .selectExpr(
                "user_id",
                "period",
                "income AS old_income",
                f"CAST(income + income_shift AS {TOTAL_TYPE}) AS new_income",
                "expense AS old_expense",
                f"CAST(expense + expense_shift AS {TOTAL_TYPE}) AS new_expense",
            )
        )
        self._store(
            changed_totals.selectExpr(
                "user_id", "period", "new_income AS income", "new_expense AS expense"
            ),
            types,
        )
        return changed_totals.withColumn(
            "sign_flipped",
            F.expr("(old_income > old_expense) <> (new_income > new_expense)"),
        )
