"""Streaming forecast updates from the transaction feed, using a pretrained model without refitting."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgercast.functions.money import total
from ledgercast.months import Months
from ledgercast.operators.cashflow import IS_EXPENSE, IS_INCOME
from ledgercast.operators.credit import creditworthy
from ledgercast.operators.enrichment import deduplicate_messages, enrich, usable
from ledgercast.plans.currency import Forecaster
from ledgercast.plans.history import enriched_history
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables
from ledgercast.sources.versioned import KeyedTable
from ledgercast.streaming.job import StreamJob, build_upsert_writer


class ForecastRefresh(StreamJob):
    """Keep every user's net forecast and credit flag for the month after ``current`` up to date.

    Net features are sums and counts held in streaming state. The first micro-batch seeds that state from the
    history, with one row per user. Later batches read no stored table and rescore only the users that they update.
    """

    def __init__(self, out: Folder, tables: Tables, models: Folder, current: Months):
        super().__init__(out)
        self._tables = tables
        self._forecaster = Forecaster.load(models, ["net"])
        self._months = current.latest(self._forecaster.span)
        self._history = self._forecaster.features(
            enriched_history(tables, self._months), "net", self._months
        )
        self._forecasts = KeyedTable(
            out / "forecasts",
            self._scored(self._history.frame).schema.toDDL(),
            ["user_id"],
        )

    def _scored(self, features_df: DataFrame) -> DataFrame:
        scored_df = self._forecaster.apply(
            "net", replace(self._history, frame=features_df)
        )
        return scored_df.select(
            "user_id",
            "last_total",
            "forecast",
            creditworthy("forecast").alias("creditworthy"),
        )

    def _opening_sums(self) -> DataFrame:
        if not self.out.read_document("history.json"):
            self.out.write("history", self._history.frame)
            self.out.write_document("history.json", {"complete": True})
        return self.out.spark.readStream.schema(self._history.frame.schema).parquet(
            self.out.location("history")
        )

    def _shares(self, stream: DataFrame) -> DataFrame:
        """Compute each message's contribution to its user's features."""
        messages_df = enrich(
            deduplicate_messages(usable(stream, self._months)),
            self._tables.types,
            self._tables.groups,
        )
        signed_amount = (
            f"CASE WHEN {IS_INCOME} THEN amount WHEN {IS_EXPENSE} THEN -amount END"
        )
        net_exprs = [
            f"IF(month = {period.month}, {signed_amount}, 0)"
            for period in self._months.periods
        ]
        return self._forecaster.vocabulary.one_hot(messages_df).selectExpr(
            "user_id", *net_exprs, "indicators"
        )

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        layout = self._history
        category_counts = [
            F.sum(F.col(layout.categories)[index])
            for index in range(layout.n_categories)
        ]
        features_df = (
            self._opening_sums()
            .union(self._shares(stream))
            .groupBy("user_id")
            .agg(
                *[total(amount=net_col).alias(net_col) for net_col in layout.history],
                F.array(*category_counts).alias(layout.categories),
            )
        )
        return build_upsert_writer(features_df, self._forecasts, self._scored)

    def result(self) -> DataFrame:
        return self._forecasts.read()
