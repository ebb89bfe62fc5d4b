"""Streaming ingestion into append-only tables. Spark's file sink guarantees exactly-once output."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgercast.operators.enrichment import deduplicate_messages, enrich
from ledgercast.sources import exports, schemas
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables
from ledgercast.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Ingest incoming CSV export lines into a table partitioned by ``status``."""

    input_schema = schemas.LINES

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        lines_df = exports.prepare_for_storage(exports.classify_lines(stream))
        return (
            lines_df.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self.out.location("exports"))
        )

    def _lines(self) -> DataFrame:
        schema = f"{schemas.LINES.toDDL()}, reason string, {schemas.TRANSACTIONS.toDDL()}, status string"
        return self.out.read("exports", schema)

    def result(self) -> DataFrame:
        return exports.accepted(self._lines())

    def quarantine(self) -> DataFrame:
        return exports.rejected(self._lines())


class FeedEnrichment(StreamJob):
    """Deduplicate messages, enrich them with directions and labels, and write each transaction once."""

    def __init__(self, out: Folder, tables: Tables):
        super().__init__(out)
        self._tables = tables

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        enriched_df = enrich(
            deduplicate_messages(stream),
            self._tables.types,
            self._tables.groups,
            keep=["message_id"],
        )
        return enriched_df.writeStream.format("parquet").option(
            "path", self.out.location("enriched")
        )

    def result(self) -> DataFrame:
        return self.out.read("enriched")
