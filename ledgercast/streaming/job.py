"""Shared streaming infrastructure: the file source, checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgercast.sources import schemas
from ledgercast.sources.folder import Folder
from ledgercast.sources.versioned import KeyedTable


class StreamJob(ABC):
    """Base class for jobs that store their output and checkpoint in one folder and resume from it on restart."""

    input_schema: StructType = schemas.FEED

    def __init__(self, out: Folder):
        self.out = out

    @abstractmethod
    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed micro-batch."""

    def read_arrivals(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet files arriving in ``path`` as a stream with the job's input schema."""
        return spark.readStream.schema(self.input_schema).parquet(path)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any stream with the job's schema. By default, process the available data and stop."""
        writer = self._sink(stream).option(
            "checkpointLocation", self.out.location("checkpoint")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def build_upsert_writer(
    stream: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    first_version: int = 0,
) -> DataStreamWriter:
    """Build a writer that upserts each transformed micro-batch as one version, starting at ``first_version``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() < first_version + batch_id:
            table.upsert(transform(batch_df))
        else:
            # This batch was committed just before the query stopped. It must still run so that Spark saves its state.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
