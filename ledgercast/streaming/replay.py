"""Replay a stored table through a streaming job to backfill its results or test restart recovery."""

from pyspark.sql import DataFrame

from ledgercast.sources.folder import Folder
from ledgercast.streaming.job import StreamJob


def split_into_batches(
    df: DataFrame, n_batches: int = 3, seed: int = 0
) -> list[DataFrame]:
    """Split ``df`` randomly so that rows arrive out of order and duplicates can land in different batches."""
    return df.randomSplit([1.0] * n_batches, seed)


def replay(job: StreamJob, batches: list[DataFrame]) -> DataFrame:
    """Process the batches in order, restarting the job for each one, and return its result."""
    spark = job.out.spark
    input_path = Folder.scratch(spark, "arrivals").path
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_path)
        job.start(job.read_arrivals(spark, input_path)).awaitTermination()
    return job.result()
