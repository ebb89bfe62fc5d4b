"""Sharding and aggregation helpers for passes in which each task reduces its partition to a bounded-size summary.

Every model is fitted with a series of such passes. Tasks are stateless between passes, so losing an executor
only requires retrying the tasks it was running.
"""

import gc
import io
import math
import operator
import pickle
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce
from itertools import chain, groupby
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.session import materialize
from ledgercast.sources.folder import Folder

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)
Summary = TypeVar("Summary")
Result = TypeVar("Result")

# Maximum number of summaries combined in one merge step.
MERGE_FAN_IN = 16
# Task startup costs more than merging a few summaries, so use one reduce task per this many upstream partitions.
_SENDERS_PER_TASK = 4

_SHARD_USERS = (500, 50_000)
_SHARD_MULTIPLE = 4
_TASK_MULTIPLE = 12

_shipped_to = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's source once per SparkContext, so executors do not need it installed."""
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder.scratch(spark, "code")
        name = f"ledgercast-{uuid.uuid4().hex}.zip"
        folder.write_bytes(name, archive.getvalue())
        spark.sparkContext.addPyFile(folder.location(name))
        _shipped_to.add(spark.sparkContext)


def as_floats(features: str) -> Column:
    """Cast feature vectors to single precision, which is enough for trees and networks and halves data transfer."""
    return F.col(features).cast("array<float>").alias("features")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def group_batches(batches: Iterable[Batch]) -> Iterator[list[Batch]]:
    """Group consecutive batches into roughly shard-sized chunks, where vectorized operations are most efficient."""
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += len(batch)
        if n_rows >= _SHARD_USERS[1]:
            yield chunk
            chunk, n_rows = [], 0
    if n_rows:
        yield chunk


def count_shards(n_users: int) -> int:
    """Return the shard count for global aggregations. It is independent of the cluster, so rounding is reproducible."""
    min_size, max_size = _SHARD_USERS
    return max(
        min(
            n_users // min_size,
            _SHARD_MULTIPLE * math.ceil(n_users / max_size / _SHARD_MULTIPLE),
        ),
        1,
    )


def count_tasks(n_shards: int, max_shards_per_task: int = MERGE_FAN_IN) -> int:
    """Return the task count for ``n_shards``. Each task merges its summaries locally, so fewer tasks send less data."""
    return min(
        n_shards,
        _TASK_MULTIPLE * math.ceil(n_shards / max_shards_per_task / _TASK_MULTIPLE),
    )


def shard_by_user(
    users: DataFrame, n_shards: int, n_tasks: int | None = None
) -> DataFrame:
    """Hash-partition users into materialized shards, numbered in ``shard``, whose content and order depend only on IDs.

    Each shard is one partition by default. If ``n_tasks`` is set, that many partitions hold the shards contiguously.
    """
    # Hash twice so that shard assignment is independent of dataset split assignment.
    with_shard = users.withColumn(
        "shard", F.pmod(F.hash(F.xxhash64("user_id")), F.lit(n_shards))
    )
    partitioned = with_shard.repartitionById(
        n_tasks or n_shards, "shard"
    ).sortWithinPartitions("shard", "user_id")
    return materialize(partitioned.drop("user_id"))


def iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard from a partition produced by :func:`shard_by_user`."""

    def slice_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, sizes = np.unique(
                batch["shard"].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, sizes)

    return (
        pa.concat_batches(list(group))
        for _, group in groupby(
            slice_by_shard(), lambda batch: batch["shard"][0].as_py()
        )
    )


def _summarize_each_partition(
    rows: DataFrame, summary_of: Callable[[Iterator[pa.RecordBatch]], Summary]
) -> DataFrame:
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            summary = pickle.dumps(summary_of(chain([first], batches)))
            yield pa.record_batch(
                {
                    "summary": [pa.compress(summary, "zstd", asbytes=True)],
                    "size": [len(summary)],
                }
            )

    return rows.mapInArrow(summarize_partition, "summary binary, size bigint")


def summarize(
    rows: DataFrame,
    summary_of: Callable[[Iterator[pa.RecordBatch]], Summary],
    merge: Callable[[Summary, Summary], Summary] = operator.add,
    n_partitions: int | None = None,
) -> Summary | None:
    """Summarize each non-empty partition and merge the summaries. Return None if there are no rows.

    With many partitions, summaries are first tree-reduced on the executors, :data:`MERGE_FAN_IN` at a time.
    Pass ``n_partitions``, if known, to avoid planning the query an extra time.
    """

    def merge_all(batches: Iterator[pa.RecordBatch]) -> Summary:
        serialized = (row for batch in batches for row in batch.to_pylist())
        return reduce(
            merge,
            (
                pickle.loads(pa.decompress(row["summary"], row["size"], "zstd"))
                for row in serialized
            ),
        )

    ship_package(rows.sparkSession)
    n_partitions = n_partitions or rows.rdd.getNumPartitions()
    summaries = _summarize_each_partition(rows, summary_of)
    while n_partitions > MERGE_FAN_IN:
        n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
        repartitioned = summaries.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionById(n_partitions, "origin")
        summaries = _summarize_each_partition(repartitioned, merge_all)
    collected = summaries.toArrow()
    return merge_all(collected.to_batches()) if len(collected) else None


def add_each(ours: list, theirs: list) -> list:
    return list(map(operator.add, ours, theirs))


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from garbage collection, once per process, to avoid rescanning them after each task."""
    gc.collect()
    gc.freeze()


def tree_reduce_each(
    summaries: RDD[list[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    finalize: Callable[[int, Summary], Result],
) -> list[Result]:
    """Tree-reduce one list of summaries per partition element-wise, and collect only the ``finalize`` results.

    Executors merge at most :data:`MERGE_FAN_IN` summaries at a time, in partition order, so rounding is reproducible.
    """

    def index_summaries(
        partition_id: int, summary_lists: Iterable[list[Summary]]
    ) -> Iterator[tuple]:
        _freeze_worker_gc()
        return (
            (partition_id, index, summary)
            for summary_list in summary_lists
            for index, summary in enumerate(summary_list)
        )

    def to_key_value(partition_id: int, index: int, summary: Summary) -> tuple:
        return (partition_id // MERGE_FAN_IN, index), (
            partition_id,
            pickle.dumps(summary),
        )

    def merge_by_key(records: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted(records), operator.itemgetter(0)):
            yield *key, reduce(
                merge, (pickle.loads(serialized) for _, (_, serialized) in group)
            )

    n_groups = summaries.getNumPartitions()
    partials = summaries.mapPartitionsWithIndex(index_summaries)
    while n_groups > 1:
        tasks_per_group = math.ceil(min(n_groups, MERGE_FAN_IN) / _SENDERS_PER_TASK)
        n_groups = math.ceil(n_groups / MERGE_FAN_IN)
        keyed = partials.map(lambda record: to_key_value(*record))
        partitioned = keyed.partitionBy(
            n_groups * tasks_per_group,
            lambda key, stride=tasks_per_group: key[0] * stride + key[1],
        )
        partials = partitioned.mapPartitions(merge_by_key)
    results = partials.map(lambda record: (record[1], finalize(*record[1:])))
    results_by_index = results.collectAsMap()
    results.cleanShuffleDependencies()
    return [results_by_index[index] for index in range(len(results_by_index))]
