"""Aggregate transactions by user with a bounded number of users per task.

Transactions are ordered by time, so each input partition of a large history has a few rows for most users. Map-side
aggregation would buffer a wide row for each of those users and shuffle more data than the raw transactions.
"""

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.sources.folder import Folder

# Target on-disk input size per task. Inputs up to twice this size are aggregated without repartitioning first.
_TASK_BYTES = 16 << 20
_MAX_SAMPLED_FILES = 64
# Target row count per task, for highly compressed inputs.
_TASK_ROWS = 1_000_000
# Approximate cap on users per task regardless of input size, since a task buffers aggregates for all its users.
_TASK_USERS = 100_000

# Users with roughly this many rows or more are hot keys that cause straggler tasks. They are detected by sampling rows.
_HEAVY_ROWS = 100_000
_PROBED_SHARE = 0.001
_MAX_HEAVY_USERS = 10_000

Aggregation = Callable[[DataFrame], DataFrame]


def _estimate_input_bytes(df: DataFrame) -> float:
    """Return the total size of a DataFrame's input files, extrapolated from a sample if there are many."""
    files = sorted(df.inputFiles())
    sampled_paths = [
        unquote(file).rpartition("/")
        for file in files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    ]
    sizes = [
        Folder(df.sparkSession, folder).stamp(name)[0]
        for folder, _, name in sampled_paths
    ]
    return sum(sizes) * len(files) / max(len(sizes), 1)


def _estimate_user_distribution(df: DataFrame) -> tuple[list[str], float, float]:
    """Return the hot-key user IDs, the estimated row count of all other users, and the estimated distinct user count.

    A row sample is a poor estimator of cardinality, so users are also sampled by a hash of their ID.
    """
    is_sampled_user = (
        F.pmod(F.xxhash64("user_id"), F.lit(round(1 / _PROBED_SHARE))) == 0
    )
    user_ids = (
        df.select("user_id")
        .dropna()
        .withColumn("is_drawn_row", F.rand(seed=0) < _PROBED_SHARE)
    )
    sample = user_ids.filter(F.col("is_drawn_row") | is_sampled_user)
    users = sample.groupBy("user_id").agg(
        F.count_if("is_drawn_row").alias("n_rows"), is_sampled_user.alias("is_drawn")
    )
    counts = users.rollup("user_id").agg(
        F.sum("n_rows").alias("count"), F.count_if("is_drawn")
    )
    is_total = F.col("user_id").isNull()
    is_hot_key = F.col("count") >= _HEAVY_ROWS * _PROBED_SHARE
    top_rows = (
        counts.filter(is_total | is_hot_key)
        .orderBy(F.desc("count"))
        .take(_MAX_HEAVY_USERS + 1)
    )
    hot_key_stats = {user_id: stats for user_id, *stats in top_rows}
    n_sampled_rows, n_sampled_users = hot_key_stats.pop(None, (0, 0))
    n_hot_rows = sum(n_rows for n_rows, _ in hot_key_stats.values())
    return (
        list(hot_key_stats),
        (n_sampled_rows - n_hot_rows) / _PROBED_SHARE,
        n_sampled_users / _PROBED_SHARE,
    )


def _shuffle_bypass_threshold(spark: SparkSession) -> int:
    """Return the maximum partition count at which map tasks write shuffle rows directly instead of buffering them."""
    return int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )


def aggregate_by_user(
    df: DataFrame, aggregate: Aggregation, combine: Aggregation | None = None
) -> DataFrame:
    """Apply ``aggregate``, then merge its results with ``combine`` if given. Both must include ``user_id`` as a key.

    Large inputs are first repartitioned by user. The partition count is based on input bytes and rows, and exceeds
    the shuffle bypass threshold only if the user count or default parallelism requires it. Only the few hot keys are
    aggregated map-side. Every row is counted once on either path, so the estimates do not affect the result.
    """
    n_partitions = math.ceil(_estimate_input_bytes(df) / _TASK_BYTES)

    def aggregate_map_side(input_df: DataFrame) -> DataFrame:
        return (
            combine(aggregate(input_df).repartition("user_id"))
            if combine
            else aggregate(input_df)
        )

    def repartition_and_aggregate(input_df: DataFrame, n_partitions: int) -> DataFrame:
        aggregated = aggregate(input_df.repartition(n_partitions, "user_id"))
        return combine(aggregated) if combine else aggregated

    if n_partitions <= 2:
        return aggregate_map_side(df)
    hot_keys, n_regular_rows, n_users = _estimate_user_distribution(df)
    n_partitions = min(
        max(n_partitions, math.ceil(n_regular_rows / _TASK_ROWS)),
        _shuffle_bypass_threshold(df.sparkSession),
    )
    n_partitions = max(
        n_partitions,
        math.ceil(n_users / _TASK_USERS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if not hot_keys:
        return repartition_and_aggregate(df, n_partitions)
    is_hot_key = F.col("user_id").isNotNull() & F.col("user_id").isin(hot_keys)
    return repartition_and_aggregate(df.filter(~is_hot_key), n_partitions).unionByName(
        aggregate_map_side(df.filter(is_hot_key))
    )
