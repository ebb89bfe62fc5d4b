"""Helpers for Spark sessions, the shared checkpoint directory and concurrent actions."""

import tempfile
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state retains every message ID, which outgrows the default on-heap state store.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_CONCURRENT_ACTIONS = 8

_scratch_lock = threading.Lock()


def cluster_session() -> SparkSession:
    """Get or create the session for a job launched by ``spark-submit``, which sets the master and resources."""
    return (
        SparkSession.builder.appName("ledgercast")
        .config(map=_SETTINGS | _CLUSTER_SETTINGS)
        .getOrCreate()
    )


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local session configured to partition even small files across all cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName("ledgercast")
        .config(map=_SETTINGS | local_settings)
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster without it is refused,
    because files on one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or configured_dir.split("://")[-1].rstrip("/") not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgercast-"))
        return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it is not recomputed and survives executor loss."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, raising ``ValueError`` above ``max_rows`` to avoid exhausting driver memory."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
