"""Connected components using per-partition union-find, with pointer jumping to merge the resulting forests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.frames import materialize
from ledgercast.models.shards import ship_package

EDGE_SCHEMA = "node bigint, root bigint"


def union_find(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parents[is_child]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``root``, map each non-root node to the smallest node in its component.

    Edges are partitioned by their larger endpoint to avoid skew on the root of a large component.
    """
    ship_package(edges.sparkSession)
    forest = _union_find_by_partition(
        edges.select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
    )
    while not _is_flat(forest):
        parents = forest.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        with_grandparents = forest.join(materialize(parents, "parents"), "root", "left")
        forest = _union_find_by_partition(
            with_grandparents.select("node", F.coalesce("above", "root").alias("root"))
        )
    return forest


def _union_find_by_partition(edges: DataFrame) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield union_find(
                *(column.to_numpy() for column in pa.concat_batches(buffered).columns)
            )

    return materialize(
        edges.repartition("node").mapInArrow(process_partition, EDGE_SCHEMA).distinct(),
        "forest",
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, pointing directly to a root."""
    endpoints = forest.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_child").alias("n_out"), F.count("*").alias("n_all")
    )
    return degrees.filter("n_out > 0 AND n_all > 1").isEmpty()
