"""Shared utilities for the text classifiers, mainly size-limited sampling of labelled training documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.frames import broadcast_if_small, materialize, text_or_empty


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def deduplicate_labels(labels: DataFrame, label: Column) -> DataFrame:
    """Return the highest ``label`` for each ``doc_id``, ignoring rows where either is null."""
    valid_labels = labels.select("doc_id", label.cast("int").alias("label")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


@dataclass(frozen=True)
class DocumentSampler:
    """Randomly samples up to ``max_rows`` labelled documents, totalling at most ``max_bytes`` of untruncated text.

    The sample depends only on ids, texts and ``seed``. Texts are deduplicated so that a large group of duplicates
    cannot dominate it.
    """

    max_rows: int = 20_000
    max_bytes: int = 24 << 20
    seed: int = 0

    def draw(
        self, docs: DataFrame, labels: DataFrame, label: Column
    ) -> tuple[pa.Array, np.ndarray]:
        keyed_labels = deduplicate_labels(labels, label).withColumn(
            "lot", F.xxhash64(F.lit(self.seed), "doc_id")
        )
        sampled_labels = broadcast_if_small(
            materialize(keyed_labels.orderBy("lot").limit(self.max_rows), "sample-ids")
        )
        texts = docs.select("doc_id", text_or_empty().alias("text")).filter(
            F.octet_length("text") <= self.max_bytes
        )
        agg_exprs = F.max("label").alias("label"), F.min(
            F.xxhash64(F.lit(self.seed), "text")
        ).alias("lot")
        unique_texts = (
            texts.join(sampled_labels, "doc_id").groupBy("text").agg(*agg_exprs)
        )
        unique_texts = materialize(
            unique_texts.withColumn("size", F.octet_length("text")), "sample-texts"
        )

        # The unpartitioned window is safe: it processes two numeric columns and at most max_rows rows.
        running_sizes = unique_texts.select(
            "lot", F.sum("size").over(Window.orderBy("lot")).alias("filled")
        )
        cutoff = (
            running_sizes.filter(F.col("filled") <= self.max_bytes)
            .agg(F.max("lot"))
            .first()[0]
        )
        sample = (
            unique_texts.filter(F.col("lot") <= F.lit(cutoff)).toArrow().sort_by("lot")
        )
        return sample["text"].combine_chunks(), sample["label"].to_numpy()
