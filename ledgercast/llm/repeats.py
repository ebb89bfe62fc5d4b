"""Exact substring deduplication using longest-previous-factor (LPF) arrays over a partitioned suffix array.

A suffix array of the whole corpus would not fit in one task. However, suffixes that share their first ``min_bytes``
have the same anchor (see :mod:`.suffixes`), so each anchor's suffixes can be sorted independently:

1. Texts are split into runs of suffixes with the same anchor. A run whose anchor occurs only once cannot match,
   so its bytes are not shuffled.
2. The bytes of the remaining runs, the *segments*, are shuffled by anchor and deduplicated, keeping the first.
   Segments of a skewed anchor first repeat step 1 with longer anchors, which keeps every group small.
3. Each task sorts its suffixes, computes their LPF array, and emits the suffixes that are *unique*.
4. Every shuffled suffix that no later step finds to be unique starts a repeated substring.

Hashes are used only for partitioning; matches are always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm import suffixes
from ledgercast.llm.batches import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
    chunk_batches,
    rebatch_by_key,
)
from ledgercast.llm.frames import (
    join_results,
    broadcast_if_small,
    identity,
    materialize,
    text_or_empty,
)
from ledgercast.models.shards import ship_package

_DOCUMENT_KEYS = ["id", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_RANGE_SCHEMA = "id bigint, variant bigint, start bigint, stop bigint"
# ``copied`` is true if the segment's bytes also occur at a later position.
_SEGMENT_SCHEMA = "id bigint, variant bigint, start bigint, anchor bigint, bytes binary, copied boolean"
_SORT_BATCH_BYTES = 64 << 10


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    skew_threshold: int = 256,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means in a smaller ``doc_id`` or at a lower offset in the same text. If ``keep_first`` is false, the first
    occurrence is removed too. Matches never span documents, may overlap, and are evaluated on the original input.
    ``skew_threshold`` is the maximum number of segments sorted together per anchor; it does not affect the result.

    Adds ``removed``, the maximal UTF-8 byte ranges removed, and ``kept``, the remaining bytes, which may be cut
    mid-character. Null, empty and short texts have nothing removed. Rows with the same id and text count as one
    document and get the same result; other rows that share an id are ordered by a hash, and null ids sort last.
    """
    if min_bytes < 1 or skew_threshold < 1:
        raise ValueError("min_bytes and crowd must be positive.")
    ship_package(docs.sparkSession)
    keys = identity(text_or_empty())
    text_bytes = text_or_empty().cast("binary")
    segment_fields = {
        "start": F.lit(0).cast("bigint"),
        "bytes": text_bytes,
        "copied": F.lit(False),
    }
    texts = docs.select(
        F.struct(
            *[column.alias(name) for name, column in (keys | segment_fields).items()]
        ).alias("text")
    )

    segments, candidate_ranges = _split_skewed_anchors(
        texts.select("text.*"), min_bytes, skew_threshold
    )
    by_anchor = _deduplicate_segments(
        segments.repartition("anchor")
    ).sortWithinPartitions("anchor")
    unique_ranges = by_anchor.mapInArrow(
        partial(_find_unique_ranges, length=min_bytes, keep_first=keep_first),
        _RANGE_SCHEMA,
    )

    removal_ranges = materialize(
        _compute_removal_ranges(candidate_ranges.union(unique_ranges), min_bytes),
        "removed-ranges",
    )
    docs_with_ranges = join_results(
        docs, broadcast_if_small(removal_ranges, lists="removed"), keys
    )
    docs_with_ranges = docs_with_ranges.withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return docs_with_ranges.withColumn(
        "kept", _remove_byte_ranges(text_bytes, F.col("removed"))
    )


def _split_skewed_anchors(
    texts: DataFrame, length: int, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments to sort, at most ``skew_threshold`` per anchor, and their nested suffix ranges.

    Successive nesting levels alternately mark and unmark suffixes as duplicate candidates.
    """
    unskewed_segments, nested_ranges = [], []
    for anchor_bytes in (max(length // 4, 1), length - length // 12, length):
        shared_runs = _find_shared_runs(texts, length, anchor_bytes, skew_threshold)
        segments = _extract_segments(texts, shared_runs, length)
        nested_ranges.append(shared_runs.select(*_POSITION_KEYS, "stop").distinct())
        unskewed_segments.append(segments.filter("NOT crowded").drop("crowded"))
        texts = materialize(
            _deduplicate_segments(segments.filter("crowded")), "crowded-pieces"
        )
        if anchor_bytes == length or texts.isEmpty():
            break
        nested_ranges.append(
            texts.select(
                *_POSITION_KEYS, F.col("start") + F.length("bytes") - length + 1
            )
        )
    return reduce(DataFrame.union, [*unskewed_segments, texts]), reduce(
        DataFrame.union, nested_ranges
    )


def _find_shared_runs(
    texts: DataFrame, length: int, anchor_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return the runs whose anchor occurs more than once, without their bytes. ``origin`` is their text's start offset."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "bytes"):
            runs = suffixes.find_anchor_runs(
                Ragged.of_bytes(batch["bytes"]), length, anchor_bytes
            )
            parent_rows = batch.drop_columns("bytes").take(runs.row)
            origin = parent_rows["start"].to_numpy()
            has_duplicate = parent_rows["copied"].to_numpy(zero_copy_only=False)
            range_cols = {key: parent_rows[key] for key in _DOCUMENT_KEYS} | {
                "start": origin + runs.start,
                "stop": origin + runs.stop,
            }
            yield pa.record_batch(
                range_cols
                | {
                    "origin": origin,
                    "anchor": runs.anchor,
                    "n": runs.n_anchors + has_duplicate,
                }
            )

    runs = texts.select(*_POSITION_KEYS, "bytes", "copied").mapInArrow(
        find_runs, f"{_RANGE_SCHEMA}, origin bigint, anchor bigint, n bigint"
    )
    counts = runs.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    # Materialize the counts to take the aggregation out of the join plan, so Spark can split skewed anchor partitions.
    anchors = materialize(
        counts.select("anchor", (F.col("n") > skew_threshold).alias("crowded")),
        "shared-anchors",
    )
    return materialize(
        runs.drop("n").join(broadcast_if_small(anchors), "anchor"), "shared-runs"
    )


def _extract_segments(
    texts: DataFrame, shared_runs: DataFrame, length: int
) -> DataFrame:
    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "bytes", _SORT_BATCH_BYTES):
            row_idx = batch["runs"].value_parent_indices().to_numpy()
            text_bytes = Ragged.of_bytes(batch["bytes"])
            start, stop, anchor, is_skewed = batch["runs"].flatten().flatten()
            parent_rows = batch.select([*_POSITION_KEYS, "copied"]).take(row_idx)
            sizes = stop.to_numpy() - start.to_numpy() + length - 1
            content = text_bytes.values[
                concat_ranges(
                    text_bytes.offsets[row_idx]
                    + start.to_numpy()
                    - parent_rows["start"].to_numpy(),
                    sizes,
                )
            ]
            segment_cols = {
                "start": start,
                "anchor": anchor,
                "bytes": Ragged(content, lengths_to_offsets(sizes)).to_binary(),
            }
            flag_cols = {"copied": parent_rows["copied"], "crowded": is_skewed}
            yield pa.record_batch(
                {key: parent_rows[key] for key in _DOCUMENT_KEYS}
                | segment_cols
                | flag_cols
            )

    runs = F.collect_set(F.struct("start", "stop", "anchor", "crowded")).alias("runs")
    runs_by_text = (
        shared_runs.groupBy(*_DOCUMENT_KEYS, "origin")
        .agg(runs)
        .withColumnRenamed("origin", "start")
    )
    texts_with_runs = texts.select(*_POSITION_KEYS, "bytes", "copied").join(
        runs_by_text, _POSITION_KEYS
    )
    return materialize(
        texts_with_runs.mapInArrow(
            slice_segments, f"{_SEGMENT_SCHEMA}, crowded boolean"
        ),
        "pieces",
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment. Later duplicates have no unique suffixes, so they need no sorting."""
    position = F.struct(*_POSITION_KEYS)
    has_duplicate = F.max("copied") | (F.min(position) != F.max(position))
    deduplicated = segments.groupBy("anchor", "bytes").agg(
        F.min(position).alias("place"), has_duplicate.alias("copied")
    )
    return deduplicated.select("place.*", "anchor", "bytes", "copied")


def _find_unique_ranges(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor", "bytes", _SORT_BATCH_BYTES):
        # Sort by position so that suffix indices follow corpus order.
        batch = batch.sort_by(
            [(key, "ascending") for key in (*_DOCUMENT_KEYS, "start")]
        )
        segments = Ragged.of_bytes(batch["bytes"])
        starts = concat_ranges(segments.offsets[:-1], segments.lengths - length + 1)
        order, lcp = suffixes.suffix_array(segments.values, starts, length)
        lpf, source = suffixes.longest_previous_factors(order, lcp, least=length)

        is_unique = np.ones(len(starts), bool)
        is_unique[order[lpf >= length]] = False
        segment_idx = np.repeat(np.arange(len(segments)), segments.lengths - length + 1)
        if not keep_first:
            is_unique[order[source[lpf >= length]]] = False
            is_unique &= ~batch["copied"].to_numpy(zero_copy_only=False)[segment_idx]

        segment_idx = segment_idx[is_unique]
        positions = (
            starts[is_unique]
            - segments.offsets[segment_idx]
            + batch["start"].to_numpy()[segment_idx]
        )
        start_idx = np.flatnonzero(
            (np.diff(segment_idx, prepend=-1) != 0)
            | (np.diff(positions, prepend=-1) != 1)
        )
        range_cols = {
            "start": positions[start_idx],
            "stop": positions[start_idx] + np.diff(start_idx, append=len(positions)),
        }
        yield pa.record_batch(
            {key: batch[key].take(segment_idx[start_idx]) for key in _DOCUMENT_KEYS}
            | range_cols
        )


def _compute_removal_ranges(nested_ranges: DataFrame, length: int) -> DataFrame:
    """Return each document's byte ranges covered by substrings that start inside an odd number of nested ranges."""

    def merge_ranges(boundaries: pa.Array) -> pa.Array:
        # A boundary that occurs an odd number of times starts or ends a repeated range.
        distinct, counts = Ragged.of_lists(boundaries).distinct()
        positions = distinct.values[counts % 2 == 1]
        row_idx = distinct.rows[counts % 2 == 1][::2]
        start = positions[::2]
        end = positions[1::2] + length - 1
        is_new_range = np.ones(len(row_idx) + 1, bool)
        is_new_range[1:-1] = (row_idx[1:] != row_idx[:-1]) | (start[1:] > end[:-1])
        offsets = np.searchsorted(
            row_idx[is_new_range[:-1]], np.arange(len(boundaries) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            make_struct_array(
                start=start[is_new_range[:-1]], end=end[is_new_range[1:]]
            ),
        )

    boundaries = nested_ranges.groupBy(_DOCUMENT_KEYS).agg(
        F.flatten(F.collect_list(F.array("start", "stop"))).alias("edges")
    )
    removal_ranges = F.arrow_udf(
        merge_ranges, "array<struct<start: bigint, end: bigint>>"
    )("edges")
    return boundaries.select(*_DOCUMENT_KEYS, removal_ranges.alias("removed"))


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Return the bytes of ``data`` outside ``ranges``, which must be sorted."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        text_bytes = Ragged.of_bytes(texts)
        row_idx = spans.value_parent_indices().to_numpy()
        start, end = (
            boundary.to_numpy() + text_bytes.offsets[row_idx]
            for boundary in spans.flatten().flatten()
        )
        lengths = np.diff(
            np.column_stack([start, end]).ravel(),
            prepend=0,
            append=len(text_bytes.values),
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        n_removed = np.bincount(row_idx, end - start, len(text_bytes)).astype(np.int64)
        return Ragged(
            text_bytes.values[keep_mask],
            lengths_to_offsets(text_bytes.lengths - n_removed),
        ).to_binary()

    return F.arrow_udf(remove_spans, "binary")(data, ranges)
