"""Helpers for processing Arrow batches as flat NumPy arrays in operators that run Python on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.frames import text_or_empty
from ledgercast.models.shards import ship_package

# Kernels allocate several values per input byte, so texts are chunked to about this size to limit memory use.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array, which must not contain nulls."""
        binary = texts.cast(pa.large_binary())
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``terms``, which must be aligned with ``values``."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), np.int64 if terms.dtype == bool else terms.dtype)
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        return Ragged(
            sorted_rows.values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )

    def to_binary(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_rowwise(parts: list[Ragged]) -> Ragged:
    """Concatenate the corresponding rows of several ragged arrays."""
    offsets = sum(part.offsets for part in parts)
    values = np.empty(offsets[-1], parts[0].values.dtype)
    write_offsets = offsets[:-1].copy()
    for part in parts:
        values[concat_ranges(write_offsets, part.lengths)] = part.values
        write_offsets += part.lengths
    return Ragged(values, offsets)


def _chunk_bounds(rows: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    is_list = pa.types.is_list(rows.type) or pa.types.is_large_list(rows.type)
    starts = (Ragged.of_lists(rows) if is_list else Ragged.of_bytes(rows)).offsets[:-1]
    return pairwise(
        [0, *(np.flatnonzero(np.diff(starts // size)) + 1).tolist(), len(rows)]
    )


def chunks(rows: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a text or list array at row boundaries into chunks of about ``size`` bytes or elements."""
    return (rows[start:stop] for start, stop in _chunk_bounds(rows, size))


def chunk_batches(
    batches: Iterator[pa.RecordBatch], payload_col: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``size`` bytes in ``payload_col``."""
    return (
        batch[start:stop]
        for batch in batches
        for start, stop in _chunk_bounds(batch[payload_col], size)
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str, payload_col: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about ``size`` bytes of ``payload_col`` per batch, keeping rows with the same key together.

    The input must be sorted by ``key_col``.
    """
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key_col].to_numpy()
        group_starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        chunk_ids = Ragged.of_bytes(pending[payload_col]).offsets[group_starts] // size
        boundaries = group_starts[np.diff(chunk_ids, prepend=-1) > 0].tolist()
        for start, stop in pairwise(boundaries):
            yield pending.slice(start, stop - start)
        pending = pending.slice(boundaries[-1])
    if pending is not None and len(pending):
        yield pending


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Return an Arrow UDF column that applies ``kernel`` to the texts of ``docs`` in chunks."""
    ship_package(docs.sparkSession)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in chunks(texts, size)])

    # Mark the UDF as nondeterministic so Spark does not copy it into a filter, which would run the kernel twice.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(text_or_empty())


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
