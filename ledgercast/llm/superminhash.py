"""Kernels for near-duplicate detection: shingle sets, SuperMinHash signatures, LSH bands and exact intersections."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.llm.batches import (
    GOLDEN_GAMMA,
    Ragged,
    concat_rowwise,
    mix64,
    lengths_to_offsets,
)
from ledgercast.llm.words import Words, hash_ngrams, hash_word_sequences

_HALF_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    word_hashes = Words.of(pc.ascii_lower(texts)).hashes()
    is_short = (word_hashes.lengths > 0) & (word_hashes.lengths < width)
    short_hashes = Ragged(
        hash_word_sequences(word_hashes.take(np.flatnonzero(is_short))),
        lengths_to_offsets(is_short),
    )
    return concat_rowwise(
        [hash_ngrams(word_hashes, range(width)), short_hashes]
    ).distinct()[0]


def signatures(sets: Ragged, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature (Ertl, 2017) for each set.

    Each element generates its own permutation of the slots, one swap per round, and gives the slot of rank ``j`` a
    candidate value between ``j`` and ``j + 1``. An element is therefore rarely the minimum in two slots, which
    reduces variance. A set exits early once all its slots are filled, since later candidates are always larger.
    """
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full((len(sets), size), sentinel, np.uint64)
    rng_states = sets.values
    rows = sets.rows
    offsets = np.arange(len(sets.values)) * size
    # Entries are stored as slot XOR rank, so a zero-initialized array is the identity permutation.
    permutations = np.zeros(len(rng_states) * size, np.min_scalar_type(size - 1))
    is_active = sets.lengths > 0
    for rank in range(size):
        rng_states = rng_states + GOLDEN_GAMMA
        draws = mix64(rng_states)
        swap_rank = rank + (
            (draws & _LOW_32_MASK) * np.uint64(size - rank) >> _HALF_BITS
        ).view(np.int64)
        slots = permutations[offsets + swap_rank] ^ swap_rank
        permutations[offsets + swap_rank] = (
            permutations[offsets + rank] ^ swap_rank ^ rank
        )
        np.minimum.at(
            min_hashes.ravel(),
            rows * size + slots,
            np.uint64(rank) << _HALF_BITS | draws >> _HALF_BITS,
        )

        is_active[is_active] = (min_hashes[is_active] == sentinel).any(axis=1)
        if not is_active.any():
            break
        element_mask = is_active[rows]
        rng_states = rng_states[element_mask]
        rows = rows[element_mask]
        offsets = offsets[element_mask]
    return min_hashes


def count_bands(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the band count that caps false negatives at ``miss_rate`` for ``similarity``, given independent slots."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(miss_rate) / math.log(1 - similarity**band_rows))
    )


def band_keys(min_hashes: np.ndarray, band_rows: int) -> Ragged:
    """Compute the LSH bucket keys of each signature by hashing each band together with its index."""
    n_bands = min_hashes.shape[1] // band_rows
    slot_hashes = mix64(
        min_hashes + np.arange(min_hashes.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return Ragged(
        slot_hashes.reshape(-1, band_rows).sum(axis=1),
        np.arange(len(min_hashes) + 1) * n_bands,
    )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying incidence matrices."""
    common = np.sort(left.values)
    common = common[np.concatenate([[True], common[1:] != common[:-1]])]
    common = common[
        np.bincount(_incidence(right, common)[1], minlength=len(common)) > 0
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    incidences = (
        [(len(sets), *_incidence(sets, common)) for sets in (left, right)]
        if len(common)
        else []
    )
    for block_start in range(0, len(common), _MATRIX_COLUMNS):
        matrices = []
        for n_rows, rows, columns in incidences:
            in_block = columns // _MATRIX_COLUMNS == block_start // _MATRIX_COLUMNS
            matrices.append(
                np.zeros(
                    (n_rows, min(len(common) - block_start, _MATRIX_COLUMNS)),
                    np.float32,
                )
            )
            matrices[-1][rows[in_block], columns[in_block] - block_start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes


def _incidence(
    sets: Ragged, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and the index into ``sorted_values`` of each element found in that array."""
    indices = np.minimum(
        np.searchsorted(sorted_values, sets.values), len(sorted_values) - 1
    )
    found = sorted_values[indices] == sets.values
    return sets.rows[found], indices[found]
