"""Tokenization and 64-bit hashing of words and word sequences. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgercast.llm.batches import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. ``offsets`` delimits the words belonging to each text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        raw = Ragged.of_bytes(texts)
        space_mask = is_space(raw.values)
        is_boundary = np.ones(len(space_mask) + 1, bool)
        is_boundary[1:-1] = space_mask[1:] != space_mask[:-1]
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_idx = np.flatnonzero(~space_mask[boundaries[:-1]])
        starts = boundaries[start_idx]
        return cls(
            raw.values,
            starts,
            boundaries[start_idx + 1] - starts,
            np.searchsorted(starts, raw.offsets),
        )

    def hashes(self, stem_bytes: int | None = None) -> Ragged:
        """Hash each word, or only its first ``stem_bytes`` bytes if given."""
        sizes = self.sizes if stem_bytes is None else np.minimum(self.sizes, stem_bytes)
        windows = uint64_windows(self.data)
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )

        long_words = np.flatnonzero(sizes > 8)
        n_extra = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra)
        byte_pos = 8 * concat_ranges(np.ones_like(long_words), n_extra)
        blocks = (
            windows[self.starts[word_idx] + byte_pos]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_pos, 8)]
        )
        block_hashes = mix64(mix64(blocks) + byte_pos.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += Ragged(block_hashes, lengths_to_offsets(n_extra)).sums(
            block_hashes
        )
        return Ragged(hashes, self.offsets)


def hash_ngrams(words: Ragged, pattern: Sequence[int]) -> Ragged:
    """Hash the n-grams defined by the word offsets in ``pattern``, excluding any that cross a text boundary.

    ``range(5)`` gives 5-grams; ``(0, 2)`` gives bigrams that skip one word.
    """
    n_words = len(words.values)
    max_offset = max(pattern)
    padded = np.concatenate([words.values, np.zeros(max_offset, np.uint64)])
    multipliers = _position_multipliers(np.array(pattern))
    combined = sum(
        padded[offset : offset + n_words] * multiplier
        for offset, multiplier in zip(pattern, multipliers)
    )
    lengths = np.maximum(words.lengths - max_offset, 0)
    return Ragged(
        mix64(combined[concat_ranges(words.offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )


def hash_word_sequences(words: Ragged) -> np.ndarray:
    """Compute one order-sensitive hash over all the words of each text."""
    positions = concat_ranges(np.zeros(len(words), np.int64), words.lengths)
    return mix64(words.sums(words.values * _position_multipliers(positions)))


def _position_multipliers(positions: np.ndarray) -> np.ndarray:
    return mix64((positions + 1).astype(np.uint64) * GOLDEN_GAMMA) | np.uint64(1)
