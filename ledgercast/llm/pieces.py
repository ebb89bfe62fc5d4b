"""Pre-tokenization: split texts into the pieces that byte-pair encoding processes independently."""

from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from ledgercast.llm.batches import Ragged, lengths_to_offsets

# The split pattern for the 50k byte-level rank files, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def split(texts: pa.Array, pattern: str) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all matches of ``pattern``, and each text's offsets into that array.

    :data:`SPLIT_PATTERN` uses a vectorized fast path that avoids creating a Python object per word.
    """
    if pattern == SPLIT_PATTERN:
        text_bytes = Ragged.of_bytes(texts)
        split_offsets = _default_split_offsets(text_bytes)
        return Ragged(text_bytes.values, split_offsets).to_binary(), np.searchsorted(
            split_offsets, text_bytes.offsets
        )
    splitter = regex.compile(pattern)
    pieces_by_text = [
        [match[0] for match in splitter.finditer(text) if match[0]]
        for text in texts.to_pylist()
    ]
    return pa.array(
        chain.from_iterable(pieces_by_text), pa.binary()
    ), lengths_to_offsets([len(pieces) for pieces in pieces_by_text])


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def _default_split_offsets(text_bytes: Ragged) -> np.ndarray:
    """Return the starting byte offset of each :data:`SPLIT_PATTERN` match, followed by the end offset of the last."""
    code_points = np.frombuffer(
        text_bytes.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero(np.append(text_bytes.values & 0xC0 != 0x80, True))
    classes = _code_point_classes()[code_points]
    is_text_start = np.zeros(len(byte_offsets), bool)
    is_text_start[np.searchsorted(byte_offsets, text_bytes.offsets)] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of each non-trailing whitespace run. If it is an ASCII space, it prefixes the next piece.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:-1]
    )
    is_piece_start[last_whitespace] = True
    is_piece_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True
    return byte_offsets[is_piece_start]
