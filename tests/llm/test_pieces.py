from itertools import pairwise, product

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm.pieces import SPLIT_PATTERN, split


def split_pieces(texts, pattern=SPLIT_PATTERN):
    pieces, offsets = split(pa.array(texts, pa.string()), pattern)
    decoded = [piece.decode() for piece in pieces.to_pylist()]
    return [decoded[start:stop] for start, stop in pairwise(offsets)]


def test_split_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'sl \n1!é ", repeat=length)
    ]
    assert split_pieces(texts) == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("'strevmld S"), max_size=4))
def test_split_matches_regex_on_arbitrary_texts(texts):
    assert split_pieces(texts) == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_pieces_do_not_cross_text_boundaries():
    assert split_pieces(["a'", "s ", "b'r", "e", "", "we've"]) == [
        ["a", "'"],
        ["s", " "],
        ["b", "'", "r"],
        ["e"],
        [],
        ["we", "'ve"],
    ]


def test_custom_pattern_returns_full_non_empty_matches():
    assert split_pieces(["abab-ab", "-"], r"(ab)*") == [["abab", "ab"], []]
