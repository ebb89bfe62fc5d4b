import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm import bpe, queries
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {bytes(token): rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.sampled_from("aaab the's'll \n\t\r\x1c\x85\u00a0\u2028 019²é漢😀!=.\x00")
        ),
        max_size=4,
    )
)
def test_token_ids_match_tiktoken(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_leftmost_pair_merges_first_on_rank_tie():
    vocabulary = bpe.Vocabulary.of(
        {bytes([value]): value for value in range(256)} | {b"aa": 256, b"ba": 257}
    )
    assert vocabulary.encode(pa.array(["aaa", "baa", "bab"])).to_pylist() == [
        [256, 97],
        [98, 256],
        [257, 98],
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 500_000),
        "same",
        "same",
    ]
    rows = [
        (None if index % 2 else 7, text, "old", 1) for index, text in enumerate(texts)
    ]
    docs_df = table(spark, rows, "doc_id bigint, text string, ids string, decoded int")
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    expected = [
        (doc_id, text, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = table(
        spark,
        [(1, None), (2, [64, None, -1, 99_999, 65])],
        "doc_id bigint, ids array<int>",
    )
    assert_rows(
        bpe.decode(encoded_df, vocabulary).select("doc_id", "decoded"),
        [(1, b""), (2, b"ab")],
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_round_trip_query_returns_expected_digests(spark, small, library):
    expected = []
    for doc in queries.read_table(spark, small.path, "documents").collect():
        ids = library.encode_ordinary(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc.text)
        ]
        expected.append((doc.doc_id, len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, small.path), expected)


def test_space_before_whitespace_matches_tiktoken(vocabulary, library):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    texts = [
        f"a {space}b  {space}{space} c {space} 's  €{space} {space}"
        for space in whitespace
    ] + ["", " ", " a", "a "]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.encode(pa.array([""])).to_pylist() == [[]]


def test_custom_split_pattern_allows_merges_across_spaces():
    ranks = {bytes([value]): value for value in range(256)} | {b"a ": 256, b"a b": 257}
    assert bpe.Vocabulary.of(ranks, r"[^.]+|\.").encode(
        pa.array(["a bc."])
    ).to_pylist() == [[257, ord("c"), ord(".")]]
