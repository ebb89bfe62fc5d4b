import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgercast.llm import queries, repeats, suffixes
from ledgercast.llm.batches import Ragged
from tests.compare import assert_rows, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
)


def brute_force_remove_repeats(texts, length, keep_first):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    seen = set()
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen if keep_first else counts[window] > 1:
                mask[start : start + length] = b"x" * length
            seen.add(window)
        yield [match.span() for match in re.finditer(b"x+", mask)], bytes(
            b for b, is_removed in zip(data, mask) if not is_removed
        )


@given(st.text("ab", min_size=1, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    depth = len(text)
    padded = text.encode() + bytes(range(128, 128 + depth))
    suffix_array, lcp = suffixes.suffix_array(
        np.frombuffer(padded, np.uint8), np.arange(depth), depth
    )
    factors, sources = suffixes.longest_previous_factors(suffix_array, lcp)
    for start, factor, source in zip(suffix_array, factors, sources):
        assert factor == max(
            [
                len(os.path.commonprefix([text[start:], text[prev_start:]]))
                for prev_start in range(start)
            ],
            default=0,
        )
        assert (
            not factor
            or suffix_array[source] < start
            and text[suffix_array[source] :].startswith(text[start : start + factor])
        )


def test_anchor_runs_are_independent_of_preceding_texts():
    text = generate_text(1, 12_000) + "ab" * 2000

    def get_last_text_runs(*texts):
        runs = suffixes.find_anchor_runs(Ragged.of_bytes(pa.array(texts)), 200, 50)
        is_last_text = runs.row == len(texts) - 1
        return (
            runs.start[is_last_text].tolist(),
            runs.stop[is_last_text].tolist(),
            runs.anchor[is_last_text].tolist(),
        )

    starts, stops, _ = get_last_text_runs(text)
    assert get_last_text_runs(text) == get_last_text_runs(
        generate_text(2, 777), "", text
    )
    assert [*starts, len(text) - 199] == [0, *stops]


@pytest.mark.parametrize(
    "length, keep_first, crowd",
    [(200, True, 256), (200, False, 2), (40, True, 2), (3, False, 5), (1, True, 3)],
)
def test_matches_brute_force(spark, length, keep_first, crowd):
    passage = generate_text(1, 60)
    base = generate_text(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        "é" * 130,
        "abc" * 67,
        passage[:199],
        passage[:200],
        passage[100:],
        passage[:100],
    ]
    texts += [apply_random_edits(base, seed, 3) for seed in range(5)]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(seed + 50, 30)}"
        for seed in range(10, 30)
    ]
    texts += [generate_text(3, 15_000) + passage + generate_text(3, 80)]
    actual = collect_by_key(
        repeats.remove_repeated_substrings(
            documents(spark, texts), length, keep_first, crowd
        ),
        "doc_id",
    )
    for doc_id, expected in enumerate(
        brute_force_remove_repeats(texts, length, keep_first)
    ):
        assert (
            [tuple(span) for span in actual[doc_id].removed],
            actual[doc_id].kept,
        ) == expected


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (None, text_b),
        (None, text_c),
        (5, text_c),
    ]
    docs = table(
        spark,
        [(*row, "a", "b", "c") for row in rows],
        "doc_id long, text string, id string, kept string, start string",
    )
    result = repeats.remove_repeated_substrings(docs).selectExpr(
        "doc_id", "text", "id", "start", "cast(kept AS string)"
    )
    assert_rows(
        result,
        [(doc_id, text, "a", "c", text if doc_id else "") for doc_id, text in rows],
    )


def test_empty_input(spark):
    assert repeats.remove_repeated_substrings(documents(spark, [])).collect() == []


def test_repeated_strings_query_digests(spark, small):
    docs = (
        queries.read_table(spark, small.path, "documents").orderBy("doc_id").collect()
    )
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs,
            brute_force_remove_repeats(
                [doc.text for doc in docs], 200, keep_first=False
            ),
        )
    ]
    assert_rows(queries.repeated_strings(spark, small.path), expected)
