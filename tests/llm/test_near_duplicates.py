import random
from itertools import combinations

import numpy as np
import pytest

from ledgercast.llm import queries, superminhash
from ledgercast.llm.batches import GOLDEN_GAMMA, Ragged, mix64, lengths_to_offsets
from ledgercast.llm.components import EDGE_SCHEMA, connected_components
from ledgercast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    split_words,
)


def brute_force_near_duplicates(texts, threshold_percent):
    sequences = [
        [word.encode().lower() for word in split_words(text)] for text in texts
    ]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in sequences
    ]
    groups = list(range(len(shingles)))
    for i, j in combinations(range(len(shingles)), 2):
        if shingles[i] and 100 * len(
            shingles[i] & shingles[j]
        ) >= threshold_percent * len(shingles[i] | shingles[j]):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def test_early_stopping_does_not_change_signatures():
    size, lengths = 24, [1, 0, 3, 200]
    sets = Ragged(
        mix64(np.arange(1, 205, dtype=np.uint64)), lengths_to_offsets(lengths)
    )
    for elements, signature in zip(sets, superminhash.signatures(sets, size)):
        expected = [2**64 - 1] * size
        for element in elements:
            permutation = list(range(size))
            for rank, hash_value in enumerate(
                mix64(
                    element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
                ).tolist()
            ):
                swap_index = rank + (hash_value % 2**32 * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 32 | hash_value >> 32
                )
        assert signature.tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(1, 40_001, dtype=np.uint64)).reshape(1000, 40)
    overlapping_sets = [
        Ragged(subset.ravel(), np.arange(1001) * 30)
        for subset in (elements[:, :30], elements[:, 10:])
    ]
    estimates = np.equal(
        *[superminhash.signatures(sets, 128) for sets in overlapping_sets]
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_intersection_sizes_of_large_sets():
    left = Ragged(
        np.concatenate([np.arange(9000), np.arange(5)]), lengths_to_offsets([9000, 5])
    )
    right = Ragged(
        np.concatenate([np.arange(3, 12_000), [20_000]]),
        lengths_to_offsets([11_997, 1]),
    )
    assert superminhash.intersection_sizes(left, right).tolist() == [[8997, 0], [2, 0]]


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1500, node) for node in range(1000, 1400)],
        (2000, 2000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1400), 1500]
    ]
    assert_rows(connected_components(table(spark, edges, EDGE_SCHEMA)), expected)


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(85), SimilaritySettings(80, band_rows=1, block=4)]
)
def test_matches_brute_force(spark, similarity):
    base = generate_text(1, 200)
    passage = generate_text(2, 150)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two Words",
        "Two\nwords",
        "words two",
        "É",
        "é",
    ]
    texts += [apply_random_edits(base, seed, 1 + seed % 6) for seed in range(40)] + [
        base.upper()
    ] * 30
    texts += [
        f"{passage} {generate_text(seed, 5 + seed % 40)}" for seed in range(100, 140)
    ]
    # Each sliding window matches only its neighbours. The last two slices are at and just below 85% similarity.
    texts += [
        " ".join(unique_words[start : start + 100])
        for start in random.Random(3).sample(range(0, 200, 7), 29)
    ]
    texts += [
        " ".join(unique_words[300:324]),
        " ".join(unique_words[300:321]),
        " ".join(unique_words[304:324]),
    ]
    texts += [
        generate_text(3, 60_000),
        apply_random_edits(generate_text(3, 60_000), 1, 500),
    ]
    assert_rows(
        group_near_duplicates(documents(spark, texts), similarity),
        brute_force_near_duplicates(texts, similarity.percent),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, apply_random_edits(text_a, 1, 1)),
        (3, text_b),
        (None, text_b),
        (4, None),
        (5, None),
    ]
    docs = table(
        spark,
        [(*row, "a", "b") for row in rows],
        "doc_id bigint, text string, id string, kept string",
    )
    assert_rows(
        drop_near_duplicates(docs),
        [(*row, "a", "b") for row in [(1, text_a), (3, text_b), (4, None), (5, None)]],
    )


def test_rows_with_null_or_duplicate_ids_are_dropped_only_if_near_duplicates(spark):
    words = [f"w{i}" for i in range(120)]
    # The first and last texts are connected only transitively, through the middle one.
    first, middle, last = (" ".join(words[start : start + 100]) for start in (0, 7, 14))
    retained_rows = [
        (1, generate_text(1, 100)),
        (1, generate_text(2, 100)),
        (None, generate_text(3, 100)),
        (None, generate_text(4, 100)),
        (2, first),
    ]
    blank_rows = [(None, ""), (None, None)]
    duplicate_rows = [*retained_rows[:4], (None, middle), (3, last)]
    assert_rows(
        drop_near_duplicates(table(spark, duplicate_rows + retained_rows + blank_rows)),
        retained_rows + blank_rows,
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query(spark, small):
    docs = (
        queries.read_table(spark, small.path, "documents").orderBy("doc_id").collect()
    )
    assert_rows(
        queries.near_duplicate_groups(spark, small.path),
        brute_force_near_duplicates([doc.text for doc in docs], 85),
    )
