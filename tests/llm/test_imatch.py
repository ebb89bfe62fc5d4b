import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgercast.llm import imatch
from tests.compare import assert_rows, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark):
    texts = [
        "the cat dog once",
        "Dog, the CAT cat twice",
        "the cat bird",
        "the bird",
        "the end",
        "the close",
        "The end",
    ]
    docs = documents(spark, texts)
    lexicon = imatch.build_lexicon(docs, math.log(7 / 3.5), math.log(7 / 1.5))
    assert lexicon.filter("NOT common").count() == len(["cat", "dog", "bird", "end"])
    fingerprints = [
        row.fingerprint
        for row in imatch.compute_fingerprints(docs, lexicon)
        .orderBy("doc_id")
        .collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
    ]


def test_similarity_decreases_with_edit_count(spark):
    originals = [generate_text(seed, 300) for seed in range(60)]
    lexicon = imatch.build_lexicon(documents(spark, originals))
    rows = [
        (doc_id, n, apply_random_edits(text, doc_id, n))
        for doc_id, text in enumerate(originals)
        for n in (0, 6, 150)
    ]
    rows += [(doc_id, 300, originals[doc_id - 1]) for doc_id in range(60)]
    fingerprints = imatch.compute_fingerprints(
        table(spark, rows, "doc_id bigint, n_edits int, text string"), lexicon
    )
    pairs = fingerprints.join(
        fingerprints.filter("n_edits = 0").selectExpr(
            "doc_id", "fingerprint AS original"
        ),
        "doc_id",
    )
    means = dict(
        pairs.groupBy("n_edits")
        .agg(
            F.avg(
                imatch.fingerprint_similarity(F.col("fingerprint"), F.col("original"))
            )
        )
        .collect()
    )
    assert means[0] == 1 and 1 > means[6] > 0.6 > means[150] > 0.1 and means[300] < 0.03


def _similarity_to_first(docs, lexicon) -> list[float]:
    rows = imatch.compute_fingerprints(docs, lexicon).orderBy("doc_id").collect()
    pairs = [(row.doc_id, row.fingerprint, rows[0].fingerprint) for row in rows]
    pairs = table(
        docs.sparkSession,
        pairs,
        "doc_id bigint, own array<bigint>, first array<bigint>",
    ).orderBy("doc_id")
    return [
        row[0]
        for row in pairs.select(
            imatch.fingerprint_similarity(F.col("own"), F.col("first"))
        ).collect()
    ]


def test_duplicates_do_not_change_lexicon(spark):
    texts = [generate_text(seed, 100) for seed in range(20)]
    assert_rows(
        imatch.build_lexicon(documents(spark, texts + texts[:1] * 10)),
        imatch.build_lexicon(documents(spark, texts)).collect(),
    )


@pytest.mark.parametrize("n_exact", [28, 1])
def test_near_duplicates_match_when_group_is_one_third_of_corpus(spark, n_exact):
    text = generate_text(100, 300)
    group = [text] * n_exact + [
        apply_random_edits(text, seed, 1) for seed in range(30 - n_exact)
    ]
    half_overlap = " ".join(text.split()[:150]) + " " + generate_text(101, 150)
    docs = documents(
        spark, [*group, half_overlap, *[generate_text(seed, 300) for seed in range(59)]]
    )
    similarities = _similarity_to_first(docs, imatch.build_lexicon(docs))
    assert (
        min(similarities[:30])
        > 0.7
        > similarities[30]
        > 0.05
        > sum(similarities[31:]) / 59
    )


def test_near_duplicates_with_only_rare_terms_match(spark):
    rare_text = " ".join(f"rare{i}" for i in range(200))
    docs = documents(
        spark,
        [
            rare_text,
            apply_random_edits(rare_text, 1, 1),
            rare_text.replace("rare", "other"),
        ],
    )
    similarities = _similarity_to_first(
        docs, imatch.build_lexicon(documents(spark, [generate_text(1, 50)]))
    )
    assert similarities[1] > 0.7 and similarities[2] == 0


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "twice", "twice"]
    rows = [
        (None if i % 2 else 1, text, text, "old", "x")
        for i, text in enumerate([*texts, *texts])
    ]
    docs = table(
        spark,
        rows,
        "doc_id bigint, text string, `term.copy` string, fingerprint string, id string",
    )
    result = imatch.compute_fingerprints(
        docs, imatch.build_lexicon(docs, min_idf=1)
    ).withColumn("shown", imatch.format_fingerprint(F.col("fingerprint")))
    actual = result.collect()
    assert Counter((row.doc_id, row["term.copy"], row.id) for row in actual) == Counter(
        (*row[:2], "x") for row in rows
    )
    assert (
        len({row.shown for row in actual})
        == len({(row["term.copy"] or "", row.shown) for row in actual})
        == len(texts) - 2
    )
    assert collect_by_key(
        result.select(
            imatch.fingerprint_similarity(
                F.col("fingerprint"), F.col("fingerprint")
            ).alias("own")
        ).distinct(),
        "own",
    ).keys() == {1}


def test_empty_input(spark):
    docs = documents(spark, [])
    assert imatch.compute_fingerprints(docs, imatch.build_lexicon(docs)).collect() == []
