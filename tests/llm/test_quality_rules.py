from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercast.llm import quality_rules, queries
from ledgercast.llm.isolation import IsolationForest
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def brute_force_quality_stats(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e A b c d e",
        "x\nx\n \n \nx \nx\r\n\x1c\n\x1c",
    ]
    texts += [
        "<#*$%&|> é!",
        "a\x00 a a\x00\x00 a a a a",
        generate_text(1, 200_000) + "\n" + generate_text(1, 50),
    ]
    actual = quality_rules.with_statistics(documents(spark, texts)).select(
        "doc_id", *quality_rules.STATISTICS[:5]
    )
    assert_rows(
        actual,
        [
            (doc_id, *brute_force_quality_stats(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_outliers_have_high_anomaly_scores():
    points = np.vstack([np.random.default_rng(1).normal(size=(500, 2)), [[9, 9]]])
    scores = IsolationForest.fit(points, 100, 256).scores(points)
    assert scores.argmax() == 500 and scores[500] > 0.7 and np.median(scores) < 0.5


@pytest.mark.parametrize("n_points", [0, 1, 50])
def test_identical_training_points_give_neutral_scores(n_points):
    assert IsolationForest.fit(np.ones((n_points, 2)), 10, 32).scores(
        np.eye(2)
    ) == pytest.approx(0.5)


def test_calibrated_threshold_minimizes_misclassifications():
    assert (
        quality_rules.calibrate_threshold(
            [(3000, 9, 1), (4999, 2, 1), (7000, 1, 4)], 0.9
        )
        == 0.6
    )
    assert (
        quality_rules.calibrate_threshold([(3000, 9, 0)], 0.9)
        == quality_rules.calibrate_threshold([], 0.9)
        == 0.9
    )


def test_edge_case_rows(spark):
    good_texts = [generate_text(seed, 200) for seed in range(60)]
    bad_texts = [generate_text(seed, 90).replace(" ", "$$! ") for seed in range(6)]
    rows = [
        *enumerate(good_texts + bad_texts),
        (None, good_texts[0]),
        (1, good_texts[1]),
        (None, bad_texts[0]),
        (70, None),
        (71, ""),
    ]
    docs = table(
        spark,
        [(*row, "x", "y") for row in rows],
        "doc_id bigint, text string, kept string, n_words string",
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in range(63)]
        + [(None, 0), (2, None), (3, 1)],
        LABELS_SCHEMA,
    )
    result = quality_rules.apply_quality_rules(docs, labels, F.col("quality"))
    assert_rows(
        result.select("doc_id", "base_failed", "kept"),
        [(doc_id, not text, text in good_texts) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    "repeated",
    ["\nanble\nshou" * 2, f" {generate_text(0, 15)}" * 2],
    ids=["lines", "words"],
)
def test_repetition_within_fixed_limit_is_flagged_when_labeled_low_quality(
    spark, repeated
):
    # The repeated suffixes are synthetic.
    texts = [generate_text(seed, 200) + repeated * (seed >= 100) for seed in range(106)]
    labels = table(
        spark, [(doc_id, int(doc_id < 100)) for doc_id in range(104)], LABELS_SCHEMA
    )
    result = quality_rules.apply_quality_rules(
        documents(spark, texts), labels, F.col("quality")
    ).collect()
    dropped_ids = {row.doc_id for row in result if not row.kept}
    assert not any(row.base_failed for row in result)
    assert dropped_ids >= set(range(100, 106)) and len(dropped_ids) <= 8


def test_empty_input(spark):
    assert (
        quality_rules.apply_quality_rules(
            documents(spark, []), table(spark, [], LABELS_SCHEMA), F.col("quality")
        ).collect()
        == []
    )


def test_predictions_agree_with_held_out_labels(spark, medium):
    docs, labels = (
        queries.read_table(spark, medium.path, name) for name in ("documents", "labels")
    )
    result = quality_rules.apply_quality_rules(
        docs, labels.filter("doc_id < 500"), F.col("quality")
    ).filter("NOT base_failed")
    held_out = result.join(labels.filter("doc_id >= 500"), "doc_id")
    pass_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.25


def test_quality_verdicts_query(spark, small):
    expected = []
    for doc in queries.read_table(spark, small.path, "documents").collect():
        stats = brute_force_quality_stats(doc.text)
        expected.append(
            (doc.doc_id, *stats, stats[0] < 10 or 100 * stats[4] > 20 * stats[0])
        )
    result = queries.quality_verdicts(spark, small.path)
    assert_rows(result.drop("kept", "anomaly"), expected)
    assert result.filter("base_failed AND kept").isEmpty()
