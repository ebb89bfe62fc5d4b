import random
import tracemalloc
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgercast.llm import quality_grades, queries, toxicity
from ledgercast.llm.examples import DocumentSampler
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_graded_text(seed: int, grade: int) -> str:
    """Generate text with a quality grade from 0 to 3. Lower grades corrupt more words with symbols."""
    rng = random.Random(seed)
    return " ".join(
        word + "$$" * (rng.random() < (3 - grade) / 4)
        for word in generate_text(seed, 200).split()
    )


def test_fit_peak_memory_stays_close_to_feature_size(monkeypatch):
    monkeypatch.setattr(
        quality_grades, "chunks", partial(quality_grades.chunks, size=1 << 14)
    )
    texts = pa.array([generate_graded_text(seed, seed % 4) for seed in range(400)] * 10)
    feature_indices, feature_values = quality_grades.text_features(texts, bits=10)
    tracemalloc.start()
    try:
        quality_grades.OrdinalModel.fit(texts, np.arange(len(texts)) % 4, bits=10)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * (feature_indices.values.nbytes + feature_values.nbytes)


def test_ordinal_model_learns_four_grades():
    grades = np.arange(600) % 4
    texts = pa.array(
        [
            generate_graded_text(seed, grade)
            for seed, grade in enumerate(grades.tolist())
        ]
    )
    model = quality_grades.OrdinalModel.fit(texts[:400], 10 * grades[:400])
    assert (np.diff(model.thresholds) > 0).all()

    predicted_grades, tail_probs = (
        column.to_numpy()
        for column in model.predict(texts[400:], min_grade=20).flatten()
    )
    assert (np.round(predicted_grades / 10) == grades[400:]).mean() > 0.9
    assert ((tail_probs >= 0.5) == (grades[400:] >= 2)).mean() > 0.95
    tail_probs_by_grade = [
        model.predict(texts[400:], grade).field("tail_probability").to_numpy()
        for grade in (10, 20, 30)
    ]
    assert 10 * sum(tail_probs_by_grade) == pytest.approx(predicted_grades)


def test_skip_grams_detect_toxic_phrase_made_of_benign_words():
    labels = np.arange(500) % 2
    phrases = [
        f"you w{seed} fool" if label else f"fool w{seed} you"
        for seed, label in enumerate(labels)
    ]
    texts = pa.array(
        [
            f"{generate_text(seed, 30)} {phrase} {generate_text(-seed, 30)}"
            for seed, phrase in enumerate(phrases)
        ]
    )
    model = toxicity.Ftrl().fit(texts[:400], labels[:400])
    assert ((model.predict(texts[400:]).to_numpy() >= 0.7) == labels[400:]).all()
    assert (
        len(model.slots)
        < len(toxicity.Ftrl(l1=0).fit(texts[:400], labels[:400]).slots) / 20
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [f"{index:010}" for index in range(100)] + ["x" * 5000] + ["copy"] * 20
    )
    labels_df = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(121)], LABELS_SCHEMA
    )
    texts, _ = DocumentSampler(max_bytes=300).draw(docs_df, labels_df, F.col("label"))
    assert 290 < sum(map(len, texts.to_pylist())) <= 300 and len(texts.unique()) == len(
        texts
    )
    assert (
        texts
        == DocumentSampler(max_bytes=300).draw(
            docs_df.repartition(7), labels_df, F.col("label")
        )[0]
    )
    assert (
        0
        < len(DocumentSampler(max_rows=9).draw(docs_df, labels_df, F.col("label"))[0])
        <= 9
    )


CLASSIFIERS = [
    (quality_grades.train, quality_grades.grade, "tail_probability"),
    (toxicity.train, toxicity.score, "score"),
]


@pytest.mark.parametrize("train, apply, output", CLASSIFIERS)
def test_edge_case_probabilities_depend_only_on_text(spark, train, apply, output):
    texts = [generate_graded_text(seed, 3 * (seed % 2)) for seed in range(20)] + [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000),
    ]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    docs_df = table(
        spark,
        [(*row, "x", "y") for row in rows],
        f"doc_id long, text string, {output} string, label string",
    )
    labels_df = table(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(25)]
        + [(None, 1), (3, None), (4, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    result = apply(docs_df, train(docs_df, labels_df, F.col("label"))).collect()
    assert len(result) == len(rows) and all(
        0 <= row[output] <= 1 and row.label == "y" for row in result
    )
    assert len({(row.text or "", row[output]) for row in result}) == len(texts) - 1


@pytest.mark.parametrize("train, apply, output", CLASSIFIERS)
def test_handles_empty_labels_and_documents(spark, train, apply, output):
    model = train(documents(spark, []), table(spark, [], LABELS_SCHEMA), F.col("label"))
    assert apply(documents(spark, []), model).collect() == []
    assert (
        apply(documents(spark, ["some text"]), model).first()[output]
        == {"score": 0.5, "tail_probability": 1}[output]
    )


def test_model_trained_on_single_grade_predicts_that_grade():
    model = quality_grades.OrdinalModel.fit(pa.array(["a", "b"]), np.array([2, 2]))
    assert model.predict(pa.array(["c"]), 3).to_pylist() == [
        {"expected_grade": 2, "tail_probability": 0}
    ]


@pytest.mark.parametrize(
    "query, decision, label, min_recall",
    [
        (queries.quality_scores, "kept", "quality", 0.98),
        (queries.toxicity_scores, "predicted", "toxic", 0.7),
    ],
)
def test_held_out_accuracy(spark, medium, query, decision, label, min_recall):
    scored_df = query(spark, medium.path)
    assert (
        scored_df.count() == queries.read_table(spark, medium.path, "documents").count()
    )
    rows = scored_df.join(
        queries.read_table(spark, medium.path, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    positive_rates = [
        np.mean(
            [row[decision] for row in rows if row.held_out and row[label] == true_label]
        )
        for true_label in (0, 1)
    ]
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= min_recall
