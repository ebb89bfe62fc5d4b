"""End-to-end pipeline tests on a small corpus. All texts and the email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from ledgercast.llm.frames import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    split_words,
)

# The last three column names collide with names the operators use.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id int, shard int, kept int"
EMAIL_ADDRESS = "jo.doe@example.org"
CLEAN_DOCS = {i: generate_text(i, 150) for i in range(40)} | {
    40: generate_text(40, 30_000)
}
PII_DOCS = {
    50: f"{generate_text(50, 80)} write to {EMAIL_ADDRESS} {generate_text(51, 80)}"
}
DUPLICATE_DOCS = {60: CLEAN_DOCS[0], 61: apply_random_edits(CLEAN_DOCS[1], 1, 1)}
SPAM_DOCS = {70 + i: f"$$$ ### BUY{i} !!! " * 30 for i in range(15)}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS, start=100))


def _run_stages(spark, docs, labels, data_dir) -> dict[str, list]:
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_dir)), name)
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    texts = [
        *(CLEAN_DOCS | PII_DOCS | DUPLICATE_DOCS | SPAM_DOCS | EDGE_CASE_DOCS).items(),
        (2, CLEAN_DOCS[2]),
        (None, generate_text(99, 150)),
    ]
    rows = [
        (
            doc_id,
            text,
            None,
            ("web", "books", None)[(doc_id or 0) % 3],
            len(text or ""),
            1,
            2,
            3,
        )
        for doc_id, text in texts
    ]
    labels = (
        [(doc_id, 1) for doc_id in range(25)]
        + [(doc_id, 0) for doc_id in range(70, 80)]
        + [(None, 1), (30, None)]
    )
    return _run_stages(
        spark, table(spark, rows, SCHEMA), labels, tmp_path_factory.mktemp("corpus")
    )


def _ids(rows) -> set:
    return {row.doc_id for row in rows}


def test_quality_classifier_drops_spam_and_keeps_clean_documents(after):
    assert _ids(after["quality_classifier"]) - EDGE_CASE_DOCS.keys() == {
        None,
        *CLEAN_DOCS,
        *PII_DOCS,
        *DUPLICATE_DOCS,
    }


def test_deduplication_keeps_one_document_per_group(after):
    expected = _ids(after["quality_classifier"]) - DUPLICATE_DOCS.keys()
    assert Counter(row.doc_id for row in after["near_duplicates"]) == Counter(expected)


def test_redaction_changes_only_pii(after):
    expected = {
        row.doc_id: row.text and row.text.replace(EMAIL_ADDRESS, "<EMAIL>")
        for row in after["near_duplicates"]
    }
    assert {row.doc_id: row.text for row in after["personal_data"]} == expected
    assert all(
        row.n_chars == len(row.text)
        for row in after["personal_data"]
        if row.text is not None
    )


def test_source_mix_samples_whole_documents_at_most_twice(after):
    row_counts = Counter(after["source_mix"])
    assert row_counts.keys() <= set(after["personal_data"])
    assert max(row_counts.values()) == 2
    assert all(split_words(row.text) for row in row_counts)


def test_encoding_round_trips_every_mixed_row(after):
    encoded = after["byte_pair_encoding"]
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in after["source_mix"]
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_all_stages_except_last_preserve_columns(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(after[name][0].asDict()) == [
            column.split()[0] for column in SCHEMA.split(",")
        ]
        assert {(row.id, row.shard, row.kept) for row in after[name]} == {(1, 2, 3)}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "source", "ids", "n_tokens", "round_trip"]
    assert encoded.isEmpty()
