"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgercast.llm import pii, queries
from ledgercast.llm.pii_examples import generate_annotated_sentences
from tests.compare import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return (
            13 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]))
            % 10
            == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def find_valid_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.Detector.fit(generate_annotated_sentences(spark))


def test_rule_based_spans_match_reference_patterns(spark, detector):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "1.2",
        ".000255",
        ".256",
        "4111111111111111",
        " ",
        "-",
        "+1",
        "(555)",
        "0123",
        "😀",
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "7" * 5000, "é 1.2.3.4 " * 3000]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    actual = collect_by_key(pii.detect_pii(documents(spark, texts), detector), "doc_id")
    for doc_id, text in enumerate(texts):
        assert sorted(
            span[:3] for span in actual[doc_id].spans if span.certain
        ) == sorted(find_valid_spans(text))


def test_redaction(spark, detector):
    expected_redactions = {
        "😀 ann@example.org,\ufeff 10.0.0.1\ufeff.": "😀 <EMAIL>,\ufeff <IP>\ufeff.",
        "ring +1 (202) 555-0143 today": "ring <PHONE> today",
        "1.2.3.4@example.org": "<EMAIL>",
        "write to ann [at] example [dot] org soon": "write to <EMAIL> soon",
        "paid with 4111 1111 1111 1111 09/31": "paid with <CARD> 09/31",
        "call 202-555-0143 now": "call <PHONE> now",
        "from 2001:db8::8a2e:7334 again": "from <IP> again",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "invoice 202-555-0143 is due",
        "on 2016-08-01 at 12:30:45",
        "Version 2.0, 19.99 eur",
        "1" * 300_000,
    ]
    rows = [
        (None if i % 2 else 1, text, text)
        for i, text in enumerate([*expected_redactions, *clean_texts])
    ]
    redacted = pii.redact(
        table(spark, rows, "doc_id bigint, text string, spans string"), detector
    )
    assert dict(
        redacted.select("spans", "text").collect()
    ) == expected_redactions | dict(zip(clean_texts, clean_texts))


def test_accuracy_on_held_out_sentences(spark, detector):
    sentences = generate_annotated_sentences(spark, 2000, seed=5).withColumn(
        "truth", F.size("spans") > 0
    )
    counts = (
        pii.detect_pii(sentences, detector)
        .groupBy("truth", F.size("spans") > 0)
        .count()
        .collect()
    )
    confusion = {(label, predicted): count for label, predicted, count in counts}
    assert (
        confusion.get((True, False), 0) < 0.05 * confusion[True, True]
        and confusion.get((False, True), 0) < 0.05 * confusion[True, True]
    )


def test_detects_only_rule_based_spans_without_training_examples(spark):
    detector = pii.Detector.fit(generate_annotated_sentences(spark, 0))
    assert (
        pii.redact(documents(spark, ["call 202-555-0143, a@b.c"]), detector)
        .first()
        .text
        == "call 202-555-0143, <EMAIL>"
    )
    assert pii.detect_pii(documents(spark, []), detector).collect() == []


def test_personal_data_spans_query(spark, medium):
    actual = collect_by_key(queries.personal_data_spans(spark, medium.path), "doc_id")
    for doc in queries.read_table(spark, medium.path, "documents").collect():
        expected_spans, row = find_valid_spans(doc.text), actual.pop(doc.doc_id)
        counts = [
            sum(span[0] == kind for span in expected_spans) for kind in PLAIN_PATTERNS
        ]
        serialized = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert row[1:6] == (*counts, hashlib.sha256(serialized.encode()).hexdigest())

        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        assert [span for span in spans if span in expected_spans] == expected_spans
        assert all(is_valid(kind, doc.text[start:end]) for kind, start, end in spans)
    assert not actual
