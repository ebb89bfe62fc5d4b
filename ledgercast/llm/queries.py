"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm import (
    bpe,
    mixing,
    near_duplicates,
    pii,
    quality_grades,
    quality_rules,
    repeats,
    toxicity,
)
from ledgercast.llm.pii_candidates import PII_KINDS
from ledgercast.llm.pii_examples import generate_annotated_sentences


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("bigint")


def _is_held_out() -> Column:
    """Flag the holdout set: a deterministic third of the documents whose labels are excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 200-byte substrings, including first occurrences."""
    cleaned = repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200, keep_first=False
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group at 85% Jaccard similarity on five-word shingles, and whether it is the first member."""
    similarity = near_duplicates.SimilaritySettings(percent=85)
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and the isolation forest."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.apply_quality_rules(docs, labels, F.col("quality")).select(
        "doc_id", *quality_rules.STATISTICS[:5], "base_failed", "kept", "anomaly"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected ``quality`` label, ``P(quality >= 1)``, and whether it is kept."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality_grades.train(docs, labels.filter(~_is_held_out()), F.col("quality"))
    graded = quality_grades.grade(docs, model)
    return graded.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label, which is 1 at a probability of 0.7 or more."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train(docs, labels.filter(~_is_held_out()), F.col("toxic"))
    return toxicity.score(docs, model, 0.7).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` PII spans, plus all spans as ``kind:start:end``."""
    detections = pii.detect_pii(
        read_table(spark, data_dir, "documents"),
        pii.Detector.fit(generate_annotated_sentences(spark)),
    )

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span.kind == kind)

    def serialize_spans(spans: Column) -> Column:
        by_kind = F.concat(*[filter_by_kind(spans, kind) for kind in PII_KINDS])
        return F.array_join(
            F.transform(
                by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return detections.select(
        "doc_id",
        *[
            _array_size(filter_by_kind(certain_spans, kind)).alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a 150% mix with weights 5, 2 and 1 and at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, (5, 2, 1)), mixing.MixSettings(1.5, 2)
    ).report()
