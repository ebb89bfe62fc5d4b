"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII redaction, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm import bpe, mixing, near_duplicates, pii, quality_grades
from ledgercast.llm.frames import materialize, unique_name, text_or_empty
from ledgercast.llm.pii_examples import generate_annotated_sentences
from ledgercast.llm.queries import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the ``quality`` labels. Keep all rows if there are no labels."""
    model = quality_grades.train(
        docs, read_table(spark, sf_dir, "labels"), F.col("quality")
    )
    return quality_grades.select(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at an 80% similarity threshold, keeping the first document in each cluster.

    Documents without words are kept. IDs may be null or duplicated.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted_df = pii.redact(
        docs, pii.Detector.fit(generate_annotated_sentences(spark))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to 150% of its word count, cycling through source weights 5, 2 and 1.

    Each document is sampled at most twice. Documents without words are excluded.
    """
    shard_col = unique_name()
    position_col = unique_name()
    return (
        mixing.plan_mix(docs, mixing.cyclic_weights(docs))
        .apply(docs, shard_col, position_col)
        .drop(shard_col, position_col)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs round-trip to its text. Null text yields no tokens."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
