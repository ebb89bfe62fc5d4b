"""Rule-based quality filtering: fixed limits on length and repetition, then an isolation forest on text statistics.

The texts are scanned once. Fitting, calibration and scoring use only the materialized statistics.
"""

from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.batches import Ragged, map_texts, make_struct_array
from ledgercast.llm.examples import deduplicate_labels
from ledgercast.llm.frames import materialize, expand_struct
from ledgercast.llm.isolation import IsolationForest
from ledgercast.llm.words import Words, hash_ngrams, is_space
from ledgercast.models.shards import as_matrix

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper",
    "n_marks",
    "n_lines",
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_MARK = np.array(
    [0x20 < b < 0x80 and not (chr(b).isalpha() or chr(b) in ".,") for b in range(256)]
)
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed limits and the isolation forest.

    The forest is fitted on a random sample of at most ``n_trees * tree_rows`` documents. Small trees prevent a
    large cluster of bad documents from being scored as normal.
    ``default_threshold`` applies unless the labels include both good and bad documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    n_trees: int = 200
    tree_rows: int = 32
    default_threshold: float = 0.6
    seed: int = 0


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`STATISTICS` columns, which are all 0 for a null or empty text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an earlier line,
    ``n_repeat_words`` words in 5-grams that occur more than once, ``n_upper`` the letters A to Z,
    ``n_marks`` ASCII digits and punctuation other than full stops and commas, and ``n_lines`` non-blank lines.
    """
    return expand_struct(
        docs,
        map_texts(
            docs,
            _compute_statistics,
            ", ".join(f"{name} bigint" for name in STATISTICS),
        ),
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    is_good: Column,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed``, ``kept`` and the ``anomaly`` score for each row of ``docs``.

    A document is kept if it meets the fixed limits and scores below the threshold that minimizes classification
    errors on all labelled documents. Null and empty texts count as too short. Null labels are ignored, rows with
    null or duplicate ids are scored like any other, and identical texts get the same result.

    Repetition within the fixed limit signals low quality in some corpora and is normal in others. A second forest
    therefore adds the duplicate-line and repeated-word ratios, and is used if it makes fewer errors on the labels.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    doc_stats = with_statistics(docs.select("doc_id", "text")).drop("text")
    doc_stats = doc_stats.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )
    doc_stats = materialize(doc_stats, "rule-statistics")

    eligible = doc_stats.filter("NOT base_failed")
    labelled = eligible.join(deduplicate_labels(labels, is_good), "doc_id")

    def fit_and_calibrate(features: list[Column]) -> tuple[int, Column, float]:
        anomaly = _anomaly_score(eligible, features, rules)
        counts = labelled.select(
            F.floor(anomaly * _SCORE_STEPS).alias("step"), "label"
        ).groupBy("step")
        counts = sorted(
            counts.agg(
                F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)
            ).collect()
        )
        threshold = calibrate_threshold(counts, rules.default_threshold)
        return (
            sum(
                n_bad if (bucket + 0.5) / _SCORE_STEPS < threshold else n_good
                for bucket, n_good, n_bad in counts
            ),
            anomaly,
            threshold,
        )

    char_features = [
        _rate("word_chars", "n_words"),
        *[_rate(name, "word_chars") for name in ("n_symbols", "n_upper", "n_marks")],
    ]
    repetition_features = [
        _rate("n_dup_lines", "n_lines"),
        _rate("n_repeat_words", "n_words"),
    ]
    _, anomaly, threshold = min(
        fit_and_calibrate(char_features),
        fit_and_calibrate(char_features + repetition_features),
        key=itemgetter(0),
    )

    is_kept = ~F.col("base_failed") & (F.col("anomaly") < threshold)
    return doc_stats.withColumn("anomaly", anomaly).select(
        *doc_stats.columns, is_kept.alias("kept"), "anomaly"
    )


def calibrate_threshold(counts: list[tuple[int, int, int]], default: float) -> float:
    """Return the threshold with the fewest errors, given ``(score bucket, n_good, n_bad)`` rows in ascending order.

    Ties resolve to the highest threshold, which is placed midway between the adjacent scores.
    """
    buckets, n_good, n_bad = np.array(counts, np.int64).reshape(-1, 3).T
    if not n_good.any() or not n_bad.any():
        return default
    net_errors = np.cumsum(n_bad - n_good)
    best_idx = np.flatnonzero(net_errors == net_errors.min())[-1]
    return (
        float(buckets[best_idx] + 1 + np.append(buckets, _SCORE_STEPS)[best_idx + 1])
        / 2
        / _SCORE_STEPS
    )


def _rate(numerator: str, denominator: str) -> Column:
    """Normalize a count to a rate so that the forest does not flag a text just for being long."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _anomaly_score(
    eligible: DataFrame, features: list[Column], rules: QualityRules
) -> Column:
    feature_vector = F.array(*features)
    keyed_features = eligible.select(
        F.xxhash64(F.lit(rules.seed), "doc_id").alias("lot"),
        feature_vector.alias("point"),
    )
    sample = keyed_features.orderBy("lot", "point").take(
        rules.n_trees * rules.tree_rows
    )
    # Deduplicate the sample, or a large group of duplicates would make everything else look anomalous.
    feature_matrix = np.unique(
        np.array([row.point for row in sample]).reshape(-1, len(features)), axis=0
    )
    forest = IsolationForest.fit(
        feature_matrix, rules.n_trees, rules.tree_rows, rules.seed
    )

    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.scores(as_matrix(vectors)))

    return F.arrow_udf(score_batch, "double")(feature_vector)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    text_bytes = Ragged.of_bytes(texts)
    word_hashes = Words.of(texts).hashes()
    data = text_bytes.values
    n_lines, n_distinct = (
        np.array([_count_lines(text.tobytes()) for text in text_bytes], np.int64)
        .reshape(-1, 2)
        .T
    )
    return make_struct_array(
        n_words=word_hashes.lengths,
        word_chars=text_bytes.sums((data & 0xC0 != 0x80) & ~is_space(data)),
        n_symbols=text_bytes.sums(_IS_SYMBOL[data]),
        n_dup_lines=n_lines - n_distinct,
        n_repeat_words=word_hashes.sums(_repeated_ngram_mask(word_hashes)),
        n_upper=text_bytes.sums(data - np.uint8(ord("A")) < 26),
        n_marks=text_bytes.sums(_IS_MARK[data]),
        n_lines=n_lines,
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _repeated_ngram_mask(word_hashes: Ragged) -> np.ndarray:
    ngrams = hash_ngrams(word_hashes, range(REPEAT_NGRAM_SIZE))
    distinct, counts = ngrams.distinct()
    mask = np.zeros(len(word_hashes.values), bool)
    for row in np.flatnonzero(distinct.lengths < ngrams.lengths):
        ngram_slice = slice(*ngrams.offsets[row : row + 2])
        distinct_slice = slice(*distinct.offsets[row : row + 2])
        is_repeated = (
            counts[distinct_slice][
                np.searchsorted(
                    distinct.values[distinct_slice], ngrams.values[ngram_slice]
                )
            ]
            > 1
        )
        mask[
            word_hashes.offsets[row]
            + np.flatnonzero(is_repeated)[:, None]
            + np.arange(REPEAT_NGRAM_SIZE)
        ] = True
    return mask
