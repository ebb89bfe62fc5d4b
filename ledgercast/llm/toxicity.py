"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The optimizer (McMahan et al., 2013) uses per-coordinate learning rates and an L1 penalty that keeps almost all
weights at exactly 0. The model stores only the nonzero weights, so it is cheap to send to every task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.batches import Ragged, chunks, concat_rowwise, map_texts
from ledgercast.llm.examples import DocumentSampler, sigmoid
from ledgercast.llm.words import Words, hash_ngrams

_CHUNK_BYTES = 1 << 19

# Treat ASCII punctuation as a word delimiter, like whitespace.
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class Features:
    """Feature hasher that maps a text to a sparse vector with ``2 ** bits`` slots.

    A pattern lists word offsets relative to the first word: ``(0, 1)`` is a bigram and ``(0, 2)`` skips one word.
    Word prefixes of each length in ``stem_bytes`` are also hashed, so word forms unseen in training match by stem.
    Each feature value is ``sqrt(count / (word_count + padding))``.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7)
    bits: int = 22
    padding: int = 20

    def of(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        raw = Ragged.of_bytes(pc.utf8_lower(texts))
        words = Words.of(
            Ragged(_PUNCTUATION_TO_SPACE[raw.values], raw.offsets).to_binary()
        )
        word_hashes = words.hashes()
        stem_hashes = [words.hashes(size) for size in self.stem_bytes]
        hashes = concat_rowwise(
            [hash_ngrams(word_hashes, pattern) for pattern in self.patterns]
            + stem_hashes
        )
        slots, counts = Ragged(
            (hashes.values >> np.uint64(64 - self.bits)).astype(np.int32),
            hashes.offsets,
        ).distinct()
        return slots, np.sqrt(
            counts / np.repeat(word_hashes.lengths + self.padding, slots.lengths),
            dtype=np.float32,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model that stores only the slots with nonzero weights."""

    features: Features
    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        dense = np.zeros(1 << self.features.bits, np.float32)
        dense[self.slots] = self.weights
        slots, values = self.features.of(texts)
        return pa.array(
            sigmoid(
                self.bias
                + slots.sums(np.multiply(dense[slots.values], values, dtype=np.float64))
            )
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of squared gradients.
    Training runs full epochs until it reaches ``steps`` updates or ``max_passes`` epochs.
    ``l1`` and ``l2`` are per-epoch penalties. Like spurious correlations, they scale with the square root of the
    sample size. ``max_idf`` caps the IDF weight of rare features, since they are the most prone to overfitting.
    """

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 0.012
    l2: float = 0.00001
    max_idf: float = 3.0
    steps: int = 25_000
    max_passes: int = 30
    seed: int = 0

    def fit(
        self, texts: pa.Array, labels: np.ndarray, features: Features = Features()
    ) -> ToxicityModel:
        """Fit with balanced class weights and IDF-scaled features. The IDF is folded into the final weights."""
        toxic_weight = float((np.sum(labels <= 0) + 1) / (np.sum(labels > 0) + 1))
        batches = [features.of(chunk) for chunk in chunks(texts, _CHUNK_BYTES)]
        examples = [
            example
            for slots, values in batches
            for example in zip(slots, Ragged(values, slots.offsets))
        ]
        doc_freq = np.zeros(1 << features.bits, np.float32)
        for slots, _ in examples:
            doc_freq[slots] += 1
        idf = np.minimum(
            np.log((len(examples) + 1) / np.maximum(doc_freq, 1)), self.max_idf
        ) * (doc_freq > 1)

        # The bias is stored as an extra coordinate after the last slot.
        z, n = np.zeros((2, len(idf) + 1), np.float32)
        rng = np.random.default_rng(self.seed)
        n_epochs = min(math.ceil(self.steps / max(len(examples), 1)), self.max_passes)
        for epoch in range(1, n_epochs + 1):
            for example_idx in rng.permutation(len(examples)):
                (slots, values), label = examples[example_idx], int(
                    labels[example_idx] > 0
                )
                coords = np.append(slots, len(idf))
                x = np.append(values * idf[slots], np.float32(1))
                z_old, n_old = z[coords], n[coords]
                weights = self._weights(z_old, n_old, epoch * math.sqrt(len(examples)))
                gradient = (
                    (sigmoid((weights * x).sum()) - label)
                    * (toxic_weight if label else 1)
                    * x
                )
                n[coords] = n_new = n_old + gradient**2
                z[coords] = (
                    z_old
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )

        updated = np.flatnonzero(z[:-1]).astype(np.int32)
        coords = np.append(updated, len(idf))
        weights = self._weights(
            z[coords], n[coords], n_epochs * math.sqrt(len(examples))
        )
        nonzero = np.flatnonzero(weights[:-1])
        return ToxicityModel(
            features,
            float(weights[-1]),
            updated[nonzero],
            weights[nonzero] * idf[updated[nonzero]],
        )

    def _weights(self, z: np.ndarray, n: np.ndarray, reg_scale: float) -> np.ndarray:
        """Compute weights with the closed-form proximal update. The bias (last coordinate) has no L1 penalty."""
        thresholded = z - np.clip(z, -self.l1 * reg_scale, self.l1 * reg_scale)
        thresholded[-1] = z[-1]
        return -thresholded / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2 * reg_scale
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    is_toxic: Column,
    sample: DocumentSampler = DocumentSampler(),
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on a bounded ``sample`` of labeled documents, with ``is_toxic`` evaluated on ``labels`` as the target.

    If there are no labels, the model scores every text as 0.5.
    """
    return optimizer.fit(*sample.draw(docs, labels, is_toxic))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 if ``score >= threshold``, else 0.

    Each score depends only on the row's text. Null and empty texts are scored using only the bias.
    """
    scored_df = docs.withColumn(
        "score", map_texts(docs, model.predict, "double", _CHUNK_BYTES)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
