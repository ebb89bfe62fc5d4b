"""A quality classifier: ordinal regression with a cumulative logit link on hashed text features.

All grades share one weight vector. With ``s`` the text's score and ordered thresholds ``t``,
``P(grade > k) = sigmoid(s - t[k])``, which gives both an expected grade and the probability of reaching any grade.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.batches import (
    Ragged,
    chunks,
    concat_rowwise,
    map_texts,
    mix64,
    lengths_to_offsets,
    make_struct_array,
)
from ledgercast.llm.examples import DocumentSampler, sigmoid
from ledgercast.llm.frames import unique_name, expand_struct
from ledgercast.llm.words import Words

# Byte lookup table for word shapes: letters and digits map to their character class, punctuation to itself.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def text_features(texts: pa.Array, bits: int) -> tuple[Ragged, np.ndarray]:
    """Return hashed word and word-shape features, weighted by the square root of their relative term frequency.

    A shape encodes the word's first byte, its last two bytes, and whether it repeats the previous word.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    ends = words.starts + words.sizes - 1
    is_repeat = np.append(np.diff(hashes.values, prepend=np.uint64(0)) == 0, False)
    is_repeat[words.offsets] = False
    shapes = is_repeat[:-1].astype(np.uint64)
    for positions in (words.starts, np.maximum(ends - 1, words.starts), ends):
        shapes = shapes << np.uint64(8) | _SHAPES[words.data[positions]]
    tokens = concat_rowwise([hashes, Ragged(mix64(shapes), words.offsets)])
    indices, counts = Ragged(
        (tokens.values >> np.uint64(64 - bits)).astype(np.int32), tokens.offsets
    ).distinct()
    return indices, np.sqrt(counts / np.repeat(tokens.lengths, indices.lengths))


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model in which ``thresholds[k]`` separates ``grades[k]`` from the next higher grade."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, ratings: np.ndarray, bits: int = 18, l2: float = 0.1
    ) -> "OrdinalModel":
        """Minimize the negative log-likelihood plus a penalty of ``l2 / 2`` times the sum of squared weights."""
        grades, ranks, counts = np.unique(
            ratings, return_inverse=True, return_counts=True
        )
        if len(grades) < 2:
            return cls(np.zeros(1 << bits, np.float32), np.empty(0), grades)
        # Keep the features chunked so that no step allocates a temporary array the size of the full feature matrix.
        feature_chunks = [text_features(chunk, bits) for chunk in chunks(texts)]
        n_thresholds = len(grades) - 1
        chunk_starts = lengths_to_offsets(
            np.array([len(indices) for indices, _ in feature_chunks])
        )[1:-1]

        def compute_thresholds(params: np.ndarray) -> np.ndarray:
            """Build the thresholds from an unconstrained first value and positive increments, so they stay ordered."""
            return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[n_thresholds:]
            cutpoints = np.array([-np.inf, *compute_thresholds(params), np.inf])
            scores = np.concatenate(
                [
                    indices.sums(weights[indices.values] * values)
                    for indices, values in feature_chunks
                ]
            )
            upper = sigmoid(cutpoints[ranks + 1] - scores)
            lower = sigmoid(cutpoints[ranks] - scores)
            likelihood = np.maximum(upper - lower, 1e-15)
            threshold_grad = np.bincount(ranks, lower * (1 - lower) / likelihood)[1:]
            threshold_grad -= np.bincount(ranks, upper * (1 - upper) / likelihood)[:-1]
            increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
                1,
                *np.exp(params[1:n_thresholds]),
            ]
            weight_grad = np.zeros(len(weights))
            for (indices, values), score_grad in zip(
                feature_chunks, np.split(1 - upper - lower, chunk_starts)
            ):
                np.add.at(
                    weight_grad,
                    indices.values,
                    np.repeat(score_grad, indices.lengths) * values,
                )
            loss = l2 / 2 * np.square(weights).sum() - np.log(likelihood).sum()
            return loss, np.concatenate([increment_grad, weight_grad + l2 * weights])

        cumulative_counts = np.cumsum(counts)[:-1]
        log_odds = np.log(cumulative_counts / (len(ranks) - cumulative_counts))
        best_params = _minimize_lbfgs(
            loss_and_gradient,
            np.concatenate(
                [log_odds[:1], np.log(np.diff(log_odds)), np.zeros(1 << bits)]
            ),
        )
        return cls(
            best_params[n_thresholds:].astype(np.float32),
            compute_thresholds(best_params),
            grades,
        )

    def predict(self, texts: pa.Array, min_grade: int) -> pa.Array:
        indices, values = text_features(texts, len(self.weights).bit_length() - 1)
        if not len(self.grades):
            return make_struct_array(
                expected_grade=pa.nulls(len(texts), pa.float64()),
                tail_probability=np.ones(len(texts)),
            )
        cumulative_probs = sigmoid(
            self.thresholds
            - indices.sums(self.weights[indices.values] * values)[:, None]
        )
        grade_probs = np.diff(cumulative_probs, axis=1, prepend=0, append=1)
        tail_probs = grade_probs[:, self.grades >= min_grade].sum(axis=1)
        return make_struct_array(
            expected_grade=(grade_probs * self.grades).sum(axis=1),
            tail_probability=np.minimum(tail_probs, 1),
        )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""

    def dot(a: np.ndarray, b: np.ndarray) -> float:
        return np.einsum("i,i", a, b)

    (loss, gradient), history = objective(params), deque(maxlen=8)
    scale = 1 / max(np.sqrt(dot(gradient, gradient)), 1)
    for _ in range(200):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(dot(step, direction) / dot(step, grad_delta))
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for step, grad_delta in history:
            direction += (
                alphas.pop() - dot(grad_delta, direction) / dot(step, grad_delta)
            ) * step
        while (trial := objective(params + direction))[0] > loss + 1e-4 * dot(
            gradient, direction
        ):
            direction /= 2
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + direction, trial
        if improvement <= 1e-5 * loss:
            break
        if dot(direction, grad_delta) > 0:
            history.append((direction, grad_delta))
            scale = dot(direction, grad_delta) / dot(grad_delta, grad_delta)
    return params


def train(
    docs: DataFrame,
    ratings: DataFrame,
    grade: Column,
    sample: DocumentSampler = DocumentSampler(),
) -> OrdinalModel:
    """Fit a model on a bounded ``sample`` of the documents that have an integer ``grade`` in ``ratings``.

    If there is only one distinct grade, the model always predicts it. With no ratings, the expected grade is null
    and no document is rejected.
    """
    model = OrdinalModel.fit(*sample.draw(docs, ratings, grade))
    # Arrow would otherwise hold on to the sample's memory for the rest of the job.
    pa.default_memory_pool().release_unused()
    return model


def grade(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true when it is at least ``min_probability``.
    Each row is graded on its text alone. Null and empty texts have a score of 0.
    """
    graded = expand_struct(docs, _predict_grades(docs, model, min_grade))
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)


def select(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`grade` marks as ``kept``, preserving the input schema."""
    temp_col = unique_name()
    predictions = docs.withColumn(temp_col, _predict_grades(docs, model, min_grade))
    return predictions.filter(F.col(temp_col).tail_probability >= min_probability).drop(
        temp_col
    )


def _predict_grades(docs: DataFrame, model: OrdinalModel, min_grade: int) -> Column:
    return map_texts(
        docs,
        lambda texts: model.predict(texts, min_grade),
        "expected_grade double, tail_probability double",
    )
