"""Least-squares and lasso regression, fitted in a single pass over the data.

The features are collinear by construction, and one pooled account can be a million times larger than
the others. Normal equations would square that ratio and lose ordinary users to rounding error, so the
rows are reduced to the triangular factor of their QR decomposition instead (Demmel et al., 2012,
"Communication-optimal parallel and sequential QR and LU factorizations"). The factor's size depends
only on the number of features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.moments import double_array_sql
from ledgercast.models.shards import as_matrix, summarize
from ledgercast.sources.folder import Folder

# With features scaled to unit norm, smaller singular values are rounding noise from collinear features.
_RANK_TOLERANCE = 1e-11

# A negligible L2 penalty, relative to the L1 penalty, lets collinear features be active together.
_TIE_BREAKING_RIDGE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def load(cls, folder: Folder) -> "LinearModel":
        saved = folder.require_document("linear.json", "linear model")
        return cls(saved["intercept"], tuple(saved["coefficients"]))

    def save(self, folder: Folder) -> None:
        folder.write_document(
            "linear.json",
            {"intercept": self.intercept, "coefficients": self.coefficients},
        )

    def by_name(self, feature_names: Sequence[str]) -> dict[str, float]:
        return {"intercept": self.intercept} | dict(
            zip(feature_names, self.coefficients, strict=True)
        )

    def predict(
        self, users: DataFrame, features: str = "features", output: str = "prediction"
    ) -> DataFrame:
        terms = f"zip_with({features}, {double_array_sql(self.coefficients)}, (value, weight) -> value * weight)"
        return users.withColumn(
            output,
            F.expr(
                f"aggregate({terms}, {self.intercept!r}D, (sum, term) -> sum + term)"
            ),
        )


@dataclass(frozen=True)
class Factor:
    """Sufficient statistics for a linear fit: the row count and the QR factor ``R`` of ``[1, features, label]``."""

    n_users: int
    r: np.ndarray

    def __add__(self, other: "Factor") -> "Factor":
        return Factor(
            self.n_users + other.n_users,
            np.linalg.qr(np.vstack([self.r, other.r]), mode="r"),
        )

    @property
    def centred(self) -> tuple[np.ndarray, np.ndarray]:
        """Reduced features and labels with the same Gram matrix as the full mean-centred data."""
        return self.r[1:, 1:-1], self.r[1:, -1]


def _merge_factors(
    first: dict[str, Factor], second: dict[str, Factor]
) -> dict[str, Factor]:
    return first | {
        name: first[name] + factor if name in first else factor
        for name, factor in second.items()
    }


def _factor_partition(batches: Iterator[pa.RecordBatch]) -> dict[str, Factor]:
    factors: dict[str, Factor] = {}
    for batch in batches:
        for name in pc.unique(batch["problem"]):
            rows = batch.filter(pc.equal(batch["problem"], name))
            matrix = np.column_stack(
                [np.ones(len(rows)), as_matrix(rows["features"]), rows["label"]]
            )
            factors = _merge_factors(
                factors,
                {name.as_py(): Factor(len(rows), np.linalg.qr(matrix, mode="r"))},
            )
    return factors


def factorize_each(users: DataFrame, group_key: Column) -> dict[str, Factor]:
    """Compute the QR factor of ``features`` and ``label`` per low-cardinality ``group_key``, in a single pass."""
    rows = users.select(group_key.alias("problem"), "features", "label")
    return summarize(rows, _factor_partition, _merge_factors) or {}


def factorize(users: DataFrame) -> Factor:
    factors = factorize_each(users, F.lit(""))
    if not factors:
        raise ValueError("There are no users to train on.")
    return factors[""]


def _with_intercept(factor: Factor, weights: np.ndarray) -> LinearModel:
    means = factor.r[0, 1:] / factor.r[0, 0]
    return LinearModel(float(means[-1] - means[:-1] @ weights), tuple(weights.tolist()))


def least_squares(factor: Factor) -> LinearModel:
    """Fit least squares with an intercept, choosing the minimum-norm coefficients if the solution is not unique."""
    features, labels = factor.centred
    norms = np.linalg.norm(factor.r[:, 1:-1], axis=0)
    norms[norms == 0] = 1
    u, singular_values, vt = np.linalg.svd(features / norms, full_matrices=False)
    nonzero = singular_values > _RANK_TOLERANCE
    # Rank is determined on scaled features, but the coefficient norm is minimized in the original units.
    weights = np.linalg.pinv(vt[nonzero] * norms, rcond=0) @ (
        u[:, nonzero].T @ labels / singular_values[nonzero]
    )
    return _with_intercept(factor, weights)


def lasso_objective(factor: Factor, model: LinearModel, penalty: float) -> float:
    """Return half the mean squared error plus ``penalty`` times the L1 norm of the coefficients."""
    errors = factor.r @ np.array([model.intercept, *model.coefficients, -1])
    return float(
        errors @ errors / (2 * factor.n_users)
        + penalty * np.abs(model.coefficients).sum()
    )


def lasso(factor: Factor, penalty: float) -> LinearModel:
    """Minimize :func:`lasso_objective` with unstandardized features and an unpenalized intercept.

    Gradient methods, including MLlib's, stall far from the minimum when the data has a pooled account. This is an
    exact active-set method (Osborne et al., 2000): for fixed coefficient signs the minimum has a closed
    form, and features enter or leave the active set one at a time until no sign change improves the objective.
    """
    features, labels = (part / np.sqrt(factor.n_users) for part in factor.centred)
    weights, signs = np.zeros((2, features.shape[1]))
    features = np.vstack(
        [features, np.sqrt(_TIE_BREAKING_RIDGE * penalty) * np.eye(len(weights))]
    )
    labels = np.concatenate([labels, weights])
    seen_signs = set()
    while True:
        active = np.flatnonzero(signs)
        q, r = np.linalg.qr(features[:, active], mode="complete")
        projection, residual = np.split(q.T @ labels, [len(active)])
        shrinkage = np.linalg.solve(r[: len(active)].T, penalty * signs[active])
        step = (
            np.linalg.solve(r[: len(active)], projection - shrinkage) - weights[active]
        )
        sign_flips = (weights[active] + step) * signs[active] < 0
        if sign_flips.any():
            zero_crossings = -weights[active[sign_flips]] / step[sign_flips]
            weights[active] += zero_crossings.min() * step
            leaving = active[sign_flips][zero_crossings.argmin()]
            weights[leaving] = signs[leaving] = 0
            continue
        weights[active] += step
        correlations = np.where(
            signs, 0, np.concatenate([shrinkage, residual]) @ (q.T @ features)
        )
        entering = np.abs(correlations).argmax()
        # A sign pattern repeats only when the remaining improvement is rounding noise.
        if abs(correlations[entering]) <= penalty or tuple(signs) in seen_signs:
            return _with_intercept(factor, weights)
        seen_signs.add(tuple(signs))
        signs[entering] = np.sign(correlations[entering])
