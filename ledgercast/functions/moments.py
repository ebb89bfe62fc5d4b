"""Mean and standard deviation computed from exact power sums.

The count, sum and sum of squares can be merged across partitions, days and runs without rounding, so a
scaler built from them is independent of row order and batching. The sum of squares is limited to 1e34.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.functions.money import AMOUNT_TYPE, total, total_of_cents

SQUARES_TYPE = "decimal(38,4)"
ZERO_TOLERANCE = 1e-9


def power_sums(weight: str | None = None) -> list[Column]:
    """Return the ``n``, ``total`` and ``squares`` aggregates of non-null amounts, optionally weighted by ``weight``."""
    weighted_amount = f"amount * {weight}" if weight else "amount"
    return [
        F.expr(
            f"coalesce(sum({weight or 1}) FILTER (WHERE amount IS NOT NULL), 0)"
        ).alias("n"),
        total(amount=weighted_amount).alias("total"),
        F.expr(
            f"CAST(coalesce(sum(amount * {weighted_amount}), 0) AS {SQUARES_TYPE})"
        ).alias("squares"),
    ]


def power_sums_of_cents() -> dict[str, Column]:
    """Return the :func:`power_sums` aggregates keyed by name, using in-place integer sums.

    Requires the columns added by ``money.with_cents``. Squares of amounts of a million cents or more are too
    large for integer sums and stay decimal.
    """
    partial_sums = [
        "sum(amount * amount) FILTER (WHERE megacents <> 0)",
        "sum(cents * cents div 1000000) FILTER (WHERE megacents = 0) * 100BD",
        "sum(cents * cents % 1000000) FILTER (WHERE megacents = 0) * 0.0001BD",
    ]
    squares = " + ".join(f"coalesce({expr}, 0)" for expr in partial_sums)
    return {
        "n": F.count("amount"),
        "total": total_of_cents("true"),
        "squares": F.expr(squares).cast(SQUARES_TYPE),
    }


def mean() -> Column:
    """Compute the mean from the :func:`power_sums` columns, or null if there are no values."""
    return F.try_divide(F.col("total").cast("double"), "n")


def stddev_from_sums(sample: bool = False) -> Column:
    """Compute the population or sample standard deviation from the :func:`power_sums` columns."""
    n, amount_sum = F.col("n"), F.col("total")
    # Center on the mean rounded to cents while still in exact decimals, to avoid catastrophic cancellation in doubles.
    rounded_mean = F.try_divide(amount_sum, n).cast(AMOUNT_TYPE)
    shifted_sum_sq = (
        F.col("squares") - rounded_mean * (amount_sum * 2 - rounded_mean * n)
    ).cast("double")
    shifted_sum = (amount_sum - rounded_mean * n).cast("double")
    centered_sum_sq = shifted_sum_sq - F.try_divide(shifted_sum * shifted_sum, n)
    return F.sqrt(F.try_divide(centered_sum_sq, n - 1 if sample else n))


def is_non_constant(column: str) -> Column:
    """Return an aggregate that checks whether a column has more than one distinct value.

    Compares min and max because rounding can make the merged variance of a constant column nonzero.
    """
    return F.min(column) < F.max(column)


def double_array_sql(values: Iterable[float]) -> str:
    """Return a SQL ``array<double>`` literal that preserves the values at full precision."""
    return (
        f"CAST(array({', '.join(f'{value!r}D' for value in values)}) AS array<double>)"
    )


def snap_to_zero_sql(expr: str) -> str:
    """Return SQL that replaces doubles within ``ZERO_TOLERANCE`` of zero with 0 to remove rounding noise."""
    return f"IF(abs({expr}) < {ZERO_TOLERANCE}, 0D, {expr})"


@dataclass(frozen=True)
class Moments:
    """Power sums of a single column, used for z-score standardization."""

    n: int = 0
    total: Decimal = Decimal(0)
    squares: Decimal = Decimal(0)

    @property
    def mean(self) -> float | None:
        return float(Fraction(self.total) / self.n) if self.n else None

    @property
    def std(self) -> float | None:
        """The population standard deviation, exactly 0 for a constant column."""
        if not self.n:
            return None
        return math.sqrt(
            Fraction(self.squares) / self.n - (Fraction(self.total) / self.n) ** 2
        )

    @property
    def scale(self) -> float:
        """The z-score denominator: the standard deviation, or 1 if it is zero or undefined."""
        return self.std or 1.0

    def z_score(self, expr: str) -> str:
        """Return SQL for the z-score of ``expr``, which is null if the column had no values."""
        if not self.n:
            return "CAST(NULL AS double)"
        return snap_to_zero_sql(
            f"(CAST({expr} AS double) - {self.mean!r}D) / {self.scale!r}D"
        )

    def unscale(self, z_score: Column) -> Column:
        """Convert a z-score back to the original scale."""
        return z_score * self.scale + (self.mean or 0.0)
