"""Exact arithmetic on monetary amounts. Sums use decimals, so results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
AVERAGE_TYPE = "decimal(29,3)"


def total(where: str = "true", amount: str = "amount") -> Column:
    """Sum the amounts in rows matching a SQL predicate, returning 0 if none match.

    ``FILTER`` skips the aggregation buffer update for other rows, which makes many conditional sums in one
    aggregation much cheaper than ``sum(when(...))``.
    """
    return F.expr(
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {where}), 0) AS {TOTAL_TYPE})"
    )


def with_cents(transactions: DataFrame) -> DataFrame:
    """Add integer columns ``megacents`` (millions of cents) and ``cents`` (remainder) for :func:`total_of_cents`."""
    cents_df = transactions.withColumn("cents", F.expr("CAST(amount * 100 AS bigint)"))
    column_exprs = {"megacents": "cents div 1000000", "cents": "cents % 1000000"}
    return cents_df.withColumns(
        {name: F.expr(f"coalesce({expr}, 0)") for name, expr in column_exprs.items()}
    )


def total_of_cents(where: str) -> Column:
    """Compute :func:`total` from the :func:`with_cents` columns, for aggregations with many sums.

    Integer sums update in place, whereas high-precision decimal sums allocate on every update. The two
    integer sums support totals of up to 9e22.
    """
    sum_sql = f"sum(megacents) FILTER (WHERE {where}) * 10000BD + sum(cents) FILTER (WHERE {where}) * 0.01BD"
    return F.expr(f"coalesce(CAST({sum_sql} AS {TOTAL_TYPE}), 0)")


def count_where(where: str, column: str = "*") -> Column:
    """Count the rows matching a SQL predicate. If ``column`` is given, count only its non-null values."""
    return F.expr(f"count({column}) FILTER (WHERE {where})")


def subtract_totals(left: str, right: str) -> Column:
    """Return ``left - right``, cast to ``TOTAL_TYPE``."""
    return F.expr(f"CAST({left} - {right} AS {TOTAL_TYPE})")


def average(totals: Sequence[str]) -> Column:
    """Return the row-wise mean of ``totals`` to three decimal places, which is exact for five totals."""
    return F.expr(f"CAST(({' + '.join(totals)}) / {len(totals)} AS {AVERAGE_TYPE})")
