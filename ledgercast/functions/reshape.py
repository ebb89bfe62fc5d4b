"""Helpers for reshaping to long format by exploding rows or unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Return a generator column that yields one row per record. Each record maps column names to SQL expressions.

    Unlike ``unpivot``, it supports multiple value columns, and unlike a union, it scans the input only once.
    """
    structs = (
        "struct("
        + ", ".join(f"{expression} AS {name}" for name, expression in record.items())
        + ")"
        for record in records
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, prepending a ``label_col`` column with each row's source table name."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
