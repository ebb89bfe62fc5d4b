"""Array column expressions for operators that avoid Python UDFs."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside lambdas, Spark otherwise re-evaluates it on each use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an exclusive prefix scan of an integer array, starting from 0. Defaults to a prefix sum.

    The array is processed in blocks of about sqrt(n) elements to avoid quadratic cost on long arrays.
    """

    def fold(items: Column, initial: Column) -> Column:
        return F.aggregate(items, initial, lambda acc, x: combine(acc, x))

    def scan(items: Column, initial: Column) -> Column:
        return F.transform(items, lambda _, i: fold(F.slice(items, 1, i), initial))

    def split_into_blocks(items: Column) -> Column:
        size = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), size - 1), lambda i: F.slice(items, i * size + 1, size)
        )

    def scan_blocks(blocks: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        block_prefixes = let(
            F.transform(blocks, lambda block: fold(block, zero)),
            lambda totals: scan(totals, zero),
        )
        return F.flatten(F.zip_with(blocks, block_prefixes, scan))

    return let(let(values, split_into_blocks), scan_blocks)
