"""Shared DataFrame utilities for the corpus operators."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.sources.folder import Folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcast joins, assuming narrow rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def identity(*content_cols: Column) -> dict[str, Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids. Null ids sort last."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)),
        "variant": F.xxhash64(*content_cols),
    }


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so that it survives executor loss.

    The upstream shuffle files are no longer needed after the write, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    path = Folder.scratch(spark, name).path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, lists: str | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most :data:`MAX_BROADCAST_ROWS` rows.

    This triggers a count and expects a materialized DataFrame with narrow rows. If ``lists`` names an array column,
    each element counts as a row.
    """
    rows_to_count = df.select(F.explode_outer(lists)) if lists else df
    return F.broadcast(df) if rows_to_count.count() <= MAX_BROADCAST_ROWS else df


def unique_name() -> str:
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns."""
    struct_name = unique_name()
    return _unpack(df.withColumn(struct_name, struct_col), struct_name)


def join_results(
    df: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Add the non-key columns of ``results`` to ``df``, joining its key columns to the ``join_keys`` expressions."""
    struct_name = unique_name()
    key_aliases = {key: unique_name() for key in join_keys}
    values = F.struct(
        *[name for name in results.columns if name not in join_keys]
    ).alias(struct_name)
    right = results.select(
        values, *[F.col(key).alias(name) for key, name in key_aliases.items()]
    )
    left = df.withColumns({name: join_keys[key] for key, name in key_aliases.items()})
    return _unpack(
        left.join(right, list(key_aliases.values()), how).drop(*key_aliases.values()),
        struct_name,
    )


def _unpack(df: DataFrame, struct_name: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.col(struct_name)[name]
            for name in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)
