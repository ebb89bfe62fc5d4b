"""Mix sources to target weights and assign them to shuffled shards, using only built-in functions.

Each source's documents are randomly ordered and repeated until they reach its target word count. This stream is split
into blocks of equal word count, a splitting tree assigns the blocks to shards (:mod:`.splitting_tree`), and each shard
is shuffled independently. Planning uses only document sizes; the texts are not moved until the plan is applied.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.frames import (
    WORD_PATTERN,
    join_results,
    broadcast_if_small,
    identity,
    materialize,
    text_or_empty,
)
from ledgercast.llm.splitting_tree import assign_blocks_to_shards
from ledgercast.operators.ordering import with_running_total


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total`` times the corpus word count, with at most ``max_repeats`` copies per document."""

    total: float = 1.5
    max_repeats: int = 2
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Document ``sizes``, per-source ``targets``, and the shard and position of each sampled copy (``places``)."""

    sizes: DataFrame
    targets: DataFrame
    places: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``shards``."""
        shards_by_doc = self.places.groupBy("id", "variant").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        doc_stats = _with_target(self.sizes, self.targets).join(
            shards_by_doc, ["id", "variant"], "left"
        )
        doc_stats = doc_stats.withColumn(
            "shards", F.coalesce("shards", F.array())
        ).withColumn("row", F.explode(F.sequence(F.lit(1), "count")))
        return doc_stats.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(shards) AS taken",
            "shards",
        )

    def apply(
        self, docs: DataFrame, shard_col: str = "shard", position_col: str = "position"
    ) -> DataFrame:
        """Return one row per sampled copy with its shard and position, partitioned by shard and sorted by both."""
        assignments = broadcast_if_small(self.places).toDF(
            "id", "variant", shard_col, position_col
        )
        return (
            join_results(docs, assignments, _document_keys(), "inner")
            .repartition(shard_col)
            .sortWithinPartitions(shard_col, position_col)
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, with sources in code point order and null last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        cycle
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit([float(weight) for weight in cycle])[index])
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of whole documents from a ``weight`` per ``source``. The plan is deterministic.

    Null is treated as a source of its own. Sources without a positive weight and texts without words are excluded.
    Rows with the same id, source and text are sampled together, even if the id is null.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sizes = docs.groupBy(
        *[key.alias(name) for name, key in _document_keys().items()],
        "doc_id",
        "source",
        word_count
    ).count()
    sizes = materialize(sizes, "sizes")
    targets = materialize(_allocate_targets(sizes, weights, settings), "targets")

    quotas = targets.select(
        "source_id", F.ceil(F.col("target") / settings.block_words).alias("quota")
    ).filter("quota > 0")
    n_shards = math.ceil(
        (quotas.agg(F.sum("quota")).first()[0] or 1) / settings.shard_blocks
    )
    copies = _draw(sizes, targets, settings.seed).withColumn(
        "block", F.floor(F.col("offset") / settings.block_words)
    )
    sharded = copies.join(
        assign_blocks_to_shards(quotas, n_shards, settings.seed), ["source_id", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), "source_id", "offset"), "id", "variant"
    )
    assignments = sharded.select(
        "id",
        "variant",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
    )
    return MixPlan(sizes, targets, materialize(assignments, "places"))


def _document_keys() -> dict[str, Column]:
    return identity(text_or_empty(), F.col("source"), F.isnull("source"))


def _with_target(df: DataFrame, targets: DataFrame) -> DataFrame:
    target_lookup = broadcast_if_small(targets).withColumnRenamed("source", "name")
    return df.join(target_lookup, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    The unpartitioned windows process only one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources = sources.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    ).groupBy("source")
    sources = sources.agg(
        F.max("source_size").alias("source_size"),
        F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
    )
    weight = F.col("weight")
    cap = F.when(weight > 0, settings.max_repeats * F.col("source_size")).otherwise(0)

    # Water-filling: sources reach their caps in this order. If all preceding sources were capped, the rest would get
    # `level` words per unit of weight; the maximum level gives the final allocation.
    running_window = Window.orderBy(F.try_divide(cap, weight), "source").rowsBetween(
        Window.unboundedPreceding, 0
    )
    global_window = Window.partitionBy()
    remaining_words = settings.total * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.filter("source_size IS NOT NULL").withColumns(
        {
            "level": F.try_divide(remaining_words, remaining_weight),
            "source_id": F.row_number().over(running_window),
        }
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(global_window))
    return levels.select("source", "source_id", "source_size", target.alias("target"))


def _draw(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled copy, with its word ``offset`` in its source's stream.

    After the full passes, a partial pass takes documents while they fit the target. The document closest in size
    to the remaining gap is then added, if it brings the total closer to the target.
    """
    docs = _with_target(sizes.filter("size > 0"), targets).selectExpr(
        "id",
        "variant",
        "source_id",
        "source_size",
        "size * count AS words",
        "floor(target / source_size) AS passes",
        "target - passes * source_size AS rest",
    )
    docs = docs.withColumn("lot", F.xxhash64(F.lit(seed), "id", "variant"))
    ordered_docs = with_running_total(
        docs, ["source_id"], ["lot", "id", "variant"], F.col("words")
    )
    ordered_docs = materialize(
        ordered_docs.withColumn("before", F.col("running") - F.col("words")), "line-up"
    )

    sampled = ordered_docs.withColumn(
        "n", F.expr("passes + if(running <= rest, 1, 0)")
    ).filter("n > 0")
    sampled = sampled.withColumn(
        "offset",
        F.explode(
            F.expr("sequence(before, before + (n - 1) * source_size, source_size)")
        ),
    )

    gaps = ordered_docs.filter("before < rest AND rest < running")
    gaps = materialize(
        gaps.selectExpr(
            "source_id",
            "rest - before AS gap",
            "passes * source_size + before AS offset",
        ),
        "gaps",
    )
    candidates = (
        ordered_docs.filter("running > rest")
        .join(broadcast_if_small(gaps), "source_id")
        .filter("abs(words - gap) < gap")
    )
    best_fits = candidates.groupBy("source_id", "offset").agg(
        F.expr("min(struct(abs(words - gap), id, variant)) AS best")
    )
    best_fits = best_fits.select("source_id", "offset", "best.id", "best.variant")
    return sampled.select(best_fits.columns).union(best_fits)
