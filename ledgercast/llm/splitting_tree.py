"""Assign blocks from multiple sources to shards as a global random shuffle would, without shuffling the blocks.

Each node of the splitting tree is a range of shards with a quota of blocks from each source. One multivariate
hypergeometric draw allocates blocks to the left half of its shards, and the remainder goes to the right half.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import let, make_struct

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = 2**61 - 1
# Values more than this many standard deviations from the mean have negligible probability at double precision.
_REACH = 9
_LEVELS_PER_STAGE = 6


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement. Deterministic given ``seed``.

    Uses single-pass weighted reservoir sampling: each value's weight is derived from the previous one, and the value
    is selected with probability equal to its share of the running total.
    """
    success_rate = successes / F.greatest(population, F.lit(1))
    sample_fraction = draws / F.greatest(population, F.lit(1))
    max_deviation = _REACH * (
        F.sqrt(draws * success_rate * (1 - success_rate) * (1 - sample_fraction)) + 1
    )
    low = F.greatest(
        F.lit(0),
        draws - population + successes,
        F.floor(draws * success_rate - max_deviation),
    )
    high = F.least(draws, successes, F.ceil(draws * success_rate + max_deviation))

    def update_reservoir(state: Column, k: Column) -> Column:
        weight = (
            state.weight
            * (successes - k + 1)
            / k
            * (draws - k + 1)
            / (population - successes - draws + k)
        )
        is_selected = (F.xxhash64(seed, k) / 2.0**64 + 0.5) * (
            state.total + weight
        ) < weight
        return make_struct(
            weight=weight,
            total=state.total + weight,
            value=F.when(is_selected, k).otherwise(state.value),
        )

    def sample_value(values: Column) -> Column:
        initial_state = make_struct(
            weight=F.lit(1.0), total=F.lit(1.0), value=values[0]
        )
        return F.aggregate(
            F.slice(values, 2, F.size(values)), initial_state, update_reservoir
        ).value

    return let(F.sequence(low, high), sample_value)


def assign_blocks_to_shards(
    quotas: DataFrame, n_shards: int, seed: int = 0
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` in ``[0, quota)`` per ``source_id``. Shard sizes differ by at most one block."""
    allocation = make_struct(
        source_id=F.col("source_id"),
        quota=F.col("quota"),
        first=F.lit(0).cast("bigint"),
        n=F.col("quota"),
    )
    nodes = quotas.agg(
        F.sort_array(F.collect_list(allocation)).alias("parts"),
        F.sum("quota").alias("total"),
    )
    nodes = nodes.withColumns({"shard": F.lit(0), "n_shards": F.lit(n_shards)})
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(_split_node(seed))).filter("n_shards > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "shard",
            )

    # The leaves hold disjoint ranges of each source's slots; a permutation maps slots to block indices.
    leaves = nodes.select("shard", F.inline("parts")).filter("n > 0")
    slots = leaves.withColumn(
        "slot", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1))
    )
    block = (F.col("slot").cast("decimal(18)") * _STRIDE + seed % _STRIDE) % F.col(
        "quota"
    )
    return slots.select("source_id", block.cast("bigint").alias("block"), "shard")


def _split_node(seed: int) -> Column:
    shard = F.col("shard")
    n_shards = F.col("n_shards")
    total = F.col("total")
    n_left = (n_shards / 2).cast("int")
    left_total = F.call_function("div", total * n_left, n_shards)

    def sample_left_count(state: Column, allocation: Column) -> Column:
        def update_state(n_drawn: Column) -> Column:
            return make_struct(
                population=state.population - allocation.n,
                draws=state.draws - n_drawn,
                won=F.array_append(state.won, n_drawn),
            )

        draw_seed = F.xxhash64(F.lit(seed), shard, n_shards, allocation.source_id)
        return let(
            sample_hypergeometric(
                state.population, allocation.n, state.draws, draw_seed
            ),
            update_state,
        )

    def build_children(left_counts: Column) -> Column:
        left = F.zip_with(
            "parts", left_counts, lambda allocation, n: allocation.withField("n", n)
        )
        right = F.zip_with(
            "parts",
            left_counts,
            lambda allocation, n: allocation.withField(
                "first", allocation.first + n
            ).withField("n", allocation.n - n),
        )
        return F.array(
            make_struct(parts=left, total=left_total, shard=shard, n_shards=n_left),
            make_struct(
                parts=right,
                total=total - left_total,
                shard=shard + n_left,
                n_shards=n_shards - n_left,
            ),
        )

    initial_state = make_struct(
        population=total, draws=left_total, won=F.array().cast("array<bigint>")
    )
    return let(
        F.aggregate("parts", initial_state, sample_left_count).won, build_children
    )
