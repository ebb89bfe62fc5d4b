import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercast.llm import mixing, queries, splitting_tree
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, split_words

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def brute_force_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sources
            if s not in capped and weights[s] * scale > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * scale)
                for source in sources
            }
        capped |= newly_capped


def test_samples_follow_hypergeometric_distribution(spark):
    sample = splitting_tree.sample_hypergeometric(
        *[F.lit(n).cast("bigint") for n in (20, 14, 9)], F.col("id")
    )
    frequencies = {
        k: n / 40_000
        for k, n in spark.range(40_000)
        .select(sample.alias("k"))
        .groupBy("k")
        .count()
        .collect()
    }
    expected = {
        k: math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        for k in range(3, 10)
    }
    assert frequencies == pytest.approx(expected, abs=0.008)


def test_splitting_tree_assigns_each_block_once_like_random_permutation(spark):
    quotas = [(1, 30_000), (2, 9_999), (3, 1)]
    assignments = splitting_tree.assign_blocks_to_shards(
        table(spark, quotas, "source_id int, quota bigint"), 397
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source, quota in quotas for block in range(quota)
    ]
    assert set(Counter(row.shard for row in assignments).values()) == {100, 101}
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_id == 1]
    )
    assert len(
        first_source_counts
    ) == 397 and first_source_counts.var() == pytest.approx(100 * 0.75 * 0.25, rel=0.25)


def test_edge_case_rows_and_skewed_source(spark):
    sources = ["hot", "hot", "hot", "a", "B", "é", "", None]
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 90), sources[doc_id % 8])
        for doc_id in range(400)
    ] + [(400, generate_text(1, 9000), "hot")]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        rows[3],
        rows[3],
        (5, "same id", "a"),
        (500, None, "silent"),
    ]
    docs = table(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{DOCS_SCHEMA}, size string, shard string",
    )
    settings = mixing.MixSettings(block_words=100, shard_blocks=50)
    mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs), settings)

    sizes = Counter()
    sampled_sizes = Counter()
    mixed_rows = mix.apply(docs).collect()
    for totals, records in ((sizes, rows), (sampled_sizes, mixed_rows)):
        for _, text, source, *_ in records:
            totals[source] += len(split_words(text))
    targets = brute_force_targets(sizes)
    assert dict(mix.targets.select("source", "target").collect()) == pytest.approx(
        targets
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) < 10 for source in sources[3:]
    )
    assert abs(sampled_sizes["hot"] - targets["hot"]) < 4500
    assert all(
        n <= 2 * rows.count(row)
        for row, n in Counter(row[:3] for row in mixed_rows).items()
    )
    assert {row.size for row in mixed_rows} == {"x"} and len(
        {row.shard for row in mixed_rows}
    ) == 9
    assert tuple(mix.report().agg(F.count("*"), F.sum("taken")).first()) == (
        len(rows),
        sum(sampled_sizes.values()),
    )

    repartitioned_mix = mixing.plan_mix(
        docs.repartition(7), mixing.cyclic_weights(docs), settings
    )
    assert sorted(repartitioned_mix.places.collect()) == sorted(mix.places.collect())


def test_source_without_weight_is_excluded(spark):
    docs = table(
        spark, [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", "z")], DOCS_SCHEMA
    )
    weights = table(
        spark,
        [("x", 1.0), ("y", None), ("absent", 9.0)],
        "source string, weight double",
    )
    assert [
        row.doc_id for row in mixing.plan_mix(docs, weights).apply(docs).collect()
    ] == [1, 1]


def test_empty_input(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    assert mix.apply(docs).collect() == mix.report().collect() == []


def test_source_mix_query(spark, medium):
    rows = (
        queries.source_mix(spark, medium.path)
        .join(queries.read_table(spark, medium.path, "documents"), "doc_id")
        .collect()
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len(split_words(row.text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(
        brute_force_targets(sizes)
    )
    assert sampled_sizes == pytest.approx(brute_force_targets(sizes), rel=0.03)
