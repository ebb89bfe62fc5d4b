import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercast.operators.ordering import (
    cumulative_counts,
    quantile,
    with_running_total,
)
from ledgercast.sources.tables import small_table
from tests.compare import assert_rows


def test_running_total_for_group_spanning_multiple_range_partitions(spark):
    rng = random.Random(1)
    groups = {
        "hot": [rng.randint(-9, 9) for _ in range(900)],
        "one": [4],
        "": [1, -1, 0],
    }
    rows = [
        (key, step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    input_df = small_table(
        spark, rng.sample(rows, len(rows)), "key string, step int, value int"
    ).repartition(3)
    assert_rows(
        with_running_total(input_df, ["key"], ["step"], F.col("value")),
        [
            (key, step, value, running_total, sum(values))
            for key, values in groups.items()
            for step, (value, running_total) in enumerate(
                zip(values, accumulate(values))
            )
        ],
    )


def test_running_total_distributes_hot_key_evenly_across_tasks(spark):
    totals_df = with_running_total(
        spark.range(40_000).withColumn("key", F.lit("hot")),
        ["key"],
        ["id"],
        F.col("id"),
    )
    rows_per_task = (
        totals_df.groupBy(F.spark_partition_id()).agg(F.count("running")).collect()
    )
    assert max(n_rows for _, n_rows in rows_per_task) < 40_000 / 3


@pytest.mark.parametrize(
    "values",
    [[3.0], [1.0, 2.0, 3.0, 4.0], [5.0] * 700 + [x / 7 for x in range(-150, 151)]],
)
def test_quantiles_are_exact(spark, values):
    counts_df = (
        small_table(spark, [[value] for value in values], "value double")
        .groupBy("value")
        .count()
    )
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    actual_df = cumulative_counts(counts_df.toDF("value", "n_rows"), [], "value").agg(
        *[quantile("value", p) for p in probabilities]
    )
    assert list(actual_df.first()) == pytest.approx(np.quantile(values, probabilities))
