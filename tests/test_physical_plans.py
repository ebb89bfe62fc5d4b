"""Tests for the physical plan properties that determine query cost at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgercast.operators import features
from ledgercast.operators.users import join_users
from ledgercast.queries import feature_tables, loading, monthly, profiling
from ledgercast.session import materialize


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain(query) -> str:
        query(spark, small.path).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        monthly.monthly_cashflow,
        monthly.rolling_month_features,
        monthly.unprofitable_streaks,
        profiling.category_profile,
    ],
)
def test_per_user_tables_use_one_scan_and_one_shuffle_of_partial_aggregates(
    plan_of, query
):
    plan = plan_of(query)
    operators = parse_operators(plan)
    assert plan.count("bank_transactions.parquet") == 1
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert {op for op in operators if "Join" in op or "Python" in op} == {
        "BroadcastHashJoin"
    }
    assert "GreaterThanOrEqual(transaction_date,2016-02-01)" in plan
    assert "dataset_user" not in plan


FEATURE_QUERIES = [
    feature_tables.income_features,
    feature_tables.expense_features_scaled,
    feature_tables.net_features,
]


@pytest.mark.parametrize("query", FEATURE_QUERIES)
def test_feature_tables_prune_scan_and_shuffle_only_partial_aggregates(
    plan_of, monkeypatch, query
):
    monkeypatch.setattr(features, "materialize", lambda df: df)
    plan = plan_of(query)
    operators = parse_operators(plan)
    assert plan.count("bank_transactions.parquet") == 1
    assert {
        prev_op for prev_op, op in zip(operators, operators[1:]) if op == "Exchange"
    } == {"HashAggregate"}
    assert {op for op in operators if "Join" in op or "Python" in op} == {
        "BroadcastHashJoin"
    }
    assert "GreaterThanOrEqual(transaction_date,2016-02-01)" in plan
    assert "dataset_user" not in plan


def test_aggregates_for_unused_months_are_pruned(plan_of):
    july_epoch_day = (date(2016, 7, 1) - date(1970, 1, 1)).days
    aggregated_cells = re.findall(
        r"partial_sum\(\S+ FILTER \(WHERE \(cell\S+ = (\d+)",
        plan_of(monthly.creditworthiness_labels),
    )
    assert set(map(int, aggregated_cells)) == {july_epoch_day, july_epoch_day + 1}


def test_skewed_join_keeps_hot_key_distributed_across_tasks(spark):
    input_df = spark.range(30_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 'pool', string(id % 5000)) AS user_id", "id"
    )
    users_df = materialize(input_df.groupBy("user_id").count()).filter("user_id <> '7'")
    joined_rows = (
        join_users(input_df.hint("merge"), users_df, "count")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in joined_rows) == sorted(
        input_df.join(users_df, "user_id").collect()
    )
    assert len({row.task for row in joined_rows if row.user_id == "pool"}) == 4


def test_amount_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(profiling.filter_small_amounts)
    assert "LessThanOrEqual(amount,100.00)" in plan
    assert "Exchange" not in parse_operators(plan)


def test_export_lines_are_parsed_once_without_python_udfs_or_shuffle(plan_of):
    plan = plan_of(loading.csv_rejected_lines)
    assert plan.count("regexp_extract_all") == 1
    assert not any("Python" in op or "Exchange" in op for op in parse_operators(plan))
