"""Tests for repartitioning large inputs by user before aggregation, with thresholds lowered so small inputs qualify."""

import re

import pytest
from pyspark.sql import functions as F

from ledgercast.months import HISTORY
from ledgercast.operators import features, grouping
from ledgercast.operators.cashflow import MODES, aggregate_user_months
from ledgercast.operators.features import forecast_features
from ledgercast.plans.history import (
    enriched_feed,
    enriched_history,
    feed_totals,
    lookup_labels,
    scaled_activity,
)
from ledgercast.queries import feature_tables, modelling, splits


def treat_as_large(monkeypatch, df, n_tasks, heavy_rows):
    monkeypatch.setattr(
        grouping, "_TASK_BYTES", grouping._estimate_input_bytes(df) // n_tasks + 1
    )
    monkeypatch.setattr(grouping, "_PROBED_SHARE", 1.0)
    monkeypatch.setattr(grouping, "_HEAVY_ROWS", heavy_rows)


@pytest.mark.parametrize("n_tasks", [5, 15])
def test_users_are_partitioned_evenly_and_hot_key_stays_distributed(
    spark, out, monkeypatch, n_tasks
):
    user_id_expr = "CASE WHEN id % 3 = 0 THEN 'pool' WHEN id > 10 THEN string(id % 1000) END AS user_id"
    input_df = out.write(
        "odd name 100%", spark.range(30_000, numPartitions=4).selectExpr(user_id_expr)
    )
    treat_as_large(monkeypatch, input_df, n_tasks, heavy_rows=1000)
    agg_df = grouping.aggregate_by_user(
        input_df,
        lambda df: df.groupBy("user_id", F.spark_partition_id().alias("task")).count(),
    )
    counts = agg_df.toPandas().fillna("nobody")
    hot_key = counts[counts.user_id == "pool"]
    regular_keys = counts[counts.user_id != "pool"]
    assert counts["count"].sum() == 30_000 and hot_key.task.nunique() == 4
    assert (
        len(regular_keys) == 1001
        and regular_keys.task.value_counts().max() < 1.5 * 1001 / n_tasks
    )


@pytest.mark.parametrize(
    "table_of",
    [
        pytest.param(lambda tables: scaled_activity(tables, MODES)[0], id="activity"),
        pytest.param(
            lambda tables: forecast_features(
                enriched_history(tables), lookup_labels(tables), "net", HISTORY
            ).frame,
            id="forecast features",
        ),
    ],
)
def test_repartitioning_by_user_preserves_results(odd, monkeypatch, table_of):
    expected = sorted(table_of(odd).collect())
    treat_as_large(monkeypatch, enriched_history(odd), n_tasks=9, heavy_rows=20)
    repartitioned_df = table_of(odd)
    assert sorted(repartitioned_df.collect()) == expected
    assert repartitioned_df.rdd.getNumPartitions() >= 9


@pytest.fixture
def dealt_activity_plan(odd, monkeypatch, capsys) -> str:
    treat_as_large(monkeypatch, enriched_history(odd), n_tasks=9, heavy_rows=10**9)
    monkeypatch.setattr(
        features, "materialize", lambda df: df.explain("formatted") or df.limit(0)
    )
    scaled_activity(odd, MODES)
    return capsys.readouterr().out


def test_shuffle_excludes_columns_derived_from_amount_and_date(dealt_activity_plan):
    [exchange] = re.findall(
        r"^\(\d+\) Exchange\nInput.*", dealt_activity_plan, re.MULTILINE
    )
    slot_cols = {"transaction_type_slot", "agent_slot", "mcc_explanation_slot"}
    assert set(re.findall(r"(\w+)#", exchange)) == {
        "user_id",
        "transaction_date",
        "direction",
        "amount",
        *slot_cols,
    }


def test_highly_compressed_input_is_partitioned_by_row_count(spark, out, monkeypatch):
    user_id_expr = "IF(id % 3 = 0, 'pool', string(id)) AS user_id"
    input_df = out.write(
        "rows", spark.range(30_000, numPartitions=4).selectExpr(user_id_expr)
    )
    treat_as_large(monkeypatch, input_df, n_tasks=3, heavy_rows=1000)
    monkeypatch.setattr(grouping, "_TASK_ROWS", 1000)
    agg_df = grouping.aggregate_by_user(
        input_df,
        lambda df: df.groupBy("user_id", F.spark_partition_id().alias("task")).count(),
    )
    users_per_task = agg_df.toPandas().query("user_id != 'pool'").task.value_counts()
    assert (len(users_per_task), users_per_task.sum()) == (
        20,
        20_000,
    ) and users_per_task.max() < 1200


def test_category_counts_are_aggregated_once_for_all_views(dealt_activity_plan):
    assert dealt_activity_plan.count("partial_collect_list(") == 1


def test_large_feed_is_repartitioned_by_user_and_deduplicated(odd, monkeypatch):
    month = HISTORY.following
    expected = sorted(aggregate_user_months(enriched_feed(odd, month), month).collect())
    treat_as_large(monkeypatch, odd.feed, n_tasks=9, heavy_rows=20)
    repartitioned_df = feed_totals(odd, month)
    assert expected and sorted(repartitioned_df.collect()) == expected
    assert repartitioned_df.rdd.getNumPartitions() >= 9


@pytest.mark.parametrize("n_users", [10_000, 40_000])
def test_users_per_task_stay_bounded_as_key_cardinality_grows(
    spark, out, monkeypatch, n_users
):
    input_df = out.write(
        "rows",
        spark.range(40_000, numPartitions=4).selectExpr(
            f"string(id % {n_users}) AS user_id"
        ),
    )
    treat_as_large(monkeypatch, input_df, n_tasks=3, heavy_rows=1000)
    monkeypatch.setattr(grouping, "_PROBED_SHARE", 0.1)
    monkeypatch.setattr(grouping, "_TASK_USERS", 1000)
    agg_df = grouping.aggregate_by_user(
        input_df,
        lambda df: df.groupBy("user_id", F.spark_partition_id().alias("task")).count(),
    )
    counts = agg_df.toPandas()
    assert (len(counts), counts["count"].sum()) == (n_users, 40_000)
    assert 800 < counts.task.value_counts().max() < 1200


class PlanCaptured(Exception):
    """Raised to abort a query once its aggregation plan has been captured."""


@pytest.mark.parametrize(
    "query",
    [
        feature_tables.expense_features_scaled,
        splits.training_matrix,
        feature_tables.income_features,
        feature_tables.expense_features,
        modelling.linear_regression,
        feature_tables.roll_forward_features,
    ],
)
def test_shuffle_partition_count_is_capped_for_very_large_history(
    odd, monkeypatch, capsys, query
):
    def explain_and_abort(df):
        df.explain("formatted")
        raise PlanCaptured

    treat_as_large(monkeypatch, enriched_history(odd), n_tasks=500, heavy_rows=10**9)
    monkeypatch.setattr(features, "materialize", explain_and_abort)
    with pytest.raises(PlanCaptured):
        query(odd.spark, odd.path)
    assert re.findall(
        r"hashpartitioning\(user_id#\d+, (\d+)\)", capsys.readouterr().out
    ) == ["200"]
