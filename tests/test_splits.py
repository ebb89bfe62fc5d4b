import math
from collections import Counter

import pytest

from ledgercast.operators.users import with_random_split
from ledgercast.plans.history import currency_table
from ledgercast.plans.training import Examples, store_matrices
from ledgercast.queries import splits
from tests.compare import collect_by_key


def users(spark, n_users):
    return spark.range(n_users).selectExpr("format_string('u%06d', id) AS user_id")


def collect_splits(df) -> dict[str, str]:
    return {user: row.split for user, row in collect_by_key(df, "user_id").items()}


@pytest.mark.parametrize("n_users", [0, 1, 4, 5, 13, 30_001])
def test_split_sizes_are_exact(spark, n_users):
    sizes = Counter(collect_splits(with_random_split(users(spark, n_users))).values())
    assert sizes.total() == n_users
    assert sizes["holdout"] == n_users // 5
    assert sizes["validation"] == math.ceil((n_users - n_users // 5) / 10)


def test_split_depends_only_on_users_and_seed(spark):
    users_df = users(spark, 2000)
    split = collect_splits(with_random_split(users_df))
    assert (
        collect_splits(
            with_random_split(
                users_df.orderBy("user_id", ascending=False).repartition(7)
            )
        )
        == split
    )
    assert collect_splits(with_random_split(users_df, seed=1)) != split


def test_holdout_is_uniformly_distributed_over_user_ids(spark):
    holdout_ids = [
        user
        for user, split in collect_splits(
            with_random_split(users(spark, 10_000))
        ).items()
        if split == "holdout"
    ]
    counts_by_prefix = Counter(user[:4] for user in holdout_ids)
    assert len(counts_by_prefix) == 10
    assert all(150 < count < 250 for count in counts_by_prefix.values())


def test_all_queries_hold_out_the_same_users(spark, odd):
    holdout = collect_splits(splits.holdout_split(spark, odd.path))
    with_validation = collect_splits(splits.validation_split(spark, odd.path))
    assert {
        user: split.replace("validation", "train")
        for user, split in with_validation.items()
    } == holdout
    assert collect_splits(splits.training_matrix(spark, odd.path)) == holdout


def test_store_matrices_writes_separate_splits_and_feature_names(ledger, out):
    examples = Examples.of(currency_table(ledger, "income"))
    store_matrices(examples, out)
    assert (out.read("train").count(), out.read("holdout").count()) == (4, 1)
    assert sorted(out.read("feature_names").collect()) == list(
        enumerate(examples.feature_names)
    )
