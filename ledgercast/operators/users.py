"""User-level tables and exact, deterministic train/validation/holdout splits."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.operators.ordering import with_position

SEED = 42
HOLDOUT_ONE_IN = 5
VALIDATION_ONE_IN = 10
TAIL_ONE_IN = 5

_SKEW_THRESHOLD_ONE_IN = 1000

# The top 12 bits of a user's hash select one of 4096 equally likely buckets.
_BUCKET_SHIFT = 64 - 12


def user_spine(transactions: DataFrame) -> DataFrame:
    """Return one row per user with their transaction count and date range."""
    return transactions.groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def with_user_count(users: DataFrame) -> DataFrame:
    """Add the total row count to every row as ``n_users``."""
    return users.withColumn("n_users", users.agg(F.count("*")).scalar())


def join_users(df: DataFrame, users: DataFrame, count_col: str) -> DataFrame:
    """Join ``df`` to a table with one row per user, handling skewed join keys.

    ``count_col`` is the column of ``users`` that holds each user's row count in ``df``. Users with at
    least 0.1% of the rows would skew a shuffle. There are at most 1,000 of them, so they are broadcast instead.
    """
    is_skewed = (F.col(count_col) > 0) & (
        F.col(count_col) * _SKEW_THRESHOLD_ONE_IN
        >= users.agg(F.sum(count_col)).scalar()
    )
    skewed_users = F.broadcast(users.filter(is_skewed))
    non_skewed_df = df.join(skewed_users, "user_id", "left_anti")
    return df.join(skewed_users, "user_id").unionByName(
        non_skewed_df.join(users, "user_id")
    )


class _RandomUserOrder:
    """A pseudorandom ordering of users that depends only on their IDs and a seed.

    Avoids a global sort: bucket sizes identify the hash bucket that contains a given rank, and only
    that bucket is sorted.
    """

    def __init__(self, users: DataFrame, seed: int):
        self._draw = F.xxhash64(F.lit(seed), "user_id")
        self._tickets = users.select(
            "user_id",
            self._draw.alias("draw"),
            F.shiftright(self._draw, _BUCKET_SHIFT).alias("bucket"),
        )
        self._bucket_sizes = sorted(self._tickets.groupBy("bucket").count().collect())
        self.size = sum(size for _, size in self._bucket_sizes)

    def _locate(self, rank: int) -> tuple[int, int]:
        """Map a global rank to its bucket and its rank within that bucket. Both ranks are 1-based."""
        end_ranks = accumulate(size for _, size in self._bucket_sizes)
        return next(
            (bucket, rank - end + size)
            for (bucket, size), end in zip(self._bucket_sizes, end_ranks)
            if rank <= end
        )

    def among_first(self, counts: Sequence[int]) -> list[Column]:
        """For each count N, return a predicate on ``user_id`` that matches exactly the first N users."""
        cutoffs = {count: self._locate(count) for count in counts if count}
        rank_in_bucket = F.row_number().over(
            Window.partitionBy("bucket").orderBy("draw", "user_id")
        )
        candidates = (
            self._tickets.filter(
                F.col("bucket").isin([bucket for bucket, _ in cutoffs.values()])
            )
            .withColumn("place", rank_in_bucket)
            .filter(F.col("place").isin([rank for _, rank in cutoffs.values()]))
        )
        predicates = {
            (boundary.bucket, boundary.place): (self._draw < boundary.draw)
            | ((self._draw == boundary.draw) & (F.col("user_id") <= boundary.user_id))
            for boundary in candidates.collect()
        }
        return [
            predicates[cutoffs[count]] if count else F.lit(False) for count in counts
        ]


def with_random_split(users: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split`` to a table with one row per user. The input is scanned three times, so materialize it first.

    Assigns 20% of users (rounded down) to 'holdout', 10% of the remainder (rounded up) to
    'validation', and the rest to 'train'. The split is deterministic for the same users and seed.
    """
    user_order = _RandomUserOrder(users, seed)
    n_holdout = user_order.size // HOLDOUT_ONE_IN
    n_validation = -(-(user_order.size - n_holdout) // VALIDATION_ONE_IN)
    is_holdout, is_holdout_or_validation = user_order.among_first(
        [n_holdout, n_holdout + n_validation]
    )
    split = (
        F.when(is_holdout, "holdout")
        .when(is_holdout_or_validation, "validation")
        .otherwise("train")
    )
    return users.withColumn("split", split)


def merge_validation_into_train(users: DataFrame) -> DataFrame:
    """Relabel the 'validation' split as 'train'."""
    return users.replace("validation", "train", subset="split")


def with_tail_split(users: DataFrame) -> DataFrame:
    """Add ``position`` (ordered by ``user_id``) and ``split``, with the last 20% (rounded up) as 'validation'."""
    is_train = F.col("position") * TAIL_ONE_IN <= F.col("overall") * (TAIL_ONE_IN - 1)
    split = F.when(is_train, "train").otherwise("validation")
    return (
        with_position(users, [], ["user_id"]).withColumn("split", split).drop("overall")
    )
