"""Filter usable transactions and enrich them from the transaction type and merchant group lookups.

The joins have no broadcast hint. Spark broadcasts a lookup if its stored size is small enough, and
otherwise falls back to a shuffle join, where adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.months import Months
from ledgercast.sources.schemas import TRANSACTION_COLUMNS

NON_CARD = "non-card"

ENRICHED_COLUMNS = (
    "user_id",
    "transaction_date",
    "month",
    "transaction_type",
    "direction",
    "agent",
    "mcc_group",
    "mcc_explanation",
    "amount",
)


def usable(transactions: DataFrame, months: Months | None = None) -> DataFrame:
    """Keep rows with a non-null user ID and date, restricted to ``months`` if given."""
    date_filter = months.condition() if months else "transaction_date IS NOT NULL"
    return transactions.filter(f"user_id IS NOT NULL AND {date_filter}")


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate feed messages. Streaming state keeps every ID because duplicates can arrive arbitrarily late."""
    if feed.isStreaming:
        return feed.dropDuplicates(["message_id"])
    # Redelivered messages are identical in every column, and deduplicating on whole rows avoids a sort.
    return feed.distinct()


def append_feed_messages(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the transaction history with the deduplicated feed messages."""
    messages = deduplicate_messages(feed)
    return transactions.select(TRANSACTION_COLUMNS).unionByName(
        messages.select(TRANSACTION_COLUMNS)
    )


def with_direction(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``direction``, which is null when the type code is null or unknown."""
    directions = types.select(F.col("type_code").alias("transaction_type"), "direction")
    return transactions.join(directions, "transaction_type", "left").select(
        *transactions.columns, "direction"
    )


def with_type_labels(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Replace the type code with its label and add ``direction`` and ``agent``. All are null for unknown codes."""
    joined = transactions.join(
        types, F.col("transaction_type") == F.col("type_code"), "left"
    )
    return joined.withColumn("transaction_type", F.col("explanation")).drop(
        "type_code", "explanation"
    )


def with_merchant_labels(transactions: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``mcc_explanation``, defaulting to 'non-card' for null or unknown groups, and fill null groups with 0."""
    labels = groups.select("mcc_group", F.col("explanation").alias("mcc_explanation"))
    return transactions.join(labels, "mcc_group", "left").fillna(
        {"mcc_group": 0, "mcc_explanation": NON_CARD}
    )


def enrich(
    transactions: DataFrame,
    types: DataFrame,
    groups: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add labels, direction, agent and calendar month to every row. Passthrough columns in ``keep`` come first."""
    labelled = with_merchant_labels(with_type_labels(transactions, types), groups)
    return labelled.withColumn("month", F.month("transaction_date")).select(
        *keep, *ENRICHED_COLUMNS
    )
