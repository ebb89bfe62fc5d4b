"""Running totals, row numbers and exact quantiles for groups that are too large for one task.

A window function sorts each group in a single task. These functions range-partition each group, sum the
partitions in parallel, and combine only one subtotal per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.session import materialize


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], value: Column
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value``, and ``overall``, the group total.

    ``value`` must not be null, and ``order_by`` must uniquely order the rows within each group.
    """
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    repartitioned = df.repartitionByRange(*keys, *order_by)
    materialized = materialize(
        repartitioned.withColumns({"_range": F.spark_partition_id(), "_value": value})
    )

    # Each partition of a group gets an offset row holding the sum of the preceding partitions.
    # These windows process one row per range partition, regardless of group size.
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        materialized.groupBy(*keys, "_range")
        .agg(F.sum("_value").alias("_value"))
        .withColumns(
            {
                "_value": F.sum("_value").over(preceding_window),
                "_overall": F.sum("_value").over(full_window),
            }
        )
    )

    is_data_row = F.isnull("_overall")
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(is_data_row, *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
        )
        .withColumns(
            {
                "running": F.sum("_value").over(running_window),
                "overall": F.max("_overall").over(running_window),
            }
        )
        .filter(is_data_row)
        .select(*df.columns, "running", "overall")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the one-based row number within each group, and ``overall``, the group size."""
    return with_running_total(df, keys, order_by, F.lit(1)).withColumnRenamed(
        "running", "position"
    )


def cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the running total of ``n_rows`` to a frequency table with one row per group and distinct value."""
    return with_running_total(counts, keys, [value_col], F.col("n_rows"))


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate over :func:`cumulative_counts` output for the exact, linearly interpolated quantile."""
    fractional_rank = (F.col("overall") - 1) * probability
    lower = F.min(F.when(F.col("running") > F.floor(fractional_rank), F.col(value_col)))
    upper = F.min(F.when(F.col("running") > F.ceil(fractional_rank), F.col(value_col)))
    return lower + (upper - lower) * F.max(fractional_rank - F.floor(fractional_rank))
