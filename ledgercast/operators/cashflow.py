"""Income, expenses and net cash flow per user and month.

These operators take valid transactions with a ``direction`` column. For a known month range they need one
shuffle: each month is a conditional sum in a single aggregation by user. This also zero-fills inactive
months, and partial aggregation reduces a high-volume account to one row per task before the shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.money import (
    TOTAL_TYPE,
    count_where,
    subtract_totals,
    total,
    total_of_cents,
    with_cents,
)
from ledgercast.functions.reshape import explode_records
from ledgercast.months import Months

DIRECTIONS = {"income": "In", "expense": "Out"}
MODES = ("income", "expense", "net")

IS_INCOME = "direction = 'In'"
IS_EXPENSE = "direction = 'Out'"
IS_FLOW = "direction IN ('In', 'Out')"

_ROW_COUNT_PREDICATES = {
    "n_in": IS_INCOME,
    "n_out": IS_EXPENSE,
    "n_other": f"({IS_FLOW}) IS NOT TRUE",
}
_IN, _OUT, _OTHER = range(3)
_UNIX_EPOCH = date(1970, 1, 1)


def check_modes(modes: Sequence[str]) -> None:
    unknown = [mode for mode in modes if mode not in MODES]
    if unknown:
        raise ValueError(f"Unknown modes {unknown}; choose from {MODES}.")


def month_columns(measure: str, months: Months) -> list[str]:
    """Return the wide-format column names for a measure, one per month, such as ``income_201602``."""
    return [f"{measure}_{period:%Y%m}" for period in months.periods]


def with_month_direction_key(transactions: DataFrame) -> DataFrame:
    """Prepare rows for the monthly aggregates, which filter on ``cell``, an integer key for month and direction.

    Dozens of compound predicates in one aggregation would push its generated code past the JVM's
    8,000-byte JIT compilation limit and make it several times slower.
    """
    direction_code = f"CASE WHEN {IS_INCOME} THEN {_IN} WHEN {IS_EXPENSE} THEN {_OUT} ELSE {_OTHER} END"
    month_start = "unix_date(trunc(transaction_date, 'month'))"
    return with_cents(transactions).withColumn(
        "cell", F.expr(f"coalesce({month_start} + {direction_code}, -1)")
    )


def _monthly_aggregates(
    measure: str, months: Months, direction_code: int, agg_fn: Callable[[str], Column]
) -> dict[str, Column]:
    keys = [(period - _UNIX_EPOCH).days + direction_code for period in months.periods]
    return {
        name: agg_fn(f"cell = {key}")
        for name, key in zip(month_columns(measure, months), keys)
    }


def monthly_sums(months: Months) -> dict[str, Column]:
    """Return aggregate expressions for each month's income and expenses, keyed by column name."""
    return _monthly_aggregates(
        "income", months, _IN, total_of_cents
    ) | _monthly_aggregates("expense", months, _OUT, total_of_cents)


def monthly_amount_counts(months: Months) -> dict[str, Column]:
    """Return ``n_income`` and ``n_expense`` aggregates counting the non-null amounts in each of :func:`monthly_sums`."""
    count_amounts = partial(count_where, column="amount")
    return _monthly_aggregates(
        "n_income", months, _IN, count_amounts
    ) | _monthly_aggregates("n_expense", months, _OUT, count_amounts)


def count_active_months(months: Months) -> Column:
    """Return an aggregate expression that counts the months with at least one row."""
    return F.expr(
        " + ".join(f"max(int({month.condition()}))" for month in months.each())
    )


def with_nets(user_months: DataFrame, months: Months) -> DataFrame:
    """Add a net column per month to a DataFrame that has the :func:`monthly_sums` columns."""
    columns = zip(*(month_columns(mode, months) for mode in MODES))
    return user_months.withColumns(
        {net: subtract_totals(income, expense) for income, expense, net in columns}
    )


def aggregate_user_months(
    transactions: DataFrame, months: Months, **aggregates: Column
) -> DataFrame:
    """Return one wide row per user with each month's income, expenses and net, plus any extra ``aggregates``."""
    columns = [
        column.alias(name)
        for name, column in (monthly_sums(months) | aggregates).items()
    ]
    return with_nets(
        with_month_direction_key(transactions).groupBy("user_id").agg(*columns), months
    )


def unpivot_by_mode(
    user_months: DataFrame, months: Months, *passthrough_cols: str
) -> DataFrame:
    """Unpivot :func:`aggregate_user_months` output to one row per user and mode, with a ``total`` column per month."""
    total_cols = month_columns("total", months)
    mode_rows = explode_records(
        {"mode": f"'{mode}'"} | dict(zip(total_cols, month_columns(mode, months)))
        for mode in MODES
    )
    return user_months.select("user_id", *passthrough_cols, mode_rows)


def pivot_by_month_direction(transactions: DataFrame, months: Months) -> DataFrame:
    """Pivot to one row per user, with monthly income and expense columns such as ``m2_in`` and ``m2_out``."""
    pivot_cols = [
        F.col(month_columns(mode, month)[0]).alias(
            f"m{month.first.month}_{direction.lower()}"
        )
        for month in months.each()
        for mode, direction in DIRECTIONS.items()
    ]
    return aggregate_user_months(transactions, months).select("user_id", *pivot_cols)


def monthly_panel(transactions: DataFrame, months: Months) -> DataFrame:
    """Return totals and row counts per user and month, including inactive months."""
    counts = {}
    for measure, direction_code in zip(_ROW_COUNT_PREDICATES, (_IN, _OUT, _OTHER)):
        counts |= _monthly_aggregates(measure, months, direction_code, count_where)
    month_rows = explode_records(
        {"period": f"DATE'{month.first}'"}
        | {
            name: month_columns(name, month)[0]
            for name in (*MODES, *_ROW_COUNT_PREDICATES)
        }
        for month in months.each()
    )
    return aggregate_user_months(transactions, months, **counts).select(
        "user_id", month_rows
    )


def _period() -> Column:
    return F.trunc("transaction_date", "month").alias("period")


def active_months(transactions: DataFrame) -> DataFrame:
    """Return one row per user and month with transactions, across all dates. Supports streaming DataFrames."""
    sums = transactions.groupBy("user_id", _period()).agg(
        total(IS_INCOME).alias("income"),
        total(IS_EXPENSE).alias("expense"),
        F.count("*").alias("n_rows"),
    )
    net = subtract_totals("income", "expense").alias("net")
    return sums.select("user_id", "period", "income", "expense", net, "n_rows")


def direction_totals(transactions: DataFrame) -> DataFrame:
    """Return the row count and total per user, month and non-null direction present in the data."""
    return (
        transactions.filter("direction IS NOT NULL")
        .groupBy("user_id", _period(), "direction")
        .agg(F.count("*").alias("n_rows"), total().alias("total"))
    )


def rolling_features(panel: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute the trailing average and warning flags for each month of a :func:`monthly_panel`.

    A flag is null if its lookback extends before the start of the panel.
    """
    mode_rows = explode_records(
        {"mode": f"'{mode}'", "total": mode} for mode in DIRECTIONS
    )
    ordered_window = Window.partitionBy("user_id", "mode").orderBy("period")
    trailing_window = ordered_window.rowsBetween(1 - window_size, 0)
    lagged = panel.select("user_id", "period", "net", mode_rows).withColumns(
        {
            "together": F.sum("total").over(trailing_window),
            "n_months": F.count("*").over(trailing_window),
            "previous": F.lag("total").over(ordered_window),
            "before_previous": F.lag("total", 2).over(ordered_window),
            "previous_net": F.lag("net").over(ordered_window),
        }
    )
    return lagged.selectExpr(
        "user_id",
        "mode",
        "period",
        "total",
        "double(together) / n_months AS avg",
        "double(total * n_months - together) / n_months AS diff_avg",
        "int(total = 0) AS one_empty_month",
        "int(total = 0) * int(previous = 0) AS two_empty_month",
        "int(total < previous) AS desc_1_month",
        "int(total < previous) * int(previous < before_previous) AS desc_2_month",
        "int(net < 0) AS one_unprofit_month",
        "int(net < 0) * int(previous_net < 0) AS two_unprofit_month",
    )


def unprofitable_streaks(panel: DataFrame, months: Months) -> DataFrame:
    """Find each maximal streak of consecutive months with a negative net in a :func:`monthly_panel`."""
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("period"))
    return (
        panel.filter("net < 0")
        .withColumn("run", F.add_months("period", -row_number))
        .groupBy("user_id", "run")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").cast("int").alias("n_months"),
            total(amount="-net").alias("shortfall"),
        )
        .withColumn("ongoing", F.col("last_period") == F.lit(months.last))
        .drop("run")
    )


def find_single_direction_users(transactions: DataFrame) -> DataFrame:
    """Find users with no income rows or no expense rows, whose history in that direction is all zeros."""
    users = transactions.groupBy("user_id").agg(
        *[
            count_where(predicate).alias(name)
            for name, predicate in _ROW_COUNT_PREDICATES.items()
        ],
        total(IS_FLOW).alias("total"),
        F.max("transaction_date").alias("last_date"),
    )
    missing = (
        F.when(F.col("n_in") > 0, "expense")
        .when(F.col("n_out") > 0, "income")
        .otherwise("both")
    )
    return users.filter("n_in = 0 OR n_out = 0").select(
        "user_id",
        missing.alias("missing"),
        *_ROW_COUNT_PREDICATES,
        "total",
        "last_date",
    )


def spend_by_category(enriched: DataFrame, months: Months) -> DataFrame:
    """Aggregate expenses by merchant category and month, with share of monthly spend and month-over-month change."""
    category_spend = (
        enriched.filter(IS_EXPENSE)
        .groupBy("mcc_explanation", _period())
        .agg(
            total().alias("expense"),
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    by_period = F.map_from_entries(
        F.collect_list(F.struct("period", F.struct("expense", "n_rows", "n_users")))
    )
    zero_filled = (
        category_spend.groupBy("mcc_explanation")
        .agg(by_period.alias("by_period"))
        .withColumn("period", F.explode(F.lit(months.periods)))
        .withColumn("cell", F.try_element_at("by_period", "period"))
        .select("mcc_explanation", "period", "cell.*")
        .fillna(0)
    )
    month_expense = F.sum("expense").over(Window.partitionBy("period"))
    previous_expense = F.lag("expense").over(
        Window.partitionBy("mcc_explanation").orderBy("period")
    )
    return zero_filled.withColumns(
        {
            "share": F.try_divide(
                F.col("expense").cast("double"), month_expense.cast("double")
            ),
            "change": (F.col("expense") - previous_expense).cast(TOTAL_TYPE),
        }
    )
