"""Per-user feature tables for the three modes: income, expense and net.

There are two kinds:

* **Currency** features are unscaled monthly totals. Categories are counted over the history months only,
  which prevents leakage from the target month.
* **Scaled** features are sums of standardized transactions. Categories are summed over all months, and
  ``in_out`` is expenses minus income. A sum of ``n`` z-scores is ``(total - n * mean) / std``, so these
  features are derived from raw sums and counts without one-hot encoding individual transactions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.moments import Moments, power_sums_of_cents, snap_to_zero_sql
from ledgercast.functions.money import AVERAGE_TYPE, average, count_where
from ledgercast.months import Months
from ledgercast.operators import cashflow
from ledgercast.operators.cashflow import DIRECTIONS, month_columns
from ledgercast.operators.encoding import Scaler, Vocabulary
from ledgercast.operators.grouping import aggregate_by_user
from ledgercast.session import materialize

# Non-additive measures and their aggregate functions. All other measures are summed.
_DATE_RANGE_AGGREGATES = {"first_date": "min", "last_date": "max"}


@dataclass(frozen=True)
class FeatureTable:
    """One row per user: ``history`` columns, an optional ``label``, a category array and derived features."""

    frame: DataFrame
    history: Sequence[str]
    label: str | None
    categories: str
    n_categories: int

    @property
    def derived(self) -> list[str]:
        """Names of the derived feature columns, which follow the category array."""
        columns = self.frame.columns
        return columns[columns.index(self.categories) + 1 :]

    @property
    def feature_names(self) -> list[str]:
        """Feature names in vector order."""
        return [
            *self.history,
            *(f"category_{slot}" for slot in range(self.n_categories)),
            *self.derived,
        ]

    def with_vectors(self) -> DataFrame:
        """Add a ``features`` column that assembles all features, in order, into an array of doubles."""
        array_exprs = [
            f"array({', '.join(self.history)})",
            self.categories,
            f"array({', '.join(self.derived)})",
        ]
        features_sql = ", ".join(
            f"CAST({expr} AS array<double>)" for expr in array_exprs
        )
        return self.frame.withColumn("features", F.expr(f"concat({features_sql})"))

    def examples(self) -> DataFrame:
        """Return training examples with the columns ``user_id``, ``features`` and ``label``."""
        return self.with_vectors().selectExpr(
            "user_id", "features", f"double({self.label}) AS label"
        )


@dataclass(frozen=True)
class FeatureView:
    """The mode and month range that select the transactions for a feature table's category counts."""

    mode: str
    months: Months

    def __post_init__(self) -> None:
        cashflow.check_modes([self.mode])
        if not 3 <= self.months.length <= 11:
            raise ValueError(
                "Features need 3 to 11 months: flags look back two, and names are month numbers."
            )

    @property
    def name(self) -> str:
        return f"{self.mode}_{self.months.first:%Y%m}_{self.months.length}"

    def condition(self) -> str:
        direction_filter = (
            f"direction = '{DIRECTIONS[self.mode]}'"
            if self.mode in DIRECTIONS
            else "true"
        )
        return f"{direction_filter} AND {self.months.condition()}"


def _aggregate_user_activity(
    enriched: DataFrame,
    vocabulary: Vocabulary,
    count_filters: Mapping[str, str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``measures`` together with the category counts for each SQL filter, returning one row per user.

    Multiple filters share one set of counters: rows are first grouped by the filters they match, which leaves
    a few rows per user. Month/direction keys and cents are derived at aggregation time to reduce shuffle size.
    """
    measure_exprs = [column.alias(name) for name, column in measures.items()]
    if len(conditions := set(count_filters.values())) == 1:
        count_exprs = [vocabulary.counts().alias(name) for name in count_filters]
        indexed = vocabulary.with_slots(enriched, where=conditions.pop())
        return aggregate_by_user(
            indexed,
            lambda df: cashflow.with_month_direction_key(df)
            .groupBy("user_id")
            .agg(*measure_exprs, *count_exprs),
        )

    filter_flags = [
        F.expr(condition).alias(name) for name, condition in count_filters.items()
    ]
    # Share one collect_list across filters so a task buffers a user's counters once, however many filters match.
    partials_sql = f"collect_list(struct(counts, {', '.join(count_filters)}))"
    count_exprs = [
        F.expr(
            f"aggregate(filter({partials_sql}, part -> part.{name}), array_repeat(0L, {len(vocabulary)}),"
            f" (so_far, part) -> zip_with(so_far, part.counts, (a, b) -> a + b)) AS {name}"
        )
        for name in count_filters
    ]

    def compute_partials(df: DataFrame) -> DataFrame:
        return (
            cashflow.with_month_direction_key(df)
            .groupBy("user_id", *filter_flags)
            .agg(*measure_exprs, vocabulary.counts().alias("counts"))
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        dtypes = dict(partials.dtypes)
        merge_exprs = [
            F.expr(
                f"CAST({_DATE_RANGE_AGGREGATES.get(name, 'sum')}({name}) AS {dtypes[name]}) AS {name}"
            )
            for name in measures
        ]
        return partials.groupBy("user_id").agg(*merge_exprs, *count_exprs)

    return aggregate_by_user(
        vocabulary.with_slots(enriched), compute_partials, merge_partials
    )


def _fit_user_activity(
    enriched: DataFrame,
    labels: Vocabulary,
    months: Months,
    views: Sequence[FeatureView],
    measures: Mapping[str, Column],
) -> tuple[DataFrame, Vocabulary]:
    """Materialize per-user counts for all ``labels``, then prune the counts and vocabulary to observed categories."""
    count_filters = {view.name: view.condition() for view in views} | {
        "all_counts": f"true AND {months.condition()}"
    }
    activity = materialize(
        _aggregate_user_activity(enriched, labels, count_filters, measures)
    )
    counts = activity.selectExpr(
        *(f"sum(all_counts[{slot}])" for slot in range(len(labels)))
    ).first()

    def select_observed_slots(name: str) -> Column:
        slots_sql = ", ".join(
            f"{name}[{slot}]" for slot, count in enumerate(counts) if count
        )
        return F.expr(f"CAST(array({slots_sql}) AS array<bigint>)")

    pruned = activity.withColumns(
        {view.name: select_observed_slots(view.name) for view in views}
    )
    return pruned.drop("all_counts"), labels.counted(counts)


def _trend_flags(totals: Sequence[str]) -> list[str]:
    third_last, second_last, last = totals[-3:]
    return [
        f"int({last} = 0) AS one_empty_month",
        f"int({last} = 0 AND {second_last} = 0) AS two_empty_month",
        f"int({last} < {second_last}) AS desc_1_month",
        f"int({last} < {second_last} AND {second_last} < {third_last}) AS desc_2_month",
    ]


def _balance_flags(balances: Sequence[str]) -> list[str]:
    second_last, last = balances[-2:]
    return [
        f"int({last} < 0) AS one_unprofit_month",
        f"int({last} < 0 AND {second_last} < 0) AS two_unprofit_month",
    ]


def _monthly_column_names(prefix: str, months: Months) -> list[str]:
    return [f"{prefix}{period.month}" for period in months.periods]


def _total_column_names(mode: str, months: Months) -> list[str]:
    return _monthly_column_names("m" if mode in DIRECTIONS else "net_", months)


def _alias_expressions(expressions: Sequence[str], names: Sequence[str]) -> list[str]:
    return [
        f"{expression} AS {name}"
        for expression, name in zip(expressions, names, strict=True)
    ]


def _build_currency_table(
    activity: DataFrame, view: FeatureView, has_label: bool, n_categories: int
) -> FeatureTable:
    history = view.months
    output_months = history.extended(1) if has_label else history
    names = _total_column_names(view.mode, output_months)
    columns = [
        *_alias_expressions(month_columns(view.mode, output_months), names),
        f"{view.name} AS category_counts",
    ]
    if view.mode in DIRECTIONS:
        totals = month_columns(view.mode, history)
        nets = month_columns("net", history)
        activity = activity.withColumn("avg", average(totals))
        columns += [
            "avg",
            *_trend_flags(totals),
            *_alias_expressions(
                [f"CAST({total} - avg AS {AVERAGE_TYPE})" for total in totals],
                _monthly_column_names("diff_avg_", history),
            ),
            *_alias_expressions(nets, _monthly_column_names("in_out_", history)),
            *_balance_flags(nets),
        ]
    features_df = activity.selectExpr("user_id", *columns)
    label = names[-1] if has_label else None
    return FeatureTable(
        features_df, names[: history.length], label, "category_counts", n_categories
    )


def currency_features(
    enriched: DataFrame,
    vocabulary: Vocabulary,
    months: Months,
    views: Sequence[FeatureView],
) -> dict[FeatureView, FeatureTable]:
    """Build a currency feature table for each view, with one row per user in ``enriched``.

    ``enriched`` holds the usable rows for ``months``, and each view's months are its history window. If the window
    ends before ``months`` does, the next month is the label. Otherwise the table is unlabelled, for forecasting.
    """
    count_filters = {view.name: view.condition() for view in views}
    activity = _aggregate_user_activity(
        enriched, vocabulary, count_filters, cashflow.monthly_sums(months)
    )
    return _build_currency_tables(
        materialize(activity) if len(views) > 1 else activity, vocabulary, months, views
    )


def fit_currency_features(
    enriched: DataFrame,
    labels: Vocabulary,
    months: Months,
    views: Sequence[FeatureView],
) -> tuple[dict[FeatureView, FeatureTable], Vocabulary]:
    """Build :func:`currency_features` and fit their vocabulary of observed ``labels`` from the same aggregation."""
    activity, vocabulary = _fit_user_activity(
        enriched, labels, months, views, cashflow.monthly_sums(months)
    )
    return _build_currency_tables(activity, vocabulary, months, views), vocabulary


def _build_currency_tables(
    activity: DataFrame,
    vocabulary: Vocabulary,
    months: Months,
    views: Sequence[FeatureView],
) -> dict[FeatureView, FeatureTable]:
    activity = cashflow.with_nets(activity, months)
    return {
        view: _build_currency_table(
            activity, view, view.months.last < months.last, len(vocabulary)
        )
        for view in views
    }


def forecast_features(
    enriched: DataFrame, vocabulary: Vocabulary, mode: str, history: Months
) -> FeatureTable:
    """Build the currency features used to forecast the month after ``history`` for every user in ``enriched``."""
    view = FeatureView(mode, history)
    return currency_features(enriched, vocabulary, history, [view])[view]


def _center_monthly_totals(
    activity: DataFrame, amount: Moments, months: Months
) -> DataFrame:
    """Replace each monthly total with ``amount.n`` times the sum of its mean-centered amounts.

    The results are exact decimals with the same signs and ordering as the scaled sums, so flags avoid rounding error.
    """
    centered_totals = {
        total: F.expr(f"{total} * {amount.n}BD - {count} * {amount.total:f}BD")
        for mode in DIRECTIONS
        for total, count in zip(
            month_columns(mode, months), month_columns(f"n_{mode}", months)
        )
    }
    columns = zip(*(month_columns(mode, months) for mode in cashflow.MODES))
    nets = {net: F.expr(f"{income} - {expense}") for income, expense, net in columns}
    return activity.withColumns(centered_totals).withColumns(nets)


def _build_scaled_table(
    centered: DataFrame, view: FeatureView, scaler: Scaler
) -> FeatureTable:
    divisor = max(scaler.amount.n, 1) * scaler.amount.scale

    def rescale(expr: str, n_months: int = 1) -> str:
        return snap_to_zero_sql(f"CAST({expr} AS double) / {divisor * n_months!r}D")

    history = view.months.without_last()
    names = _total_column_names(view.mode, view.months)
    columns = [
        *_alias_expressions(
            [rescale(t) for t in month_columns(view.mode, view.months)], names
        ),
        "category_sums",
    ]
    centered = centered.withColumn(
        "category_sums", scaler.category_sums(view.name, f"n_{view.name}")
    )
    if view.mode in DIRECTIONS:
        span = history.length
        totals = month_columns(view.mode, history)
        balances = [f"(0 - {net})" for net in month_columns("net", history)]
        centered = centered.withColumn("together", F.expr(" + ".join(totals)))
        columns += [
            f"{rescale('together', span)} AS avg",
            *_trend_flags(totals),
            *_alias_expressions(
                [rescale(f"{t} * {span} - together", span) for t in totals],
                _monthly_column_names("diff_avg_", history),
            ),
            *_alias_expressions(
                [rescale(balance) for balance in balances],
                _monthly_column_names("in_out_", history),
            ),
            *_balance_flags(balances),
        ]
    features_df = centered.selectExpr("user_id", *columns)
    return FeatureTable(
        features_df, names[:-1], names[-1], "category_sums", len(scaler.vocabulary)
    )


def fit_scaled_activity(
    enriched: DataFrame, labels: Vocabulary, months: Months, modes: Sequence[str]
) -> tuple[DataFrame, Scaler]:
    """Compute raw per-user sums and counts and fit the scaler from one aggregation of the usable rows in ``months``.

    The result has the inputs to :func:`scaled_features` plus the user list: ``n_rows``, ``first_date``, ``last_date``.
    """
    views = [FeatureView(mode, months) for mode in modes]
    measures = cashflow.monthly_sums(months) | cashflow.monthly_amount_counts(months)
    measures |= {f"n_{view.name}": count_where(view.condition()) for view in views}
    measures |= {
        name: F.expr(f"{agg_func}(transaction_date)")
        for name, agg_func in _DATE_RANGE_AGGREGATES.items()
    }
    scaler_measures = {"n_rows": F.count("*")} | power_sums_of_cents()
    activity, vocabulary = _fit_user_activity(
        enriched, labels, months, views, measures | scaler_measures
    )
    n_rows, *amount_sums = activity.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in scaler_measures)
    ).first()
    return activity, Scaler.of(vocabulary, n_rows, Moments(*amount_sums))


def scaled_features(
    activity: DataFrame, scaler: Scaler, months: Months, modes: Sequence[str]
) -> dict[str, FeatureTable]:
    """Build a scaled feature table per mode from :func:`fit_scaled_activity` output. The last month is the label."""
    centered = _center_monthly_totals(activity, scaler.amount, months)
    return {
        mode: _build_scaled_table(centered, FeatureView(mode, months), scaler)
        for mode in modes
    }


def rename_months_to_lags(table: FeatureTable, history: Months) -> DataFrame:
    """Rename monthly columns by their lag from the last history month, so ``lag_0`` is the most recent."""
    lags = range(history.length - 1, -1, -1)
    renames = {old: f"lag_{lag}" for old, lag in zip(table.history, lags)}
    for prefix in ("diff_avg_", "in_out_"):
        renames |= {
            old: f"{prefix}{lag}"
            for old, lag in zip(_monthly_column_names(prefix, history), lags)
        }
    return table.frame.toDF(*(renames.get(name, name) for name in table.frame.columns))


def shift_history_window(span: int) -> Column:
    """Shift the feature vector's ``span`` monthly totals forward one month, using the label as the latest total.

    All other features are unchanged. Use :func:`currency_features` to recompute them instead.
    """
    return F.expr(
        f"concat(slice(features, 2, {span - 1}), array(label), slice(features, {span + 1}, size(features)))"
    )
