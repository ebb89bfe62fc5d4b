"""One-hot encoding and standardization of transactions: fitting, applying, saving and loading."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.moments import (
    SQUARES_TYPE,
    Moments,
    double_array_sql,
    power_sums,
    snap_to_zero_sql,
)
from ledgercast.functions.money import TOTAL_TYPE
from ledgercast.functions.reshape import explode_records, union_with_label
from ledgercast.operators.enrichment import NON_CARD
from ledgercast.session import collect_bounded
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import small_table

CATEGORICAL_FEATURES = ("transaction_type", "agent", "mcc_explanation")

# Categories are lookup labels, so cardinality is low. Each one adds a dimension to every feature vector.
MAX_CATEGORIES = 10_000

_AMOUNT_KEY = ("amount", "")
_VOCABULARY_SCHEMA = "feature string, category string, slot int, n_rows bigint"
_SCALER_SCHEMA = f"feature string, category string, n bigint, mean double, std double, total {TOTAL_TYPE}, squares {SQUARES_TYPE}"


@dataclass(frozen=True)
class Category:
    """A value of one of the :data:`CATEGORICAL_FEATURES` and its row count in the fitted data."""

    feature: str
    name: str
    n_rows: int


def _sums_by_category(
    enriched: DataFrame, *aggregates: Column
) -> dict[tuple[str, str], tuple]:
    """Collect the row count and additive aggregates per (feature, category), with totals under ``('amount', '')``."""
    subtotals = enriched.groupBy(*CATEGORICAL_FEATURES).agg(
        F.count("*").alias("n_rows"), *aggregates
    )
    measures = subtotals.columns[len(CATEGORICAL_FEATURES) :]
    categories = explode_records(
        [
            {"feature": f"'{feature}'", "category": feature}
            for feature in CATEGORICAL_FEATURES
        ]
        + [{"feature": "'amount'", "category": "''"}]
    )
    sums = (
        subtotals.select(categories, *measures)
        .dropna(subset="category")
        .groupBy("feature", "category")
        .sum()
    )
    return {
        row[:2]: row[2:] for row in collect_bounded(sums, MAX_CATEGORIES, "categories")
    }


@dataclass(frozen=True)
class Vocabulary:
    """The ordered categories used for one-hot encoding. A category's index is its *slot*."""

    categories: tuple[Category, ...]

    @classmethod
    def of(cls, counts: dict[tuple[str, str], int]) -> "Vocabulary":
        """Build a vocabulary from row counts, ordered by feature and then by category in code point order."""
        sorted_keys = [
            key
            for feature in CATEGORICAL_FEATURES
            for key in sorted(counts)
            if key[0] == feature
        ]
        return cls(tuple(Category(*key, counts[key]) for key in sorted_keys))

    @classmethod
    def fit(cls, enriched: DataFrame) -> "Vocabulary":
        return cls.of(
            {key: sums[0] for key, sums in _sums_by_category(enriched).items()}
        )

    @classmethod
    def of_lookups(cls, types: DataFrame, groups: DataFrame) -> "Vocabulary":
        """Build a vocabulary of every category an enriched transaction can have, observed or not."""
        sources = [(types, "explanation"), (types, "agent"), (groups, "explanation")]
        labels = {
            feature: lookup.select(F.col(name).alias("name"))
            for feature, (lookup, name) in zip(CATEGORICAL_FEATURES, sources)
        }
        rows = collect_bounded(
            union_with_label("feature", labels).dropna().coalesce(1),
            2 * MAX_CATEGORIES,
            "lookup labels",
        )
        return cls.of(
            dict.fromkeys([*map(tuple, rows), (CATEGORICAL_FEATURES[-1], NON_CARD)], 0)
        )

    def counted(self, counts: Sequence[int | None]) -> "Vocabulary":
        """Return a vocabulary of only the observed categories, given the row count for each slot."""
        return self.of(
            {
                (c.feature, c.name): count
                for c, count in zip(self.categories, counts)
                if count
            }
        )

    @classmethod
    def load(cls, folder: Folder, expected: list[str] | None = None) -> "Vocabulary":
        """Load a saved vocabulary. If ``expected`` is given, raise unless it matches :attr:`names` exactly."""
        if not folder.exists("vocabulary"):
            raise FileNotFoundError(f"There is no vocabulary in {folder.path}.")
        rows = collect_bounded(
            folder.read("vocabulary", _VOCABULARY_SCHEMA), MAX_CATEGORIES, "categories"
        )
        vocabulary = cls.of({(row.feature, row.category): row.n_rows for row in rows})
        if expected is not None and vocabulary.names != expected:
            raise ValueError(
                f"The vocabulary and the models in {folder.path} do not match."
            )
        return vocabulary

    def save(self, folder: Folder) -> DataFrame:
        rows = [
            (c.feature, c.name, slot, c.n_rows)
            for slot, c in enumerate(self.categories)
        ]
        return folder.write(
            "vocabulary", small_table(folder.spark, rows, _VOCABULARY_SCHEMA)
        )

    def __len__(self) -> int:
        return len(self.categories)

    @property
    def names(self) -> list[str]:
        """The name of each slot, formatted as ``<feature>=<category>``."""
        return [f"{category.feature}={category.name}" for category in self.categories]

    def with_slots(self, enriched: DataFrame, where: str = "true") -> DataFrame:
        """Add ``<feature>_slot`` per feature, using -1 for null or unseen categories and rows not matching ``where``."""
        slot_columns, offset = {}, 0
        for feature in CATEGORICAL_FEATURES:
            names = [
                category.name
                for category in self.categories
                if category.feature == feature
            ]
            position = F.array_position(
                F.lit(names).cast("array<string>"),
                F.when(F.expr(where), F.col(feature)),
            )
            slot_columns[f"{feature}_slot"] = F.coalesce(
                F.nullifzero(position) + (offset - 1), F.lit(-1)
            ).cast("int")
            offset += len(names)
        return enriched.withColumns(slot_columns)

    def conditions(self) -> list[str]:
        """Return one SQL predicate per slot, matching that category's rows in the output of :meth:`with_slots`."""
        return [
            f"{category.feature}_slot = {slot}"
            for slot, category in enumerate(self.categories)
        ]

    def counts(self) -> Column:
        """Return an aggregate expression that counts rows per slot in the output of :meth:`with_slots`."""
        count_exprs = (
            f"count(*) FILTER (WHERE {condition})" for condition in self.conditions()
        )
        return F.expr(f"CAST(array({', '.join(count_exprs)}) AS array<bigint>)")

    def one_hot(self, enriched: DataFrame) -> DataFrame:
        """Add ``indicators`` (0 or 1 per slot) and ``n_unseen`` (the row's number of out-of-vocabulary categories)."""
        indicators_sql = ", ".join(
            f"int({condition})" for condition in self.conditions()
        )
        unseen_sql = " + ".join(
            f"int({feature} IS NOT NULL AND {feature}_slot < 0)"
            for feature in CATEGORICAL_FEATURES
        )
        return self.with_slots(enriched).selectExpr(
            *enriched.columns,
            f"CAST(array({indicators_sql}) AS array<int>) AS indicators",
            f"{unseen_sql} AS n_unseen",
        )


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation of the amount and of each one-hot indicator."""

    vocabulary: Vocabulary
    amount: Moments
    indicators: tuple[Moments, ...]

    @classmethod
    def fit(cls, enriched: DataFrame) -> "Scaler":
        """Fit the scaler and its vocabulary in one pass."""
        sums = _sums_by_category(enriched, *power_sums())
        n_rows, *amount_sums = sums.pop(_AMOUNT_KEY, (0,))
        return cls.of(
            Vocabulary.of({key: values[0] for key, values in sums.items()}),
            n_rows,
            Moments(*amount_sums),
        )

    @classmethod
    def of(cls, vocabulary: Vocabulary, n_rows: int, amount: Moments) -> "Scaler":
        """Build a scaler from the amount moments and the vocabulary's category counts over ``n_rows`` transactions."""
        counts = [Decimal(category.n_rows) for category in vocabulary.categories]
        return cls(
            vocabulary, amount, tuple(Moments(n_rows, count, count) for count in counts)
        )

    @classmethod
    def identity(cls, vocabulary: Vocabulary) -> "Scaler":
        """Return a no-op scaler, used to disable scaling."""
        identity_moments = Moments(1, Decimal(0), Decimal(1))
        return cls(vocabulary, identity_moments, (identity_moments,) * len(vocabulary))

    @classmethod
    def load(cls, folder: Folder) -> "Scaler":
        rows = collect_bounded(
            folder.read("scaler", _SCALER_SCHEMA), MAX_CATEGORIES, "categories"
        )
        moments_by_key = {
            (row.feature, row.category): Moments(row.n, row.total, row.squares)
            for row in rows
        }
        return cls._of(moments_by_key.pop(_AMOUNT_KEY), moments_by_key)

    @classmethod
    def _of(
        cls, amount: Moments, indicators: dict[tuple[str, str], Moments]
    ) -> "Scaler":
        vocabulary = Vocabulary.of(
            {key: int(moments.total) for key, moments in indicators.items()}
        )
        return cls(
            vocabulary,
            amount,
            tuple(indicators[c.feature, c.name] for c in vocabulary.categories),
        )

    def save(self, folder: Folder) -> DataFrame:
        keys = [_AMOUNT_KEY, *((c.feature, c.name) for c in self.vocabulary.categories)]
        rows = [
            (*key, moments.n, moments.mean, moments.std, moments.total, moments.squares)
            for key, moments in zip(keys, [self.amount, *self.indicators])
        ]
        return folder.write("scaler", small_table(folder.spark, rows, _SCALER_SCHEMA))

    def category_sums(self, counts_col: str, n_rows_col: str) -> Column:
        """Compute the sum of each slot's scaled indicator from the category counts and the row count."""
        means = double_array_sql(moments.mean for moments in self.indicators)
        scales = double_array_sql(moments.scale for moments in self.indicators)
        sums = f"transform({counts_col}, (n_set, slot) -> (n_set - {n_rows_col} * {means}[slot]) / {scales}[slot])"
        return F.expr(f"transform({sums}, z_sum -> {snap_to_zero_sql('z_sum')})")

    def standardize(self, enriched: DataFrame) -> DataFrame:
        """Build the base table: user, month, direction, ``amount_z`` and a ``category_<slot>`` z-score per slot.

        ``type_z``, ``agent_z`` and ``mcc_z`` hold the z-score of each feature's active indicator,
        or null if the row has no active indicator for that feature.
        """
        active_z_scores = f"CAST(array({', '.join(moments.z_score('1') for moments in self.indicators)}) AS array<double>)"
        feature_exprs = [
            f"get({active_z_scores}, {feature}_slot) AS {name}"
            for feature, name in zip(
                CATEGORICAL_FEATURES, ("type_z", "agent_z", "mcc_z")
            )
        ]
        slot_exprs = [
            f"IF({condition}, {moments.z_score('1')}, {moments.z_score('0')}) AS category_{slot}"
            for slot, (condition, moments) in enumerate(
                zip(self.vocabulary.conditions(), self.indicators)
            )
        ]
        return self.vocabulary.with_slots(enriched).selectExpr(
            "user_id",
            "month",
            "direction",
            f"{self.amount.z_score('amount')} AS amount_z",
            *feature_exprs,
            *slot_exprs,
        )
