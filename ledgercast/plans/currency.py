"""Forecasting of unscaled currency totals: training, scoring with saved models, and monthly retraining."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.money import average
from ledgercast.functions.reshape import union_with_label
from ledgercast.models import linear
from ledgercast.models.linear import LinearModel
from ledgercast.months import HISTORY, Months
from ledgercast.operators import cashflow, evaluation, features
from ledgercast.operators.cashflow import MODES
from ledgercast.operators.encoding import Vocabulary
from ledgercast.operators.enrichment import enrich, usable
from ledgercast.operators.features import FeatureTable, FeatureView
from ledgercast.operators.users import user_spine
from ledgercast.plans.history import enriched_history, feed_totals, lookup_labels
from ledgercast.plans.ingestion import ingest_exports
from ledgercast.sources.folder import Folder
from ledgercast.sources.forecast_text import write_forecast_text
from ledgercast.sources.tables import Tables
from ledgercast.sources.versioned import KeyedTable

_MANIFEST = "forecaster.json"
_PERIOD_FORECASTS_SCHEMA = "period date, user_id string, mode string, last_total decimal(28,2), forecast double"


@dataclass(frozen=True)
class Forecaster:
    """Per-mode linear models that forecast a month from the preceding ``span`` months."""

    vocabulary: Vocabulary
    span: int
    models: Mapping[str, LinearModel]

    @classmethod
    def fit(
        cls, vocabulary: Vocabulary, tables: Mapping[str, FeatureTable]
    ) -> "Forecaster":
        """Fit one model per mode in a single pass, using all users in each labelled currency feature table."""
        examples = union_with_label(
            "mode", {mode: table.examples() for mode, table in tables.items()}
        )
        factors = linear.factorize_each(examples, F.col("mode"))
        if not factors:
            raise ValueError("There are no users to train on.")
        [span] = {len(table.history) for table in tables.values()}
        return cls(
            vocabulary,
            span,
            {mode: linear.least_squares(factors[mode]) for mode in tables},
        )

    @classmethod
    def load(cls, folder: Folder, modes: Sequence[str]) -> "Forecaster":
        """Load the models for ``modes``, raising if any is missing or was trained with a different vocabulary."""
        manifest = folder.require_document(_MANIFEST, "complete forecaster")
        vocabulary = Vocabulary.load(folder, expected=manifest["categories"])
        models = {mode: LinearModel.load(folder / mode) for mode in modes}
        if any(
            len(model.coefficients) != manifest["n_features"].get(mode)
            for mode, model in models.items()
        ):
            raise ValueError(
                f"The models and the features listed in {folder.path} do not match."
            )
        return cls(vocabulary, manifest["span"], models)

    def save(self, folder: Folder) -> None:
        """Save to ``folder``. The manifest is invalidated first and written last, so a partial save cannot be loaded."""
        folder.write_document(_MANIFEST, None)
        self.vocabulary.save(folder)
        for mode, model in self.models.items():
            model.save(folder / mode)
        n_features = {
            mode: len(model.coefficients) for mode, model in self.models.items()
        }
        manifest = {
            "span": self.span,
            "n_features": n_features,
            "categories": self.vocabulary.names,
        }
        folder.write_document(_MANIFEST, manifest)

    def features(self, enriched: DataFrame, mode: str, months: Months) -> FeatureTable:
        """Build the features to forecast the month after ``months`` for every user in ``enriched``."""
        return features.forecast_features(
            enriched, self.vocabulary, mode, months.latest(self.span)
        )

    def apply(self, mode: str, table: FeatureTable) -> DataFrame:
        """Score a feature table, adding ``last_total``, ``baseline`` (the historical mean) and ``forecast``."""
        history_cols = {
            "last_total": F.col(table.history[-1]),
            "baseline": average(table.history),
        }
        return (
            self.models[mode]
            .predict(table.with_vectors().withColumns(history_cols), output="forecast")
            .drop("features")
        )


def train_forecaster(
    tables: Tables, out: Folder, modes: Sequence[str], months: Months = HISTORY
) -> None:
    """Train and save a forecaster, using the last of ``months`` as the label and the earlier months as features."""
    history = enriched_history(tables, months)
    views = [FeatureView(mode, months.without_last()) for mode in modes]
    tables_by_view, vocabulary = features.fit_currency_features(
        history, lookup_labels(tables), months, views
    )
    Forecaster.fit(
        vocabulary, {view.mode: table for view, table in tables_by_view.items()}
    ).save(out)


def forecast_totals(
    transactions: DataFrame, lookups: Tables, out: Folder, months: Months = HISTORY
) -> DataFrame:
    """Train ``models`` for all three modes, then forecast the month after ``months`` from recomputed features.

    A single aggregation produces the vocabulary and the features for both steps. Writes and returns ``forecasts``.
    """
    history = enrich(usable(transactions, months), lookups.types, lookups.groups)
    train_views = [FeatureView(mode, months.without_last()) for mode in MODES]
    scoring_views = [FeatureView(mode, months.without_first()) for mode in MODES]
    tables, vocabulary = features.fit_currency_features(
        history, lookup_labels(lookups), months, train_views + scoring_views
    )
    forecaster = Forecaster.fit(
        vocabulary, {view.mode: tables[view] for view in train_views}
    )
    forecaster.save(out / "models")
    columns = ("last_total", "baseline", "forecast")
    forecasts = {
        view.mode: forecaster.apply(view.mode, tables[view]).select("user_id", *columns)
        for view in scoring_views
    }
    return out.write(
        "forecasts",
        union_with_label("mode", forecasts).select("user_id", "mode", *columns),
    )


def score_exports(
    lines: DataFrame,
    lookups: Tables,
    model_folder: Folder,
    out: Folder,
    mode: str = "net",
    months: Months = HISTORY,
) -> DataFrame:
    """Score the users in CSV export lines with a saved forecaster. No training data is read."""
    forecaster = Forecaster.load(model_folder, [mode])
    transactions, _ = ingest_exports(lines, out)
    valid_df = usable(transactions, months)
    table = forecaster.features(
        enrich(valid_df, lookups.types, lookups.groups), mode, months
    )
    scored = forecaster.apply(mode, table).select("user_id", "last_total", "forecast")
    forecasts = out.write(
        "forecasts",
        user_spine(valid_df).select("user_id", "n_rows").join(scored, "user_id"),
    )
    write_forecast_text(forecasts, out, "forecast_text")
    return forecasts


def retrain(
    transactions: DataFrame,
    lookups: Tables,
    out: Folder,
    period: date,
    n_months: int = HISTORY.length,
) -> DataFrame:
    """Train on the months before ``period``, upsert its forecasts, and return the forecasts for all stored periods."""
    months = Months.before(period, n_months)
    forecasts = forecast_totals(transactions, lookups, out / f"{period:%Y-%m}", months)
    table = KeyedTable(
        out / "forecasts", _PERIOD_FORECASTS_SCHEMA, ["period", "user_id", "mode"]
    )
    table.upsert(
        forecasts.select(F.lit(months.following.first).alias("period"), "*").drop(
            "baseline"
        )
    )
    return table.read()


def evaluate_forecasts(
    forecasts: DataFrame, tables: Tables, out: Folder, month: Months
) -> DataFrame:
    """Compare the output of :func:`forecast_totals` with the month's actuals from the feed.

    Writes and returns per-user ``errors``, and writes ``metrics`` for the forecast and the baseline.
    """
    actuals = cashflow.unpivot_by_mode(feed_totals(tables, month), month).toDF(
        "user_id", "mode", "actual"
    )
    joined = forecasts.join(actuals, ["user_id", "mode"], "full").fillna({"actual": 0})
    columns = (
        "forecast IS NULL AS is_new",
        "actual",
        "baseline",
        "forecast",
        "forecast - actual AS error",
    )
    errors = out.write("errors", joined.selectExpr("user_id", "mode", *columns))
    scored = errors.filter("NOT is_new").unpivot(
        ["mode", "actual"], ["forecast", "baseline"], "model", "prediction"
    )
    out.write("metrics", evaluation.regression_metrics(scored, ["mode", "model"]))
    return errors
