"""Training and batch inference for a mode's linear and tuned boosted models on currency features."""

from pyspark.sql import DataFrame

from ledgercast.functions.reshape import union_with_label
from ledgercast.models.boosting import BoostedModel
from ledgercast.models.linear import LinearModel
from ledgercast.months import HISTORY, Months
from ledgercast.operators import features
from ledgercast.operators.encoding import Vocabulary
from ledgercast.plans.history import enriched_history, fit_currency_table
from ledgercast.plans.study import compare_models
from ledgercast.plans.training import FORECASTERS, TrainingSettings
from ledgercast.session import materialize
from ledgercast.sources.folder import Folder
from ledgercast.sources.forecast_text import write_forecast_text
from ledgercast.sources.tables import Tables

_MANIFEST = "features.json"
_MODEL_TYPES = {"linear": LinearModel, "boosted": BoostedModel}


def train_models(
    tables: Tables,
    out: Folder,
    mode: str,
    months: Months = HISTORY,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and save both models with their vocabulary and feature order, and return their holdout errors."""
    table, vocabulary = fit_currency_table(tables, mode, months)
    # Invalidate the manifest first and write it last, so partially overwritten models are never loaded.
    out.write_document(_MANIFEST, None)
    vocabulary.save(out)
    comparison = compare_models(table, FORECASTERS, out, settings)
    feature_metadata = {
        "span": len(table.history),
        "features": table.feature_names,
        "categories": vocabulary.names,
    }
    out.write_document(_MANIFEST, {"mode": mode} | feature_metadata)
    return comparison


def predict(
    tables: Tables, model_folder: Folder, out: Folder, months: Months = HISTORY
) -> DataFrame:
    """Forecast the next month for all users active in ``months``, using the models saved by :func:`train_models`.

    Writes and returns ``forecasts``, and also writes one text output per model.
    """
    manifest = model_folder.require_document(_MANIFEST, "completely trained model")
    vocabulary = Vocabulary.load(model_folder, expected=manifest["categories"])
    history = enriched_history(tables, months)
    table = features.forecast_features(
        history, vocabulary, manifest["mode"], months.latest(manifest["span"])
    )
    users = materialize(
        table.with_vectors().selectExpr(
            "user_id", f"{table.history[-1]} AS last_total", "features"
        )
    )
    scored = {
        name: model_type.load(model_folder / name / "model")
        .predict(users, output="forecast")
        .drop("features")
        for name, model_type in _MODEL_TYPES.items()
    }
    forecasts = out.write("forecasts", union_with_label("model", scored))
    for name in scored:
        write_forecast_text(
            forecasts.filter(forecasts.model == name), out / name, "forecast_text"
        )
    return forecasts
