"""Model training on a user-level split, with model persistence and holdout evaluation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.models import linear
from ledgercast.models.boosting import BoostedModel, BoostingSettings, fit_boosted
from ledgercast.models.classifier import fit_surplus
from ledgercast.models.forest import ForestModel, ForestSettings, fit_forest
from ledgercast.models.linear import LinearModel
from ledgercast.models.neural import NeuralModel, NeuralSettings, fit_neural
from ledgercast.models.tuning import (
    RandomSearch,
    Trial,
    run_trial,
    trials_table,
    tune_boosted,
    select_best_trial,
)
from ledgercast.operators import credit, evaluation
from ledgercast.operators.features import FeatureTable
from ledgercast.operators.users import (
    SEED,
    with_random_split,
    merge_validation_into_train,
)
from ledgercast.session import materialize
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import small_table


@dataclass(frozen=True)
class TrainingSettings:
    """The split seed and the hyperparameters for each model family."""

    split_seed: int = SEED
    lasso_penalty: float = 1.0
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    search: RandomSearch = RandomSearch()
    neural: NeuralSettings = NeuralSettings()


@dataclass(frozen=True)
class Examples:
    """A materialized dataset of ``user_id``, ``features``, ``label`` and ``split`` ('train', 'validation' or 'holdout')."""

    users: DataFrame
    feature_names: Sequence[str]

    @classmethod
    def of(cls, table: FeatureTable, seed: int = SEED) -> "Examples":
        return cls(
            with_random_split(materialize(table.examples()), seed), table.feature_names
        )

    @property
    def train(self) -> DataFrame:
        """All non-holdout users. Only hyperparameter tuning treats the 'validation' split separately."""
        return self.users.filter("split <> 'holdout'")


class Model(Protocol):
    def predict(
        self, users: DataFrame, features: str = "features", output: str = "prediction"
    ) -> DataFrame:
        """Add an ``output`` column with predictions for the vectors in the ``features`` column."""


# A trainer fits a model, saves it to a folder with its training artifacts, and returns the reloaded model.
Trainer = Callable[[Examples, Folder, TrainingSettings], Model]


def _store_linear(model: LinearModel, examples: Examples, out: Folder) -> LinearModel:
    weights = model.by_name(examples.feature_names).items()
    out.write(
        "coefficients",
        small_table(out.spark, weights, "feature string, coefficient double"),
    )
    model.save(out / "model")
    return LinearModel.load(out / "model")


def train_linear(
    examples: Examples, out: Folder, settings: TrainingSettings
) -> LinearModel:
    return _store_linear(
        linear.least_squares(linear.factorize(examples.train)), examples, out
    )


def train_lasso(
    examples: Examples, out: Folder, settings: TrainingSettings
) -> LinearModel:
    return _store_linear(
        linear.lasso(linear.factorize(examples.train), settings.lasso_penalty),
        examples,
        out,
    )


def train_forest(
    examples: Examples, out: Folder, settings: TrainingSettings
) -> ForestModel:
    return fit_forest(examples.train, out / "model", settings.forest)


def train_boosted(
    examples: Examples, out: Folder, settings: TrainingSettings
) -> BoostedModel:
    fit_boosted(examples.train, settings.boosting).save(out / "model")
    return BoostedModel.load(out / "model")


def _tune(
    examples: Examples, out: Folder, search: RandomSearch
) -> tuple[Trial, BoostedModel]:
    """Run the hyperparameter search and save the ``trials``, the refitted ``model`` and its error ``history``."""
    trials, refitted_model = tune_boosted(examples.users, search)
    out.write("trials", trials_table(out.spark, trials))
    refitted_model.save(out / "model")
    best_trial = select_best_trial(trials)
    loaded_model = BoostedModel.load(out / "model")
    (out / "model").write(
        "history",
        best_trial.history(out.spark, loaded_model.rmse_by_round(examples.train)[1]),
    )
    return best_trial, loaded_model


def train_tuned(
    examples: Examples, out: Folder, settings: TrainingSettings
) -> BoostedModel:
    return _tune(examples, out, settings.search)[1]


def train_neural(
    examples: Examples, out: Folder, settings: TrainingSettings
) -> NeuralModel:
    model = fit_neural(examples.train, settings.neural)
    out.write("history", model.history_table(out.spark))
    model.save(out / "model")
    return NeuralModel.load(out / "model")


# Trainers for the two deployed forecasting models.
FORECASTERS: dict[str, Trainer] = {"linear": train_linear, "boosted": train_tuned}


def store_predictions(scored: DataFrame, out: Folder, *extra_cols: str) -> DataFrame:
    """Write all ``predictions``, plus ``metrics``, ``holdout_pairs`` and a ``preview`` for the holdout set."""
    predictions = merge_validation_into_train(scored).selectExpr(
        "user_id", "split", "label AS actual", "prediction", *extra_cols
    )
    stored = out.write("predictions", predictions)
    holdout = stored.filter("split = 'holdout'").drop(*extra_cols)
    out.write_all(
        metrics=evaluation.regression_metrics(holdout),
        holdout_pairs=evaluation.with_actual_range(holdout, "split").drop("split"),
        preview=evaluation.first_users(holdout.drop("split")),
    )
    return stored


def train_and_test(
    examples: Examples,
    trainer: Trainer,
    out: Folder,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a model, then write and return its predictions for all users."""
    return store_predictions(
        trainer(examples, out, settings).predict(examples.users), out
    )


def store_matrices(examples: Examples, out: Folder) -> DataFrame:
    """Export separate ``train``, ``holdout`` and ``feature_names`` tables for use by external tools."""
    dataset = merge_validation_into_train(examples.users).select(
        "user_id", "split", "features", "label"
    )
    train, holdout, _ = out.write_all(
        train=dataset.filter("split = 'train'"),
        holdout=dataset.filter("split = 'holdout'"),
        feature_names=small_table(
            out.spark, enumerate(examples.feature_names), "position int, feature string"
        ),
    )
    return train.unionByName(holdout)


def compute_learning_curve(
    examples: Examples, out: Folder, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train without early stopping, save the model truncated to its best round, and return the learning ``curve``."""
    trial = run_trial(examples.users, settings.boosting)
    trial.best_model.save(out / "model")
    return out.write("curve", trial.curve(out.spark))


def tune_and_refit(
    examples: Examples, out: Folder, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Tune boosting hyperparameters; score all users with the best trial (at its best round) and the refitted model."""
    best_trial, refitted_model = _tune(examples, out, settings.search)
    scored = refitted_model.predict(
        best_trial.best_model.predict(examples.users, output="trial_prediction")
    )
    return scored.selectExpr(
        "user_id", "split", "label AS actual", "trial_prediction", "prediction"
    ).withColumns(
        {
            "learning_rate": F.lit(best_trial.settings.learning_rate),
            "depth": F.lit(best_trial.settings.depth),
            "min_leaf": F.lit(best_trial.settings.min_leaf),
            "validation_rmse": F.lit(best_trial.score),
        }
    )


def classify_credit(examples: Examples, out: Folder) -> DataFrame:
    """Train a month-end surplus classifier on net examples; write the ``decisions`` and holdout ``confusion`` matrix."""
    scored = fit_surplus(examples.train).predict(
        merge_validation_into_train(examples.users)
    )
    decisions = scored.select(
        "user_id",
        "split",
        credit.creditworthy("label").alias("creditworthy"),
        "probability",
        credit.decision(F.col("probability") > 0.5).alias("decision"),
    )
    stored = out.write("decisions", decisions)
    out.write("confusion", credit.confusion(stored.filter("split = 'holdout'")))
    return stored
