"""Tuning of boosting hyperparameters and the number of rounds by validation error."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgercast.models.boosting import BoostedModel, BoostingSettings, fit_boosted
from ledgercast.operators.users import SEED
from ledgercast.session import run_concurrently
from ledgercast.sources.tables import small_table

# Hyperparameter search ranges, with inclusive bounds.
LEARNING_RATE_RANGE = (0.001, 0.1)
DEPTH_RANGE = (3, 12)
MIN_LEAF_RANGE = (10, 100)


@dataclass(frozen=True)
class RandomSearch:
    n_trials: int = 1
    rounds: int = 500
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.n_trials, self.rounds) < 1:
            raise ValueError("A search needs at least one trial and one tree.")

    def draw(self) -> list[BoostingSettings]:
        """Sample settings uniformly. For a given seed, a shorter search is a prefix of a longer one."""
        rng = np.random.default_rng(self.seed)
        return [
            BoostingSettings(
                self.rounds,
                learning_rate=float(rng.uniform(*LEARNING_RATE_RANGE)),
                depth=int(rng.integers(*DEPTH_RANGE, endpoint=True)),
                min_leaf=int(rng.integers(*MIN_LEAF_RANGE, endpoint=True)),
            )
            for _ in range(self.n_trials)
        ]


@dataclass(frozen=True)
class Trial:
    """A boosted model fitted on the 'train' split, with its training and validation RMSE per round."""

    settings: BoostingSettings
    model: BoostedModel
    n_train: int
    train_rmse: list[float]
    n_validation: int
    validation_rmse: list[float]

    @property
    def score(self) -> float:
        return min(self.validation_rmse)

    @property
    def best_round(self) -> int:
        """The earliest round (1-based) with the lowest validation RMSE."""
        return self.validation_rmse.index(self.score) + 1

    @property
    def best_model(self) -> BoostedModel:
        return self.model.cut_at(self.best_round)

    def curve(self, spark: SparkSession) -> DataFrame:
        best_round = self.best_round
        rows = [
            (
                round_num,
                self.n_train,
                self.n_validation,
                *errors,
                round_num == best_round,
            )
            for round_num, errors in enumerate(
                zip(self.train_rmse, self.validation_rmse), start=1
            )
        ]
        schema = (
            "round int, n_train bigint, n_validation bigint, "
            "train_rmse double, validation_rmse double, is_best boolean"
        )
        return small_table(spark, rows, schema)

    def history(self, spark: SparkSession, refit_rmse: Sequence[float]) -> DataFrame:
        """Return one row per round with the trial's settings and RMSEs, and the RMSE of the refitted model."""
        settings = (
            self.settings.learning_rate,
            self.settings.depth,
            self.settings.min_leaf,
        )
        rows = [
            (round_num, self.n_train, self.n_validation, *settings, *errors)
            for round_num, errors in enumerate(
                zip(self.train_rmse, self.validation_rmse, refit_rmse), start=1
            )
        ]
        schema = (
            "round int, n_train bigint, n_validation bigint, learning_rate double, depth int, min_leaf int, "
            "trial_train_rmse double, trial_validation_rmse double, refit_rmse double"
        )
        return small_table(spark, rows, schema)


def run_trial(users: DataFrame, settings: BoostingSettings) -> Trial:
    """Fit a boosted model on the 'train' split and compute its per-round RMSE on 'train' and 'validation'."""
    train = users.filter("split = 'train'")
    validation = users.filter("split = 'validation'")
    model = fit_boosted(train, settings)
    train_metrics, validation_metrics = run_concurrently(
        users.sparkSession,
        partial(model.rmse_by_round, train),
        partial(model.rmse_by_round, validation),
    )
    return Trial(settings, model, *train_metrics, *validation_metrics)


def run_trials(users: DataFrame, search: RandomSearch) -> list[Trial]:
    return run_concurrently(
        users.sparkSession,
        *[partial(run_trial, users, settings) for settings in search.draw()]
    )


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest validation RMSE. Ties go to the earliest trial."""
    return min(trials, key=lambda trial: trial.score)


def trials_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    best = select_best_trial(trials)
    rows = [
        (
            trial_num,
            t.settings.learning_rate,
            t.settings.depth,
            t.settings.min_leaf,
            t.best_round,
            t.score,
            t is best,
        )
        for trial_num, t in enumerate(trials, start=1)
    ]
    schema = (
        "trial int, learning_rate double, depth int, min_leaf int, "
        "best_round int, validation_rmse double, is_winner boolean"
    )
    return small_table(spark, rows, schema)


def tune_boosted(
    users: DataFrame, search: RandomSearch = RandomSearch()
) -> tuple[list[Trial], BoostedModel]:
    """Run a random search; return its trials and a model refitted on 'train' and 'validation' with the best settings."""
    refit = partial(fit_boosted, users.filter("split IN ('train', 'validation')"))
    if search.n_trials == 1:
        # With a single trial the best settings are known up front, so the refit can run concurrently.
        tasks = partial(run_trials, users, search), partial(refit, *search.draw())
        return tuple(run_concurrently(users.sparkSession, *tasks))
    trials = run_trials(users, search)
    return trials, refit(select_best_trial(trials).settings)
