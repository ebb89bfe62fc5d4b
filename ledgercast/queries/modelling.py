"""Queries that train models on February to June and evaluate their predictions for July."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgercast.models.neural import fit_neural
from ledgercast.models.tuning import run_trials, trials_table
from ledgercast.plans import deployment, study, training
from ledgercast.plans.history import currency_table, scaled_table
from ledgercast.plans.training import Examples, TrainingSettings, Trainer
from ledgercast.sources.folder import Folder
from ledgercast.sources.tables import Tables


def _build_examples(
    spark: SparkSession, data_dir: str, settings: TrainingSettings, mode: str = "income"
) -> Examples:
    return Examples.of(scaled_table(Tables(spark, data_dir), mode), settings.split_seed)


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings,
    trainer: Trainer,
    mode: str = "income",
) -> DataFrame:
    examples = _build_examples(spark, data_dir, settings, mode)
    return training.train_and_test(
        examples, trainer, Folder.scratch(spark, "model"), settings
    )


def _compare_models(
    spark: SparkSession, data_dir: str, settings: TrainingSettings, mode: str
) -> DataFrame:
    feature_table = scaled_table(Tables(spark, data_dir), mode)
    return study.compare_models(
        feature_table,
        study.CONTENDERS[mode],
        Folder.scratch(spark, "comparison"),
        settings,
    )


def linear_regression(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Predict income with least squares regression, although several features are perfectly collinear."""
    return _train_and_predict(spark, data_dir, settings, training.train_linear)


def lasso_regression(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Predict income with an L1-regularized linear model, which drops uninformative features."""
    return _train_and_predict(spark, data_dir, settings, training.train_lasso)


def random_forest(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Predict income with a random forest of 100 fully grown trees."""
    return _train_and_predict(spark, data_dir, settings, training.train_forest)


def boosted_trees(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Predict income with 500 boosted trees of depth 6."""
    return _train_and_predict(spark, data_dir, settings, training.train_boosted)


def neural_regression(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Predict income with a small dense network trained for 100 epochs."""
    return _train_and_predict(spark, data_dir, settings, training.train_neural)


def neural_training_history(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the income network's training and validation loss and MSE per epoch."""
    return fit_neural(
        _build_examples(spark, data_dir, settings).train, settings.neural
    ).history_table(spark)


def net_boosted_evaluation(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Predict net cash flow (income minus expenses) directly with boosted trees."""
    return _train_and_predict(spark, data_dir, settings, training.train_boosted, "net")


def learning_curve(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the income model's training and validation error for each of 500 boosting rounds, and the best round."""
    return training.compute_learning_curve(
        _build_examples(spark, data_dir, settings),
        Folder.scratch(spark, "curve"),
        settings,
    )


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Tune the boosted income model's hyperparameters by validation error, then refit on all training users."""
    return training.tune_and_refit(
        _build_examples(spark, data_dir, settings),
        Folder.scratch(spark, "tuning"),
        settings,
    )


def delivered_model_history(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the per-round errors of the best trial and the final income model, as saved with the model."""
    output_dir = Folder.scratch(spark, "tuning")
    training.train_tuned(
        _build_examples(spark, data_dir, settings), output_dir, settings
    )
    return (output_dir / "model").read("history")


def boosting_trials(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Run a wider four-trial search for the net model; return each trial's hyperparameters, best round and validation error."""
    trials = run_trials(
        _build_examples(spark, data_dir, settings, "net").users,
        replace(settings.search, n_trials=4),
    )
    return trials_table(spark, trials)


def credit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted probability of positive net cash flow in July and the resulting credit decision."""
    examples = Examples.of(currency_table(Tables(spark, data_dir), "net"))
    return training.classify_credit(examples, Folder.scratch(spark, "classifier"))


def income_model_comparison(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Compare holdout errors of all five income model families, trained on the same users."""
    return _compare_models(spark, data_dir, settings, "income")


def expense_model_comparison(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Compare holdout errors of the linear and boosted expense models, trained on the same users."""
    return _compare_models(spark, data_dir, settings, "expense")


def train_and_evaluate(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train and save the linear and tuned boosted expense models, and report their errors in currency units."""
    output_dir = Folder.scratch(spark, "training")
    return deployment.train_models(
        Tables(spark, data_dir), output_dir, "expense", settings=settings
    )


def full_model_study(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Profile the data, build three feature tables and train eight models; return their ranked errors."""
    return study.full_study(
        Tables(spark, data_dir), Folder.scratch(spark, "study"), settings=settings
    )


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features lasso selects for income, expenses and net cash flow."""
    return study.select_features(Tables(spark, data_dir))
