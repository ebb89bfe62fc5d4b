"""Classifier for the probability that a user ends the next month with a surplus."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Enough L2 regularization to ensure a unique, finite solution with collinear features or separable data.
_REG_PARAM = 0.01


def _signed_log(features: str) -> Column:
    """Apply a signed log transform (asinh) to the features so the largest accounts do not dominate the fit."""
    return array_to_vector(F.transform(features, lambda value: F.asinh(value)))


@dataclass(frozen=True)
class SurplusModel:
    model: LogisticRegressionModel

    def predict(
        self, users: DataFrame, features: str = "features", output: str = "probability"
    ) -> DataFrame:
        scored_df = self.model.transform(
            users.withColumn("_vector", _signed_log(features))
        )
        return scored_df.select(
            *users.columns, vector_to_array("_chances")[1].alias(output)
        )


def fit_surplus(users: DataFrame) -> SurplusModel:
    """Fit a logistic regression that predicts whether ``label``, the monthly net amount, is positive."""
    train_df = users.select(
        _signed_log("features").alias("_vector"), F.expr("double(label > 0) AS label")
    )
    estimator = LogisticRegression(
        featuresCol="_vector",
        probabilityCol="_chances",
        family="binomial",
        regParam=_REG_PARAM,
        tol=1e-9,
    )
    return SurplusModel(estimator.fit(train_df))
