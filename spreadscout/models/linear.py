"""Linear and logistic models, fitted with Spark ML and applied as plain column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.models.storage import SavedModel, stable
from spreadscout.session import materialize

# A small ridge penalty keeps the fit well defined with constant features or perfect separation.
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class LinearModel(SavedModel):
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def predictor(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a linear regression on `label` in one pass. Empty input gives a model that predicts 0."""
    training_data = materialize(
        examples.select(_assemble_features(features), label.alias("label"))
    )
    if training_data.isEmpty():
        return LinearModel(0.0, {})
    return _from_spark_model(
        GeneralizedLinearRegression(regParam=_REG_PARAM).fit(training_data), features
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression for the log odds that `label` is true.

    Identical examples are aggregated into one row, weighted by their count. With low-cardinality
    features, the input is therefore scanned once and the solver iterates over a small table.
    """
    weighted_examples = materialize(
        examples.groupBy(*features, label.cast("double").alias("label")).count()
    )
    label_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        odds = (label_counts.get(1, 0) + _REG_PARAM) / (
            label_counts.get(0, 0) + _REG_PARAM
        )
        return LinearModel(stable(math.log(odds)), {})
    estimator = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-5)
    return _from_spark_model(
        estimator.fit(
            weighted_examples.select(_assemble_features(features), "label", "count")
        ),
        features,
    )


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def _from_spark_model(spark_model: Model, features: Sequence[str]) -> LinearModel:
    weights = dict(zip(features, map(stable, spark_model.coefficients), strict=True))
    return LinearModel(stable(spark_model.intercept), weights)
