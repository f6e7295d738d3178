"""Fit linear models with MLlib and return them as column expressions.

Scoring then runs as plain arithmetic in whole-stage codegen, without vectors or UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, exp, greatest, least, lit

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
RIDGE = 1e-4
# Each iteration scans the training data, and a tighter tolerance barely changes the probabilities.
TOLERANCE = 1e-4


def fit_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, untrained: Column
) -> Column:
    """Return the least-squares prediction of ``label``, or ``untrained`` if the input is empty."""
    if train_df.isEmpty():
        return untrained
    estimator = LinearRegression(solver="normal", regParam=RIDGE)
    model = estimator.fit(_assemble_training_vectors(train_df, features, label))
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the predicted probability that ``label`` is true, or 0.5 if the input is empty."""
    if train_df.isEmpty():
        return lit(0.5)
    estimator = LogisticRegression(family="binomial", regParam=RIDGE, tol=TOLERANCE)
    model = estimator.fit(_assemble_training_vectors(train_df, features, label))
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a feature so that one scraping error cannot dominate a fit. Nulls are treated as 0."""
    return least(greatest(coalesce(value, lit(0.0)), lit(low)), lit(high))


def _assemble_training_vectors(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(float(intercept)))
