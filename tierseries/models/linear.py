"""Linear models that are fitted on the cluster and applied as plain column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.scratch import checkpointed

Features = Mapping[str, Column]

_DECIMALS = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def of(self, features: Features) -> Column:
        """Return the model score as a column, given an expression for each feature."""
        terms = [features[name] * weight for name, weight in self.weights.items()]
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    examples: DataFrame, features: Features, label: Column
) -> LinearModel:
    """Fit ordinary least squares in a single pass, so the input does not need to be cached.

    Spark computes the Gram matrix, and the normal equations are solved on the driver with a method
    that tolerates constant features. Empty input yields a model that always scores zero.
    """
    columns = {"one": F.lit(1), **features, "label": label}
    names = list(columns)
    upper_indices = np.triu_indices(len(names))
    product_sums = [
        f"coalesce(sum({names[i]} * {names[j]}), 0)" for i, j in zip(*upper_indices)
    ]
    gram = np.zeros((len(names), len(names)))
    gram[upper_indices] = gram.T[upper_indices] = (
        _select_as_doubles(examples, columns).selectExpr(*product_sums).first()
    )
    intercept, *weights = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=None)[
        0
    ].tolist()
    return _build_rounded_model(intercept, features, weights)


def fit_logistic(
    examples: DataFrame, features: Features, label: Column, weight: Column
) -> LinearModel:
    """Fit a weighted logistic regression that scores log-odds, or always zero for empty input."""
    training_df = checkpointed(
        _select_as_doubles(examples, {**features, "label": label, "weight": weight})
    )
    if training_df.isEmpty():
        return LinearModel()
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-6, tol=1e-5
    )
    model = regression.fit(assembled)
    return _build_rounded_model(
        model.intercept, features, model.coefficients.toArray().tolist()
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_rounded_model(
    intercept: float, features: Features, weights: list[float]
) -> LinearModel:
    """Round the coefficients to remove floating-point noise caused by task completion order."""
    rounded_weights = {
        name: round(weight, _DECIMALS) for name, weight in zip(features, weights)
    }
    return LinearModel(round(intercept, _DECIMALS), rounded_weights)


def _select_as_doubles(df: DataFrame, columns: Features) -> DataFrame:
    return df.select(
        *[expr.cast("double").alias(name) for name, expr in columns.items()]
    )
