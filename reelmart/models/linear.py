"""Linear models fitted with Spark ML and stored as weights, so scoring is a column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.frames import create_literal_df

# Light L2 regularization keeps weights finite with constant features or separable classes.
RIDGE_PENALTY = 1e-3
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as `feature` and `weight` rows, to publish alongside its scores."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        return create_literal_df(spark, rows, "feature string, weight double")

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LinearModel":
        """Load a model by collecting the small DataFrame produced by `to_table`."""
        weights = dict(weights_df.select("feature", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label, with sample weights from `weight` if present.

    Falls back to the smoothed base rate unless both classes occur.
    """
    weight = F.col("weight") if "weight" in examples.columns else F.lit(1)
    train_df = examples.select(
        *features, label.cast("double").alias("label"), weight.alias("weight")
    )
    class_counts = dict(train_df.groupBy("label").sum("weight").collect())
    if len(class_counts) < 2:
        return LinearModel(
            math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
        )
    # GeneralizedLinearRegression needs fewer passes, but diverges with weights in the millions.
    estimator = LogisticRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, maxIter=25, tol=1e-4
    )
    return _fit(estimator, train_df, features)


def fit_value(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a ridge regression on a numeric label in one pass. Empty input gives a zero model."""
    if examples.isEmpty():
        return LinearModel(0.0, {})
    estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    return _fit(estimator, examples.select(*features, label.alias("label")), features)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    vectors_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(vectors_df)
    weights = dict(zip(features, map(float, model.coefficients)))
    return LinearModel(float(model.intercept), weights)
