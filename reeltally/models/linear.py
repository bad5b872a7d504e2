"""Linear and logistic regression: fitted with MLlib, saved as a single row and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.scratch import stage

# Minimal L2 regularization, so that fitting converges with collinear features or perfectly separable classes.
RIDGE = 0.001


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        training_data: DataFrame,
        feature_cols: Sequence[str],
        logistic: bool = False,
    ) -> LinearModel:
        """Fit a model to the ``label`` column. With ``logistic``, labels are 0 or 1 and the model outputs log-odds.

        Returns an intercept-only model if all labels are equal, e.g. when the history is too short to have outcomes.
        """
        training_data = stage(
            training_data.select(
                *(F.col(name).cast("double") for name in (*feature_cols, "label"))
            )
        )
        count, min_label, max_label = training_data.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            label = min_label or 0.0
            log_odds = math.log((count * label + 1) / (count * (1 - label) + 1))
            return cls(log_odds if logistic else label, {})
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(training_data)
        family = "binomial" if logistic else "gaussian"
        model = GeneralizedLinearRegression(
            family=family, regParam=RIDGE, tol=1e-3
        ).fit(vectors)
        return cls(
            model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
        )

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as Parquet. Fails if ``path`` already exists."""
        coefficients = {"intercept": self.intercept, **self.weights}
        row = spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in coefficients.items())
        )
        row.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        coefficients = spark.read.parquet(path).first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)
