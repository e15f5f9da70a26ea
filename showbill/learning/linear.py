"""Linear models over named features, fitted with MLlib, stored as tables and scored as column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Features = dict[str, Column]

_INTERCEPT = "intercept"
_PRIOR_WEIGHT = 1e-3

# Default fraction of each feature's training distribution to winsorise at each tail. This stops placeholders, such
# as an online venue's capacity of two billion, from distorting the fit or producing extreme predictions.
OUTLIER_FRACTION = 0.005


class Term(NamedTuple):
    """A feature's coefficient and clipping bounds."""

    weight: float
    lowest: float
    highest: float


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Callers must supply features under the names used in training."""

    intercept: float
    terms: Mapping[str, Term]

    def effect(self, features: Features) -> Column:
        """Return the weighted sum of any subset of the features, excluding the intercept."""
        terms = ((self.terms[name], value) for name, value in features.items())
        return sum(
            (
                _clip_feature(value, term.lowest, term.highest) * term.weight
                for term, value in terms
            ),
            F.lit(0.0),
        )

    def score(self, features: Features) -> Column:
        """Return the prediction of a linear regression, or the log-odds of a logistic regression."""
        return self.effect(features) + self.intercept

    def probability(self, features: Features) -> Column:
        return 1 / (1 + F.exp(-self.score(features)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per term, so it can be published in the same snapshot as its scores."""
        terms = {_INTERCEPT: Term(self.intercept, 1.0, 1.0), **self.terms}
        records = [{"term": name, **term._asdict()} for name, term in terms.items()]
        return spark.createDataFrame(pa.Table.from_pylist(records))

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        terms = {name: Term(*values) for name, *values in df.collect()}
        return cls(terms.pop(_INTERCEPT).weight, terms)


def fit_linear(
    df: DataFrame, features: Features, label: Column, outliers: float = OUTLIER_FRACTION
) -> LinearModel:
    """Fit a ridge regression using the normal equation solver."""
    estimator = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    return _fit(estimator, df, features, label, outliers)


def fit_logistic(
    df: DataFrame, features: Features, label: Column, outliers: float = OUTLIER_FRACTION
) -> LinearModel:
    """Fit a logistic regression with light L2 regularisation."""
    estimator = LogisticRegression(
        family="binomial", regParam=1e-2, tol=1e-4, weightCol="weight"
    )
    return _fit(estimator, df, features, label, outliers)


def rounded_quantiles(value: Column, probabilities: list[float]) -> Column:
    """Compute exact quantiles after rounding to two decimal places, which keeps cardinality low for small values.

    Approximate quantiles depend on row order, which would make the fitted models nondeterministic.
    """
    return F.percentile(F.rint(value * 100) / 100, probabilities)


def _clip_feature(feature: Column, lower_bound: float, upper_bound: float) -> Column:
    """Cast a feature to double and clip it to the bounds. Null maps to the lower bound."""
    return F.least(
        F.greatest(feature.cast("double"), F.lit(lower_bound)), F.lit(upper_bound)
    )


def _compute_clip_bounds(
    examples: DataFrame, feature_names: list[str], outliers: float
) -> dict[str, list[float]]:
    """Compute quantile clipping bounds for each feature. Boolean features keep [0, 1], however imbalanced."""
    dtypes = dict(examples.dtypes)
    numeric_cols = [name for name in feature_names if dtypes[name] != "boolean"]
    quantiles = [
        rounded_quantiles(F.col(name), [outliers, 1 - outliers]).alias(name)
        for name in numeric_cols
    ]
    bounds = examples.agg(*quantiles).first().asDict()
    return {name: bounds.get(name) or [0.0, 1.0] for name in feature_names}


def _fit(
    estimator: Estimator,
    df: DataFrame,
    features: Features,
    label: Column,
    outliers: float,
) -> LinearModel:
    if not 0 <= outliers < 0.5:
        raise ValueError("outliers must be at least 0 and below 0.5")
    examples = df.withColumns({**features, "label": label.cast("double")})
    clip_bounds = _compute_clip_bounds(examples, list(features), outliers)
    values = F.array(
        *[_clip_feature(F.col(name), *bounds) for name, bounds in clip_bounds.items()]
    )
    # Low-weight synthetic rows act as a weak prior, keeping the fit defined for empty data or a constant label.
    prior = df.sparkSession.range(0, 4, numPartitions=1).select(
        F.array_repeat(F.getbit("id", F.lit(0)).cast("double"), len(features)),
        F.getbit("id", F.lit(1)).cast("double"),
        F.lit(_PRIOR_WEIGHT),
    )
    training = (
        examples.select(values, "label", F.lit(1.0))
        .union(prior)
        .toDF("values", "label", "weight")
    )
    model = estimator.fit(
        training.withColumn("features", array_to_vector(F.col("values")))
    )
    weights = dict(zip(features, map(float, model.coefficients), strict=True))
    return LinearModel(
        float(model.intercept),
        {name: Term(weights[name], *clip_bounds[name]) for name in features},
    )
