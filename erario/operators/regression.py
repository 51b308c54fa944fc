"""Least squares regression from a single aggregation over the data.

Means and covariances are sufficient statistics for the fit. Spark computes them in one pass and
they can be merged across groups, so that pass supports any number of fits over unions of groups.
Constant and collinear features are handled in closed form rather than iteratively.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.operators.quantiles import MEDIAN_RANKS, Distribution
from erario.sources.tables import read_table, write_table

INTERCEPT = "intercept"
MODEL_SCHEMA = "term string, coefficient double, training_rows bigint"

# Relative differences below this are treated as floating-point error.
VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The count, means and population covariances of a set of columns, with the label last."""

    count: int
    means: np.ndarray
    covariances: np.ndarray

    @staticmethod
    def aggregates(columns: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions whose result :meth:`from_row` parses."""
        pairs = combinations_with_replacement(columns, 2)
        return [
            F.count("*").alias("rows"),
            F.array(*[F.avg(column) for column in columns]).alias("means"),
            F.array(*[F.covar_pop(left, right) for left, right in pairs]).alias(
                "covariances"
            ),
        ]

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Parse one result row of :meth:`aggregates`."""
        num_cols = len(row["means"])
        upper = np.zeros((num_cols, num_cols))
        upper[np.triu_indices(num_cols)] = row["covariances"]
        return cls(row["rows"], np.array(row["means"]), upper + np.triu(upper, 1).T)

    def merged(self, other: Moments) -> Moments:
        """Return the moments of the union of both sets of rows."""
        count = self.count + other.count
        weight = self.count / count
        other_weight = other.count / count
        delta = other.means - self.means
        within_cov = weight * self.covariances + other_weight * other.covariances
        return Moments(
            count,
            self.means + other_weight * delta,
            within_cov + weight * other_weight * np.outer(delta, delta),
        )


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by term, including the intercept. A model fitted on empty input has none."""

    coefficients: Mapping[str, float]
    training_rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
        """Fit by ordinary least squares. Features and label must not be null."""
        row = df.agg(*Moments.aggregates([*features, label])).first()
        return cls.solve(Moments.from_row(row), features) if row["rows"] else cls({}, 0)

    @classmethod
    def solve(cls, moments: Moments, features: Sequence[str]) -> LinearModel:
        """Solve the normal equations on standardised features; constant ones get coefficient 0."""
        means = moments.means[:-1]
        covariances = moments.covariances[:-1, :-1]
        stddevs = np.sqrt(np.diag(covariances))
        scale = 1 / np.where(
            stddevs > VARIANCE_TOLERANCE * np.abs(means), stddevs, np.inf
        )
        correlations = covariances * np.outer(scale, scale)
        label_covariances = moments.covariances[:-1, -1] * scale
        slopes = (
            np.linalg.lstsq(correlations, label_covariances, rcond=VARIANCE_TOLERANCE)[
                0
            ]
            * scale
        )
        intercept = float(moments.means[-1] - slopes @ means)
        return cls(
            {INTERCEPT: intercept, **dict(zip(features, slopes.tolist()))},
            moments.count,
        )

    def prediction(self) -> Column:
        """Return a column expression that predicts the label from the feature columns."""
        intercept = F.lit(self.coefficients.get(INTERCEPT)).cast("double")
        slopes = sorted(
            item for item in self.coefficients.items() if item[0] != INTERCEPT
        )
        return sum((F.col(feature) * slope for feature, slope in slopes), intercept)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Save the model as a coefficient table, overwriting any existing one, and return it."""
        terms = [
            (term, value, self.training_rows)
            for term, value in self.coefficients.items()
        ]
        return write_table(
            create_local_df(spark, terms, MODEL_SCHEMA).coalesce(1), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved model."""
        terms = read_table(spark, path, MODEL_SCHEMA).collect()
        coefficients = {row["term"]: row["coefficient"] for row in terms}
        return cls(coefficients, terms[0]["training_rows"] if terms else 0)


def compute_regression_metrics(
    df: DataFrame, label: Column, prediction: Column
) -> DataFrame:
    """Return one row of six standard regression metrics; the median absolute error is exact.

    ``df`` is read three times and should be materialised or checkpointed.
    """
    scored_df = df.select(label.alias("label"), prediction.alias("prediction"))
    error = F.col("label") - F.col("prediction")
    log_error = F.log1p("label") - F.log1p(F.greatest("prediction", F.lit(0.0)))

    def explained_variance_ratio(residual_variance: Column) -> Column:
        return F.when(
            F.min("label") < F.max("label"),
            1 - F.try_divide(residual_variance, F.var_pop("label")),
        )

    abs_errors = Distribution(
        scored_df.select(F.abs(error).alias("miss")), keys=[], value="miss"
    )
    middle_values_df = abs_errors.values_at(MEDIAN_RANKS)
    median = middle_values_df.select(
        (F.col("lower_middle") + F.col("upper_middle")) / 2
    ).first()[0]
    return scored_df.agg(
        F.count("*").alias("evaluated_rows"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error * error).alias("mean_squared_error"),
        F.avg(log_error * log_error).alias("mean_squared_log_error"),
        F.lit(median).cast("double").alias("median_absolute_error"),
        explained_variance_ratio(F.avg(error * error)).alias("r2_score"),
        explained_variance_ratio(F.var_pop(error)).alias("explained_variance"),
    )
