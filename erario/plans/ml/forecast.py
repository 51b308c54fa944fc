"""Linear regression on the credit of each fact row: training, prediction and backtesting."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.functions.numbers import to_billions
from erario.functions.text import chart_label
from erario.operators.ranking import top_k
from erario.operators.regression import (
    INTERCEPT,
    LinearModel,
    Moments,
    compute_regression_metrics,
)

LABEL = "total_credito_vigente"
PREDICTION = "predicted_total_credito_vigente"
FEATURES = ("fiscal_year", "inciso", "yoy_change", "exec_rate")

CHART_BARS = 10
CHART_LABEL_WIDTH = 25


def build_examples(facts: DataFrame) -> DataFrame:
    """Select each fact row's features and label, plus the agency name shown in forecasts."""
    return facts.select(
        "fiscal_year",
        "inciso",
        F.coalesce("avg_credito_yoy_pct_change", F.lit(0.0)).alias("yoy_change"),
        F.coalesce("avg_execution_rate_pct", F.lit(0.0)).alias("exec_rate"),
        LABEL,
        "denominacion_inciso",
    )


def _filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col(LABEL) > 0)


def train(examples: DataFrame) -> LinearModel:
    """Fit the model on the :func:`build_examples` rows that have a positive credit."""
    return LinearModel.fit(_filter_training_rows(examples), FEATURES, LABEL)


def evaluate(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Compute regression metrics on the :func:`build_examples` rows that have a positive credit."""
    return compute_regression_metrics(
        _filter_training_rows(examples), F.col(LABEL), model.prediction()
    )


def predict_next_year(
    model: LinearModel, examples: DataFrame, base_year: int | None
) -> DataFrame:
    """Shift the base year's :func:`build_examples` rows forward one year and predict their credit."""
    return (
        examples.filter((F.col("fiscal_year") == base_year) & F.col(LABEL).isNotNull())
        .withColumn("fiscal_year", F.col("fiscal_year") + 1)
        .withColumn(PREDICTION, model.prediction())
    )


def get_latest_year(df: DataFrame) -> int | None:
    """Return the maximum ``fiscal_year``. Using it as a literal enables partition pruning."""
    return df.agg(F.max("fiscal_year")).first()[0]


def get_top_predictions(
    model: LinearModel, examples: DataFrame, k: int = 15
) -> DataFrame:
    """Return the top ``k`` (prediction, agency name) pairs for the year after the latest.

    Every agency has at least one name (possibly null), so the top ``k`` pairs always come from
    the top ``k`` predictions. The limit can therefore be applied before the join.
    """
    top_predictions = (
        predict_next_year(model, examples, get_latest_year(examples))
        .select("inciso", PREDICTION, F.col(LABEL).alias("actual"))
        .orderBy(F.desc(PREDICTION), "inciso", F.desc("actual"))
        .limit(k)
    )
    agency_names = examples.select("inciso", "denominacion_inciso").distinct()
    order = [F.desc(PREDICTION), "inciso", "denominacion_inciso", F.desc("actual")]
    return top_k(agency_names.join(F.broadcast(top_predictions), "inciso"), order, k)


def build_chart_data(predictions: DataFrame) -> DataFrame:
    """Build predicted vs. actual bar chart data from the first :func:`get_top_predictions` rows."""
    return predictions.filter(F.col("rank_no") <= CHART_BARS).select(
        "rank_no",
        chart_label("inciso", "denominacion_inciso", CHART_LABEL_WIDTH).alias("label"),
        to_billions("actual").alias("actual_billions"),
        to_billions(PREDICTION).alias("predicted_billions"),
    )


def aggregate_agency_forecasts(
    predictions: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Sum :func:`predict_next_year` output per agency and join its name from the dimension."""
    totals = predictions.groupBy("inciso").agg(
        F.max("fiscal_year").alias("forecast_year"),
        F.count("*").alias("fact_rows"),
        F.sum(LABEL).alias("actual_credit"),
        F.sum(PREDICTION).alias("predicted_credit"),
    )
    return totals.join(agencies, "inciso", "left").select(
        *agencies.columns, *totals.columns[1:]
    )


def backtest(examples: DataFrame, test_years: Collection[int]) -> DataFrame:
    """Compute each test year's errors for a model fitted on earlier :func:`build_examples` rows.

    ``examples`` is scanned twice regardless of the number of years: once to compute the yearly
    moments from which all models are solved, and once to score each year with its own model. Only
    one small row per year is collected and broadcast.
    """
    training_rows = _filter_training_rows(examples)
    yearly_moments = (
        training_rows.groupBy("fiscal_year")
        .agg(*Moments.aggregates([*FEATURES, LABEL]))
        .collect()
    )
    model_rows, prior_moments = [], None
    for row in sorted(yearly_moments, key=lambda row: row["fiscal_year"]):
        if prior_moments and row["fiscal_year"] in test_years:
            coefficients = LinearModel.solve(prior_moments, FEATURES).coefficients
            slopes = [coefficients[feature] for feature in FEATURES]
            model_rows.append(
                (
                    row["fiscal_year"],
                    prior_moments.count,
                    prior_moments.means[-1],
                    coefficients[INTERCEPT],
                    slopes,
                )
            )
        prior_moments = (
            prior_moments.merged(Moments.from_row(row))
            if prior_moments
            else Moments.from_row(row)
        )

    schema = (
        "test_year bigint, training_rows bigint, mean_label double, intercept double, "
        "slopes array<double>"
    )
    models = F.broadcast(create_local_df(examples.sparkSession, model_rows, schema))
    weighted_features = [
        F.col(feature) * F.col("slopes")[i] for i, feature in enumerate(FEATURES)
    ]
    error = F.col(LABEL) - sum(weighted_features, F.col("intercept"))
    return (
        training_rows.join(models, F.col("fiscal_year") == F.col("test_year"))
        .groupBy("test_year", "training_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
            F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
            F.avg(F.abs(F.col(LABEL) - F.col("mean_label"))).alias(
                "baseline_absolute_error"
            ),
        )
    )
