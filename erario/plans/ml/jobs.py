"""Entry points that train, evaluate and apply the models.

Facts are read from ``warehouse_dir`` if it is given and derived from the raw tables otherwise.
Models and chart data are saved in ``model_dir``, which defaults to a new shared scratch directory.
Jobs that apply the forecast model load it from there, and train one only if none exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.operators.regression import LinearModel
from erario.plans.ml import analysis, clusters, forecast
from erario.plans.ml.analysis import FORECAST_MODEL
from erario.plans.warehouse.models import FACTS, Models, open_models, read_complete_mart
from erario.session import checkpoint_to_shared_dir, new_scratch_dir
from erario.sources import paths


def _prepare_examples(models: Models) -> DataFrame:
    return models.reusable(forecast.build_examples(models.fct_budget_execution))


def _load_forecast_model(
    spark: SparkSession, examples: DataFrame, model_dir: str | None
) -> LinearModel:
    path = f"{model_dir or new_scratch_dir(spark, 'models')}/{FORECAST_MODEL}"
    if not paths.list_committed_dirs(spark, path):
        forecast.train(examples).save(spark, path)
    return LinearModel.load(spark, path)


def forecast_model_fit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the credit forecast model, overwrite any saved one and return its coefficients."""
    facts = open_models(spark, source_dir, warehouse_dir).fct_budget_execution
    model = forecast.train(forecast.build_examples(facts))
    return model.save(
        spark, f"{model_dir or new_scratch_dir(spark, 'models')}/{FORECAST_MODEL}"
    )


def forecast_model_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the forecast model's regression metrics on the fact table."""
    examples = _prepare_examples(open_models(spark, source_dir, warehouse_dir))
    return forecast.evaluate(_load_forecast_model(spark, examples, model_dir), examples)


def forecast_next_year(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top 15 predicted credits for the year after the latest, and save chart data."""
    model_dir = model_dir or new_scratch_dir(spark, "models")
    examples = _prepare_examples(open_models(spark, source_dir, warehouse_dir))
    model = _load_forecast_model(spark, examples, model_dir)
    return analysis.save_predictions(model, examples, model_dir)


def forecast_agency_budgets(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast every agency's budget from the latest year covered by a credit file.

    This prevents a year that an LLM misread from a PDF from becoming the base year.
    """
    models = open_models(spark, source_dir, warehouse_dir)
    examples = _prepare_examples(models)
    model = _load_forecast_model(spark, examples, model_dir)
    base_year = forecast.get_latest_year(models.stg_budget_credits)
    predictions = forecast.predict_next_year(model, examples, base_year)
    return forecast.aggregate_agency_forecasts(predictions, models.dim_incisos)


def forecast_backtest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run an expanding-window backtest, predicting each credit year from earlier years only."""
    models = open_models(spark, source_dir, warehouse_dir)
    credit_years = models.stg_budget_credits.select("fiscal_year").distinct().collect()
    test_years = sorted(year for (year,) in credit_years)[1:]
    return forecast.backtest(_prepare_examples(models), set(test_years))


def agency_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the per-agency spending features used for clustering."""
    facts = open_models(spark, source_dir, warehouse_dir).fct_budget_execution
    return clusters.compute_spending_features(facts)


def agency_clusters(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Group the agencies into five clusters, and save the model, assignments and chart data."""
    model_dir = model_dir or new_scratch_dir(spark, "models")
    models = open_models(spark, source_dir, warehouse_dir)
    facts = models.reusable(models.fct_budget_execution.select(*clusters.FACT_COLUMNS))
    assignments = analysis.save_clusters(facts, model_dir)
    return assignments.orderBy("centroid_id", assignments["avg_budget"].desc())


def agency_cluster_profiles(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster the agencies and summarize each cluster by its means and top-funded members."""
    return clusters.summarize_clusters(
        agency_clusters(spark, source_dir, warehouse_dir, model_dir)
    )


def agency_clusters_repeatable(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the agencies deterministically, so the result is reproducible from the features."""
    features = checkpoint_to_shared_dir(
        agency_features(spark, source_dir, warehouse_dir)
    )
    return clusters.assign_deterministic_clusters(features)


def analyse_warehouse(
    spark: SparkSession,
    source_dir: str | None = None,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Save reports, forecasts and clusters from one stored fact table; return control totals.

    Both models are always retrained. Without a ``warehouse_dir``, the fact table is first built
    from ``source_dir``.
    """
    if not (source_dir or warehouse_dir):
        raise ValueError(
            "The analysis needs a warehouse_dir, or a source_dir to build one from."
        )
    if not warehouse_dir:
        warehouse_dir = new_scratch_dir(spark, "warehouse")
        open_models(spark, source_dir).publish_table(FACTS, warehouse_dir)
    facts = read_complete_mart(spark, warehouse_dir, FACTS)
    results = analysis.save_models_and_results(
        facts, model_dir or new_scratch_dir(spark, "models")
    )
    return analysis.compute_control_totals(results)
