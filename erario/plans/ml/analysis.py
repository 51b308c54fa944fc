"""Steps that train, save and apply the models, and the analysis pipeline that combines them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.frames import union_all
from erario.operators.kmeans import ClusterModel
from erario.operators.regression import LinearModel
from erario.plans.ml import clusters, forecast
from erario.plans.reports import spending
from erario.session import checkpoint_to_shared_dir, run_in_parallel
from erario.sources.tables import write_table

FORECAST_MODEL = "credit_forecast_model"
CLUSTER_MODEL = "agency_cluster_model"

REPORTS = {
    "fact_preview": spending.largest_recent_facts,
    "fact_summary": spending.summary,
    "yearly_credit_vs_execution": spending.yearly_totals,
    "top_funded_agencies": spending.top_agencies,
}
# The column summed as each result's control total, for quick reconciliation between runs.
CONTROL_COLUMNS = {
    "fact_preview": "total_credito_vigente",
    "fact_summary": "total_budget",
    "yearly_credit_vs_execution": "ejecucion",
    "top_funded_agencies": "total_budget",
    "forecast_model_metrics": "mean_absolute_error",
    "forecast_next_year": forecast.PREDICTION,
    "agency_clusters": "avg_budget",
    "agency_cluster_profiles": "agency_count",
}


def save_predictions(
    model: LinearModel, examples: DataFrame, model_dir: str
) -> DataFrame:
    """Write next year's top predictions and their chart data, and return the predictions."""
    top_predictions = forecast.get_top_predictions(model, examples)
    top_predictions = write_table(top_predictions, f"{model_dir}/forecast_next_year")
    write_table(
        forecast.build_chart_data(top_predictions), f"{model_dir}/forecast_chart"
    )
    return top_predictions


def save_clusters(facts: DataFrame, model_dir: str) -> DataFrame:
    """Train and save the cluster model, write its assignments and chart data; return assignments."""
    spark = facts.sparkSession
    path = f"{model_dir}/{CLUSTER_MODEL}"
    features = checkpoint_to_shared_dir(clusters.compute_spending_features(facts))
    clusters.train(features).save(spark, path)
    assignments = clusters.join_agency_names(
        ClusterModel.load(spark, path).assign(features), facts
    )
    assignments = write_table(assignments, f"{model_dir}/agency_clusters")
    write_table(
        clusters.build_scatter_data(assignments), f"{model_dir}/cluster_scatter"
    )
    return assignments


def save_models_and_results(facts: DataFrame, model_dir: str) -> dict[str, DataFrame]:
    """Overwrite both models and all results in parallel, and return the stored results."""
    spark, results = facts.sparkSession, {}

    def save_result(name: str, df: DataFrame) -> None:
        results[name] = write_table(df, f"{model_dir}/{name}")

    def run_forecast() -> None:
        examples = forecast.build_examples(facts)
        path = f"{model_dir}/{FORECAST_MODEL}"
        forecast.train(examples).save(spark, path)
        model = LinearModel.load(spark, path)
        save_result("forecast_model_metrics", forecast.evaluate(model, examples))
        results["forecast_next_year"] = save_predictions(model, examples, model_dir)

    def run_clustering() -> None:
        results["agency_clusters"] = assignments = save_clusters(facts, model_dir)
        save_result("agency_cluster_profiles", clusters.summarize_clusters(assignments))

    report_tasks = {
        name: partial(save_result, name, build_report(facts))
        for name, build_report in REPORTS.items()
    }
    run_in_parallel(
        spark, {"forecast": run_forecast, "clusters": run_clustering, **report_tasks}
    )
    return results


def compute_control_totals(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return each result's row count and the sum of its control column."""
    return union_all(
        results[name].agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.sum(column).cast("double").alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )
