"""Job entry points for staging the raw tables and building and validating the warehouse.

Jobs that write output take a ``warehouse_dir`` and default to a new shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.operators.profiles import catalog_profile, describe_schemas
from erario.plans.warehouse import build, marts, refresh, staging, unified
from erario.plans.warehouse.models import (
    AGENCIES,
    CATEGORIES,
    DECLARED_YEARS,
    FACTS,
    open_models,
)
from erario.plans.warehouse.quality import check_models
from erario.session import new_scratch_dir
from erario.sources.inputs import RAW_TABLES, input_path, read_input
from erario.sources.registry import register_tables
from erario.sources.run_log import recorded_run
from erario.sources.tables import write_table


def register_raw_sources(
    spark: SparkSession, source_dir: str, database: str | None = None
) -> DataFrame:
    """Register the raw files as external tables and return each table's schema and size."""
    locations = {name: input_path(source_dir, name) for name in RAW_TABLES}
    return describe_schemas(register_tables(spark, locations, database))


def stg_budget_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the three credit layouts into one typed view, tagging each row with its source."""
    return open_models(spark, source_dir).publish_view("stg_budget_credits")


def stg_pdf_extractions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the PDF extractions that pass validation as a typed view."""
    return open_models(spark, source_dir).publish_view("stg_pdf_extractions")


def extraction_rejects(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the PDF records that fail staging validation, with their rejection reasons."""
    rejects_df = staging.get_rejected_extractions(
        read_input(spark, source_dir, staging.PDF_TABLE)
    )
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    return write_table(rejects_df, f"{warehouse_dir}/extraction_rejects")


def canonical_agency_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each agency's canonical name from the credit files, used to standardize PDF names."""
    return unified.get_canonical_names(
        open_models(spark, source_dir).stg_budget_credits
    )


def int_budget_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish credits and PDF records as a single view of budget lines."""
    return open_models(spark, source_dir).publish_view("int_budget_unified")


def int_budget_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a view of budget lines with lagged amounts, percent change and execution rate."""
    return open_models(spark, source_dir).publish_view("int_budget_enriched")


def _publish(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    return open_models(spark, source_dir).publish_table(name, warehouse_dir)


def fct_budget_execution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table, partitioned by year and clustered by agency and category."""
    return _publish(spark, source_dir, warehouse_dir, FACTS)


def dim_incisos(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the agency dimension, preferring names from credit files to those from PDFs."""
    return _publish(spark, source_dir, warehouse_dir, AGENCIES)


def dim_categories(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the category dimension, assigning IDs in name order."""
    return _publish(spark, source_dir, warehouse_dir, CATEGORIES)


def fact_missing_execution_as_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the facts, treating unreported spending as null rather than zero."""
    models = open_models(spark, source_dir)
    inputs = (models.stg_budget_credits, models.stg_pdf_extractions, models.names)
    return marts.build_reported_execution_facts(
        unified.unify(*inputs, unknown_execution=None)
    )


def fact_partition_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table and summarize each year partition, flagging undeclared years."""
    is_declared = F.col("fiscal_year").between(DECLARED_YEARS[0], DECLARED_YEARS[-1])
    facts_df = fct_budget_execution(spark, source_dir, warehouse_dir)
    return facts_df.groupBy("fiscal_year").agg(
        is_declared.alias("in_declared_range"),
        F.count("*").alias("fact_rows"),
        F.sum("record_count").alias("record_count"),
        F.min("inciso").alias("min_inciso"),
        F.max("inciso").alias("max_inciso"),
        F.sum("total_credito_vigente").alias("credito"),
    )


def refresh_late_source(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    late_table: str,
    database: str | None = None,
) -> DataFrame:
    """Incrementally refresh an existing warehouse from a new or appended raw credit table.

    Pass the ``database`` the marts are published in to register any new year partitions there.
    """
    late_layout = staging.get_layout(late_table)
    facts_df = refresh.apply_late_credits(
        spark, open_models(spark, source_dir), late_layout, warehouse_dir
    )
    if database:
        build.register_marts(spark, warehouse_dir, database)
    return facts_df


def publish_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str = "erario",
) -> DataFrame:
    """Rebuild the three marts, register them in the catalog and profile them from a new session."""
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    stored_marts = build.store_marts(
        spark, open_models(spark, source_dir), warehouse_dir
    )
    build.register_marts(spark, warehouse_dir, database)
    profile_df = catalog_profile(spark.newSession(), database, list(stored_marts))
    return create_local_df(spark, profile_df.collect(), profile_df.schema)


def quality_suite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the data quality checks on an existing warehouse, or on models computed from source."""
    return check_models(open_models(spark, source_dir, warehouse_dir)).drop(
        "rows_checked"
    )


def check_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Validate an existing warehouse in a standalone run, logged as failed if any check fails."""
    with recorded_run(spark, warehouse_dir, "check_warehouse") as failures:
        results_df = check_models(open_models(spark, source_dir, warehouse_dir))
        failures.extend(build.format_failed_checks(results_df))
        return build.save_check_results(results_df, warehouse_dir)


def build_and_test_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and validate all seven models, logging the run as failed if any check fails."""
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    with recorded_run(spark, warehouse_dir, "build_and_test_warehouse") as failures:
        results = build.build_and_check(
            spark, open_models(spark, source_dir), warehouse_dir
        )
        failures.extend(build.format_failed_checks(results))
    return build.build_model_report(results)
