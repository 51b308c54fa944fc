"""Entry points for auditing and profiling the warehouse and its raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.operators import profiles
from erario.plans.audits import consistency, estimates
from erario.plans.warehouse.models import open_models
from erario.plans.warehouse.staging import CREDIT_AMOUNTS
from erario.sources.inputs import InputTables

SAMPLE_ROWS = 3


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the null and blank values in every column of the raw tables."""
    return profiles.null_profile(InputTables(spark, source_dir))


def raw_table_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first three distinct rows of every raw table as a preview of its contents."""
    return profiles.sample_rows(InputTables(spark, source_dir), SAMPLE_ROWS)


def credit_numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the three amount columns per credit source, with exact quartiles."""
    credits = open_models(spark, source_dir).stg_budget_credits
    return profiles.numeric_profile(
        credits.select("data_source", *CREDIT_AMOUNTS), ["data_source"]
    )


def credit_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles of each agency's current credit in one pass."""
    return estimates.estimate_credit_quartiles(
        open_models(spark, source_dir).stg_budget_credits
    )


def budget_distinct_counts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct agencies, categories and budget keys per year and overall."""
    return estimates.estimate_distinct_counts(
        open_models(spark, source_dir).int_budget_unified
    )


def credit_staging_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows and amounts that credit staging silently drops or sets to null."""
    return consistency.audit_staging_losses(InputTables(spark, source_dir))


def coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which sources cover each year and whether they include execution amounts."""
    models = open_models(spark, source_dir)
    return consistency.compute_source_coverage(
        models.stg_budget_credits, models.stg_pdf_extractions
    )


def source_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find agency-year pairs whose amounts may be double-counted across sources."""
    return consistency.find_overlapping_sources(
        open_models(spark, source_dir).int_budget_unified
    )


def repeated_budget_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the budget keys that occur more than once."""
    return consistency.find_duplicate_keys(
        open_models(spark, source_dir).int_budget_unified
    )


def orphan_fact_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the fact rows that violate referential integrity with the agency dimension."""
    models = open_models(spark, source_dir, warehouse_dir)
    return consistency.find_orphan_facts(models.amounts, models.dim_incisos)


def agency_name_variants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the name variants that split an agency's fact rows and fan out its forecast rows."""
    models = open_models(spark, source_dir, warehouse_dir)
    return consistency.find_name_variants(models.amounts, models.dim_incisos)
