"""Entry points for the budget reports.

If ``warehouse_dir`` is given, a report reads the tables built there. Otherwise it derives only the
models it needs from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.plans.reports import spending
from erario.plans.warehouse import marts
from erario.plans.warehouse.models import open_models
from erario.session import checkpoint_to_shared_dir


def fact_preview(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 20 fact rows, ordered by latest year and then by largest credit."""
    facts = open_models(spark, source_dir, warehouse_dir).fct_budget_execution
    return spending.largest_recent_facts(facts)


def fact_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize the fact table in one row."""
    return spending.summary(open_models(spark, source_dir, warehouse_dir).fact_totals)


def yearly_credit_vs_execution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare total credit with total execution for each year."""
    return spending.yearly_totals(open_models(spark, source_dir, warehouse_dir).amounts)


def top_funded_agencies(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Rank the top ten agencies by total credit, across all years or for a given ``year``."""
    return spending.top_agencies(
        open_models(spark, source_dir, warehouse_dir).amounts, year=year
    )


def dashboard_top_agencies_by_year(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the top ten agency names by total credit within each year."""
    return spending.rank_agency_names_by_year(
        open_models(spark, source_dir, warehouse_dir).amounts
    )


def agency_execution_rate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the percentage of credit spent per agency and year."""
    models = open_models(spark, source_dir, warehouse_dir)
    return spending.compute_execution_rates(models.amounts, models.dim_incisos)


def yearly_credit_change(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the year-over-year change in total credit per agency and category."""
    return spending.compute_yoy_change(
        open_models(spark, source_dir, warehouse_dir).amounts
    )


def agency_budget_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a linear trend to each agency's yearly credit and extrapolate it by one year."""
    return spending.fit_budget_trends(
        open_models(spark, source_dir, warehouse_dir).amounts
    )


def star_agency_category_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate credit and execution by agency and category, and join both dimensions."""
    models = open_models(spark, source_dir, warehouse_dir)
    totals = checkpoint_to_shared_dir(
        spending.sum_credit_and_execution(models.amounts, "inciso", "categoria")
    )
    categories = (
        models.dim_categories
        if warehouse_dir
        else marts.build_category_dimension(totals)
    )
    return spending.compute_category_shares(totals, models.dim_incisos, categories)


def unit_program_execution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drill down from agencies to executing units and programs, counting mid-year adjustments."""
    return spending.summarize_unit_execution(
        open_models(spark, source_dir).stg_budget_credits
    )
