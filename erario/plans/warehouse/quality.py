"""Data quality checks for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from erario.operators.checks import Check, NotNull, Relationship, Unique, run_checks
from erario.plans.warehouse.models import FACTS, VIEWS, Models

WAREHOUSE_CHECKS = (
    NotNull("stg_budget_credits", "fiscal_year"),
    NotNull("stg_budget_credits", "org_id"),
    NotNull("stg_pdf_extractions", "inciso"),
    NotNull("stg_pdf_extractions", "fiscal_year"),
    NotNull("int_budget_unified", "budget_id"),
    NotNull("int_budget_unified", "fiscal_year"),
    NotNull("int_budget_enriched", "budget_id"),
    NotNull("fct_budget_execution", "execution_id"),
    NotNull("fct_budget_execution", "fiscal_year"),
    NotNull("fct_budget_execution", "inciso"),
    Unique("fct_budget_execution", "execution_id"),
    Relationship("fct_budget_execution", "inciso", "dim_incisos", "inciso"),
    NotNull("dim_incisos", "inciso"),
    Unique("dim_incisos", "inciso"),
    NotNull("dim_categories", "categoria"),
    NotNull("dim_categories", "category_id"),
    Unique("dim_categories", "categoria"),
    Unique("dim_categories", "category_id"),
)


def check_models(
    models: Models,
    stored_marts: Mapping[str, DataFrame] | None = None,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Run the checks and return one row each, with its failures, status and rows checked.

    Mart checks run against ``stored_marts`` if given. All view checks share a single scan.
    """

    def get_checked_columns(model: str) -> list[str]:
        return sorted({check.column for check in checks if check.model == model})

    marts = stored_marts or models.mart_keys(get_checked_columns(FACTS))
    lineage_df = models.traced({name: get_checked_columns(name) for name in VIEWS})
    return run_checks(
        {**marts, **{name: getattr(models, name) for name in VIEWS}}, checks, lineage_df
    )
