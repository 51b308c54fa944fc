"""Star schema marts: the budget execution fact table and its two dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.text import surrogate_key
from erario.operators.ranking import min_row_per_key, with_row_number
from erario.plans.warehouse.unified import execution_rate, source_ordinal

FACT_GRAIN = ("fiscal_year", "inciso", "denominacion_inciso", "categoria")


def _execution_id() -> Column:
    return surrogate_key(*FACT_GRAIN).alias("execution_id")


def source_count() -> Column:
    """Count distinct sources with a bitmask, avoiding the extra shuffle of a distinct count."""
    source_bit = F.call_function("shiftleft", F.lit(1), source_ordinal())
    return F.bit_count(F.bit_or(source_bit)).cast("bigint")


def build_execution_facts(enriched_df: DataFrame) -> DataFrame:
    """Aggregate totals and average line rates by year, agency, agency name and category."""
    return (
        enriched_df.groupBy(*FACT_GRAIN)
        .agg(
            F.sum("credito_vigente").alias("total_credito_vigente"),
            F.sum("ejecucion").alias("total_ejecucion"),
            F.avg("execution_rate_pct").alias("avg_execution_rate_pct"),
            F.avg("credito_yoy_pct_change").alias("avg_credito_yoy_pct_change"),
            F.count("*").alias("record_count"),
            source_count().alias("source_count"),
        )
        .select(_execution_id(), "*")
    )


def select_line_amounts(unified_df: DataFrame) -> DataFrame:
    """Project budget lines onto the fact table's grain columns and additive measures."""
    return unified_df.select(
        *FACT_GRAIN,
        F.col("credito_vigente").alias("total_credito_vigente"),
        F.col("ejecucion").alias("total_ejecucion"),
        F.lit(1).cast("bigint").alias("record_count"),
    )


def fact_totals(amounts_df: DataFrame) -> DataFrame:
    """Aggregate line amounts to the fact grain, returning only keys and additive measures."""
    measures = ("total_credito_vigente", "total_ejecucion", "record_count")
    totals_df = amounts_df.groupBy(*FACT_GRAIN).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return totals_df.select(_execution_id(), "*")


def build_reported_execution_facts(unified_df: DataFrame) -> DataFrame:
    """Build facts from lines where unreported spending is null, excluding nulls from rates."""
    is_reported = F.col("ejecucion").isNotNull()
    return unified_df.groupBy(*FACT_GRAIN).agg(
        F.sum("credito_vigente").alias("total_credito_vigente"),
        F.sum("ejecucion").alias("total_ejecucion"),
        F.avg(F.when(is_reported, execution_rate())).alias("avg_execution_rate_pct"),
        F.count("*").alias("record_count"),
        F.count("ejecucion").alias("known_execution_count"),
    )


def build_agency_dimension(
    credits_df: DataFrame, extractions_df: DataFrame
) -> DataFrame:
    """Select each agency's first name in sort order, preferring credit files over PDFs.

    An agency missing from the credit files has no canonical name, so its staged PDF names match
    those in the unified table and the canonical name join can be skipped.
    """
    credit_names_df = credits_df.select(
        F.col("org_id").alias("inciso"),
        F.lit(1).alias("trust"),
        F.col("org_nombre").alias("name"),
    )
    pdf_names_df = extractions_df.select(
        "inciso", F.lit(2).alias("trust"), F.col("denominacion_inciso").alias("name")
    )
    agencies_df = min_row_per_key(credit_names_df.unionByName(pdf_names_df), "inciso")
    return agencies_df.selectExpr("inciso", "name AS denominacion_inciso")


def build_category_dimension(lines_df: DataFrame) -> DataFrame:
    """Number distinct categories from 1 in name order. They are free text, so high-cardinality."""
    categories_df = (
        lines_df.select("categoria").filter(F.col("categoria").isNotNull()).distinct()
    )
    return with_row_number(categories_df, ["categoria"], "category_id")
