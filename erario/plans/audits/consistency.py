"""Consistency audits for dropped rows, duplicate keys, overlapping sources and name variants."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erario.frames import union_all
from erario.functions.numbers import as_amount, has_thousands_separators
from erario.functions.text import KEY_NULL_MARKER, is_blank
from erario.operators.joins import join_lookup
from erario.plans.warehouse import marts
from erario.plans.warehouse.staging import CREDIT_AMOUNTS, CREDIT_LAYOUTS, CreditLayout
from erario.plans.warehouse.unified import LINE_COLUMNS, budget_id
from erario.session import checkpoint_to_shared_dir

# Maps each data source to its credit column in the overlap report.
SOURCE_COLUMNS = {
    "credits_2011_2019": "credito_int",
    "credits_2020_resumen": "credito_str",
    "credits_2021": "credito_2021",
    "pdf_extraction": "credito_pdf",
}


def audit_staging_losses(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows staging drops and the amounts it cannot parse, per credit source and year."""
    return union_all(
        _audit_layout_losses(raw_tables[layout.table], layout)
        for layout in CREDIT_LAYOUTS
    )


def _audit_layout_losses(raw_df: DataFrame, layout: CreditLayout) -> DataFrame:
    year = F.col(layout.columns["fiscal_year"])
    is_staged = year.isNotNull() & F.col(layout.columns["org_id"]).isNotNull()
    amount_columns = sorted({layout.columns[amount] for amount in CREDIT_AMOUNTS})
    string_columns = [
        name
        for name in amount_columns
        if isinstance(raw_df.schema[name].dataType, StringType)
    ]

    def count_matching_values(predicate: Callable[[str], Column]) -> Column:
        return sum(
            (F.count_if(is_staged & predicate(column)) for column in string_columns),
            F.lit(0).cast("bigint"),
        )

    def is_unparseable(column: str) -> Column:
        return as_amount(column).isNull() & ~is_blank(column)

    def is_unparseable_with_separators(column: str) -> Column:
        return as_amount(column).isNull() & has_thousands_separators(column)

    source = F.lit(layout.data_source).alias("data_source")
    return raw_df.groupBy(source, year.alias("fiscal_year")).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_staged).alias("dropped_rows"),
        F.count_if(is_staged).alias("staged_rows"),
        count_matching_values(is_blank).alias("blank_amounts"),
        count_matching_values(is_unparseable).alias("unreadable_amounts"),
        count_matching_values(is_unparseable_with_separators).alias(
            "thousands_amounts"
        ),
    )


def compute_source_coverage(credits: DataFrame, extractions: DataFrame) -> DataFrame:
    """Count total rows and rows with credit or execution amounts, per year and source."""
    pdf_credits = extractions.withColumnsRenamed(
        {"inciso": "org_id", "monto": "monto_vigente"}
    )
    counts = (
        credits.unionByName(pdf_credits, allowMissingColumns=True)
        .groupBy("fiscal_year", "data_source")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("org_id").alias("agency_count"),
            F.count("monto_vigente").alias("credit_rows"),
            F.count("monto_ejecutado").alias("execution_rows"),
        )
    )
    execution_rows = F.col("execution_rows")
    coverage = F.when(execution_rows == 0, "missing").when(
        execution_rows == F.col("row_count"), "complete"
    )
    return counts.withColumn("execution_coverage", coverage.otherwise("partial"))


def find_overlapping_sources(unified: DataFrame) -> DataFrame:
    """Return agency-year pairs reported by multiple sources, with per-source and total credit."""
    source_conditions = {
        column: F.col("data_source") == source
        for source, column in SOURCE_COLUMNS.items()
    }
    credit = F.col("credito_vigente")
    return (
        unified.groupBy("inciso", "fiscal_year")
        .agg(
            marts.source_count().alias("source_count"),
            *[
                F.sum(F.when(condition, credit)).alias(column)
                for column, condition in source_conditions.items()
            ],
            F.sum(credit).alias("credito_total"),
        )
        .filter(F.col("source_count") > 1)
    )


def find_duplicate_keys(unified: DataFrame) -> DataFrame:
    """Return duplicate budget keys, with separate counts of distinct rows and exact duplicates.

    Rows are grouped by the key columns, which shuffle more efficiently than their hash.
    """
    category = F.coalesce("categoria", F.lit(KEY_NULL_MARKER)).alias("categoria")
    return (
        unified.groupBy(*LINE_COLUMNS)
        .count()
        .groupBy("inciso", "fiscal_year", category, "data_source")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select(
            budget_id(),
            "*",
            (F.col("row_count") - F.col("distinct_rows")).alias("copy_count"),
        )
        .drop("categoria")
    )


def find_orphan_facts(amounts: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return the fact rows whose agency is missing from the agency dimension.

    The dimension includes every agency that has a name, so only rows with a null name are checked.
    """
    unnamed_rows = amounts.filter(
        F.col("denominacion_inciso").isNull() & F.col("inciso").isNotNull()
    )
    known_agencies = agencies.select("inciso", F.lit(True).alias("is_known"))
    return (
        join_lookup(marts.fact_totals(unnamed_rows), known_agencies, "inciso")
        .filter(F.col("is_known").isNull())
        .drop("denominacion_inciso", "total_ejecucion", "is_known")
    )


def find_name_variants(amounts: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return the year range and credit of each name variant, for agencies with multiple names."""
    variants = checkpoint_to_shared_dir(
        amounts.groupBy("inciso", "denominacion_inciso").agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            F.sum("record_count").alias("record_count"),
            F.sum("total_credito_vigente").alias("credito"),
        )
    )
    variant_counts = (
        variants.groupBy("inciso")
        .agg(F.count("*").alias("variant_count"))
        .join(
            agencies.withColumnRenamed("denominacion_inciso", "chosen"),
            "inciso",
            "left",
        )
    )
    is_dimension_name = F.coalesce(
        F.col("denominacion_inciso") == F.col("chosen"), F.lit(False)
    )
    return (
        join_lookup(variants, variant_counts, "inciso")
        .filter(F.col("variant_count") > 1)
        .select(
            "inciso",
            "denominacion_inciso",
            "variant_count",
            "first_year",
            "last_year",
            "record_count",
            "credito",
            is_dimension_name.alias("is_dimension_name"),
        )
    )
