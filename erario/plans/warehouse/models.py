"""Warehouse models, accessed by name and either derived from raw tables or read from storage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.lag import DerivedRows
from erario.plans.warehouse import marts, staging, unified
from erario.plans.warehouse.staging import (
    DEFAULT_RULES,
    PDF_SOURCE,
    PDF_TABLE,
    ExtractionRules,
)
from erario.session import checkpoint_to_shared_dir
from erario.sources.inputs import InputTables
from erario.sources.tables import is_complete, read_table, write_table

FACTS = "fct_budget_execution"
AGENCIES = "dim_incisos"
CATEGORIES = "dim_categories"

STAGING_VIEWS = ("stg_budget_credits", "stg_pdf_extractions")
UNIFIED = "int_budget_unified"
ENRICHED = "int_budget_enriched"
VIEWS = (*STAGING_VIEWS, UNIFIED, ENRICHED)
TABLE_SCHEMAS = {
    FACTS: (
        "execution_id string, fiscal_year bigint, inciso bigint, denominacion_inciso string, "
        "categoria string, total_credito_vigente double, total_ejecucion double, "
        "avg_execution_rate_pct double, avg_credito_yoy_pct_change double, "
        "record_count bigint, source_count bigint"
    ),
    AGENCIES: "inciso bigint, denominacion_inciso string",
    CATEGORIES: "categoria string, category_id bigint",
}
TABLE_LAYOUTS = {
    FACTS: {"partition_by": ("fiscal_year",), "cluster_by": ("inciso", "categoria")},
    AGENCIES: {"cluster_by": ("inciso",)},
    # Already sorted when the category IDs are assigned.
    CATEGORIES: {},
}

# Declared year range of the fact table. Years outside this range are still stored.
DECLARED_YEARS = range(2005, 2030)


class Models:
    """The seven models over a set of raw tables, exposed as lazily planned attributes."""

    def __init__(
        self,
        raw_tables: Mapping[str, DataFrame],
        rules: ExtractionRules = DEFAULT_RULES,
    ):
        self.raw = raw_tables
        self.rules = rules
        self._scanning = Lock()

    @cached_property
    def stg_budget_credits(self) -> DataFrame:
        return staging.stage_credits(self.raw)

    @cached_property
    def stg_pdf_extractions(self) -> DataFrame:
        return staging.stage_extractions(self.raw[PDF_TABLE], self.rules)

    @cached_property
    def int_budget_unified(self) -> DataFrame:
        return unified.unify(
            self.stg_budget_credits, self.stg_pdf_extractions, self.names
        )

    @cached_property
    def int_budget_enriched(self) -> DataFrame:
        def build_lines(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
            return Models(raw_tables, self.rules).lines

        # Agency row counts bound the series sizes, so skew detection can usually skip sampling.
        agency_counts_df = self.spellings.groupBy("inciso").agg(
            F.sum("count").alias("lines")
        )
        total_rows, max_rows = agency_counts_df.agg(
            F.sum("lines"), F.max("lines")
        ).first()
        names_df = unified.build_extraction_name_lookup(
            self._credit_spellings(), self.rules
        )
        return unified.enrich(
            self.lines,
            names_df,
            DerivedRows(self.raw, build_lines, total_rows, max_rows),
        )

    @cached_property
    def fct_budget_execution(self) -> DataFrame:
        return marts.build_execution_facts(self.int_budget_enriched)

    @cached_property
    def dim_incisos(self) -> DataFrame:
        return marts.build_agency_dimension(
            self._credit_spellings(), self.spellings.filter("from_pdf")
        )

    @cached_property
    def dim_categories(self) -> DataFrame:
        return marts.build_category_dimension(self.lines)

    @cached_property
    def lines(self) -> DataFrame:
        """Unified budget lines, before surrogate keys and canonical names are applied."""
        pdf_lines_df = unified.extractions_to_lines(self.stg_pdf_extractions)
        return unified.credits_to_lines(self.stg_budget_credits).unionByName(
            pdf_lines_df
        )

    @property
    def spellings(self) -> DataFrame:
        """Line counts by agency, name and source type, checkpointed so two marts share one scan."""
        with self._scanning:
            return self._spellings

    @cached_property
    def _spellings(self) -> DataFrame:
        from_pdf = (F.col("data_source") == PDF_SOURCE).alias("from_pdf")
        return checkpoint_to_shared_dir(
            self.lines.groupBy("inciso", "denominacion_inciso", from_pdf).count()
        )

    def _credit_spellings(self) -> DataFrame:
        credit_names_df = self.spellings.filter("NOT from_pdf")
        return credit_names_df.selectExpr(
            "inciso AS org_id", "denominacion_inciso AS org_nombre"
        )

    def traced(self, columns_by_view: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return each enriched line with its upstream unified and staged rows, in a single scan.

        The result has one struct per view in ``VIEWS``, holding the columns listed in
        ``columns_by_view``. Columns that require sorting the series are omitted.
        """
        staging_views = {name: getattr(self, name) for name in STAGING_VIEWS}
        structs = {
            name: F.struct(*columns_by_view[name]) for name in (*STAGING_VIEWS, UNIFIED)
        }
        null_cols = dict.fromkeys(staging_views, F.lit(None))
        inputs = [
            df.withColumns(null_cols | {name: structs[name]})
            for name, df in staging_views.items()
        ]
        lines_df = unified.unify(*inputs, self.names, carry=STAGING_VIEWS)
        lines_df = lines_df.withColumn(UNIFIED, structs[UNIFIED])
        enriched_df = unified.enrich_unordered(
            lines_df, self.names, carry=list(structs)
        )
        available_cols = [
            column
            for column in columns_by_view[ENRICHED]
            if column in enriched_df.columns
        ]
        return enriched_df.select(*structs, F.struct(*available_cols).alias(ENRICHED))

    @cached_property
    def names(self) -> DataFrame:
        """Lookup of the canonical agency names that replace names extracted from PDFs."""
        return unified.build_extraction_name_lookup(self.stg_budget_credits, self.rules)

    @cached_property
    def amounts(self) -> DataFrame:
        """Cheapest source of credit, execution and record counts that sum to the fact totals.

        Reports that only need sums read this to avoid both the series sort and the shuffle to the
        fact grain.
        """
        return marts.select_line_amounts(self.int_budget_unified)

    @cached_property
    def fact_totals(self) -> DataFrame:
        """Fact rows with at least their keys and additive measures."""
        return marts.fact_totals(self.amounts)

    def reusable(self, mart_df: DataFrame) -> DataFrame:
        """Materialize a projection of a mart so that repeated reads are cheap."""
        return checkpoint_to_shared_dir(mart_df)

    def mart_keys(self, fact_columns: Sequence[str]) -> dict[str, DataFrame]:
        """Return the three marts by name, cheap to reread and with at least ``fact_columns``."""
        facts_df = checkpoint_to_shared_dir(
            self.fct_budget_execution.select(*{"categoria", *fact_columns})
        )
        categories_df = marts.build_category_dimension(facts_df)
        return {FACTS: facts_df, AGENCIES: self.dim_incisos, CATEGORIES: categories_df}

    def publish_view(self, name: str) -> DataFrame:
        """Register a model as a temp view. Staging views also get a ``loaded_at`` timestamp."""
        df = getattr(self, name)
        audit_cols = (
            {"loaded_at": F.current_timestamp()} if name in STAGING_VIEWS else {}
        )
        df.withColumns(audit_cols).createOrReplaceTempView(name)
        return df

    def publish_table(self, name: str, warehouse_dir: str) -> DataFrame:
        """Rebuild one of the marts; see :func:`store_mart`."""
        return store_mart(getattr(self, name), warehouse_dir, name)


class StoredModels(Models):
    """Variant of :class:`Models` that reads the three marts from an existing warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        raw_tables: Mapping[str, DataFrame],
        warehouse_dir: str,
    ):
        super().__init__(raw_tables)
        self.fct_budget_execution = read_complete_mart(spark, warehouse_dir, FACTS)
        self.dim_incisos = read_complete_mart(spark, warehouse_dir, AGENCIES)
        self.dim_categories = read_complete_mart(spark, warehouse_dir, CATEGORIES)
        self.amounts = self.fact_totals = self.fct_budget_execution

    def reusable(self, mart_df: DataFrame) -> DataFrame:
        return mart_df

    def mart_keys(self, fact_columns: Sequence[str]) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}


def store_mart(df: DataFrame, warehouse_dir: str, name: str) -> DataFrame:
    """Overwrite a mart's table, register it as a temp view and return it."""
    stored_df = write_table(df, f"{warehouse_dir}/{name}", **TABLE_LAYOUTS[name])
    stored_df.createOrReplaceTempView(name)
    return stored_df


def read_mart(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read one of the three marts from an existing warehouse."""
    return read_table(spark, f"{warehouse_dir}/{name}", TABLE_SCHEMAS[name])


def read_complete_mart(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Like :func:`read_mart`, but raise if an interrupted run left the table incomplete."""
    if not is_complete(spark, f"{warehouse_dir}/{name}"):
        raise RuntimeError(f"{warehouse_dir} has no complete {name}; build it first.")
    return read_mart(spark, warehouse_dir, name)


def open_models(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> Models:
    """Return the models for ``source_dir``, reading the marts from ``warehouse_dir`` if given."""
    raw_tables = InputTables(spark, source_dir)
    return (
        StoredModels(spark, raw_tables, warehouse_dir)
        if warehouse_dir
        else Models(raw_tables)
    )
