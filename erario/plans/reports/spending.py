"""Totals, rankings and trends of credit and execution.

``amounts`` is the fact table, or any finer-grained DataFrame with its keys and additive measures.
Every report aggregates first, so windows and joins run on groups rather than budget lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.numbers import to_billions, percent_of
from erario.functions.text import chart_label
from erario.operators.joins import join_lookup
from erario.operators.ranking import top_k, top_k_per_group
from erario.plans.warehouse.staging import CREDIT_AMOUNTS

LABEL_WIDTH = 30


def sum_credit_and_execution(amounts: DataFrame, *keys: str) -> DataFrame:
    """Sum credit and execution by ``keys``, as ``credito`` and ``ejecucion``."""
    return amounts.groupBy(*keys).agg(
        F.sum("total_credito_vigente").alias("credito"),
        F.sum("total_ejecucion").alias("ejecucion"),
    )


def aggregate_execution_rate() -> Column:
    """Return total execution as a percentage of total credit, or 0 if credit is not positive."""
    return percent_of(F.col("ejecucion"), F.col("credito"), 0.0).alias(
        "execution_rate_pct"
    )


def largest_recent_facts(facts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` fact rows, ordered by latest year and then by largest credit."""
    order = [
        F.desc("fiscal_year"),
        F.desc("total_credito_vigente"),
        "inciso",
        "denominacion_inciso",
        "categoria",
    ]
    return top_k(facts, order, k)


def summary(facts: DataFrame) -> DataFrame:
    """Return one row with the facts' row count, exact distinct counts, year range and totals."""
    return facts.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("fiscal_year").alias("distinct_years"),
        F.count_distinct("inciso").alias("distinct_incisos"),
        F.count_distinct("categoria").alias("distinct_categorias"),
        F.min("fiscal_year").alias("min_year"),
        F.max("fiscal_year").alias("max_year"),
        F.sum("total_credito_vigente").alias("total_budget"),
        F.sum("total_ejecucion").alias("total_ejecucion"),
    )


def yearly_totals(amounts: DataFrame) -> DataFrame:
    """Return total credit and execution per year, both unscaled and in billions."""
    billions_columns = {
        f"{column}_billions": to_billions(column) for column in ("credito", "ejecucion")
    }
    return (
        sum_credit_and_execution(amounts, "fiscal_year")
        .withColumns(billions_columns)
        .orderBy("fiscal_year")
    )


def top_agencies(amounts: DataFrame, k: int = 10, year: int | None = None) -> DataFrame:
    """Return the top ``k`` agency names by credit. With ``year``, only that partition is read."""
    if year is not None:
        amounts = amounts.filter(F.col("fiscal_year") == year)
    totals = amounts.groupBy("inciso", "denominacion_inciso").agg(
        F.sum("total_credito_vigente").alias("total_budget")
    )
    return top_k(
        totals, [F.desc("total_budget"), "inciso", "denominacion_inciso"], k
    ).select(
        "*",
        to_billions("total_budget").alias("total_budget_billions"),
        chart_label("inciso", "denominacion_inciso", LABEL_WIDTH).alias("label"),
    )


def rank_agency_names_by_year(amounts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` agency names by total credit within each year."""
    totals = amounts.groupBy("fiscal_year", "denominacion_inciso").agg(
        F.sum("total_credito_vigente").alias("total_credito_vigente")
    )
    order = [F.desc("total_credito_vigente"), "denominacion_inciso"]
    return top_k_per_group(totals, ["fiscal_year"], order, k).select(
        "fiscal_year", "rank_no", "denominacion_inciso", "total_credito_vigente"
    )


def compute_execution_rates(amounts: DataFrame, agencies: DataFrame) -> DataFrame:
    """Compute each agency's yearly execution rate as a ratio of totals, not a mean of line rates."""
    totals = sum_credit_and_execution(amounts, "inciso", "fiscal_year")
    return totals.join(agencies, "inciso", "left").select(
        "inciso",
        "fiscal_year",
        "denominacion_inciso",
        "credito",
        "ejecucion",
        aggregate_execution_rate(),
    )


def compute_yoy_change(amounts: DataFrame) -> DataFrame:
    """Compute year-over-year credit change per agency and category, for consecutive years only."""
    yearly_credit = sum_credit_and_execution(
        amounts, "inciso", "categoria", "fiscal_year"
    ).drop("ejecucion")
    window = Window.partitionBy("inciso", "categoria").orderBy("fiscal_year")
    is_consecutive_year = F.lag("fiscal_year").over(window) + 1 == F.col("fiscal_year")
    prev_credit = F.col("prev_year_credito")
    return yearly_credit.withColumn(
        "prev_year_credito", F.when(is_consecutive_year, F.lag("credito").over(window))
    ).withColumn("change_pct", percent_of(F.col("credito") - prev_credit, prev_credit))


def fit_budget_trends(amounts: DataFrame) -> DataFrame:
    """Fit a least squares trend to each agency's yearly credit and extrapolate it by one year."""
    credit = F.col("credito")
    yearly_credit = sum_credit_and_execution(amounts, "inciso", "fiscal_year").filter(
        credit.isNotNull()
    )
    slope = F.regr_slope(credit, "fiscal_year")
    r_squared = F.try_divide(
        slope * F.covar_pop(credit, "fiscal_year"), F.var_pop(credit)
    )
    is_constant = F.min(credit) == F.max(credit)
    trends = yearly_credit.groupBy("inciso").agg(
        F.count("*").alias("year_count"),
        slope.alias("slope"),
        F.regr_intercept(credit, "fiscal_year").alias("intercept"),
        F.when(F.count("*") > 1, F.when(is_constant, 1.0).otherwise(r_squared)).alias(
            "r2"
        ),
        (F.max("fiscal_year") + 1).alias("next_year"),
    )
    projected_credit = F.col("intercept") + F.col("slope") * F.col("next_year")
    return trends.withColumn("next_year_credit", projected_credit)


def compute_category_shares(
    totals: DataFrame, agencies: DataFrame, categories: DataFrame
) -> DataFrame:
    """Enrich agency and category totals with both dimensions and the share of the agency's credit.

    An agency can have an unbounded number of free-text categories, so its total is aggregated and
    joined back rather than computed over a window. ``totals`` is scanned twice.
    """
    agency_totals = totals.groupBy("inciso").agg(
        F.sum("credito").alias("agency_credit")
    )
    enriched = join_lookup(
        totals, agency_totals.join(agencies, "inciso", "left"), "inciso"
    )
    return join_lookup(enriched, categories, "categoria").select(
        "inciso",
        "categoria",
        "denominacion_inciso",
        "category_id",
        "credito",
        "ejecucion",
        percent_of(F.col("credito"), F.col("agency_credit")).alias(
            "share_of_agency_pct"
        ),
    )


def summarize_unit_execution(credits: DataFrame) -> DataFrame:
    """Sum the approved, current and executed amounts per year, executing unit and program."""
    totals = credits.groupBy(
        "fiscal_year", "org_id", "ue_id", "area_programatica", "programa"
    ).agg(
        F.count("*").alias("line_count"),
        *[F.sum(column).alias(column) for column in CREDIT_AMOUNTS],
        F.count_if(F.col("monto_aprobado") != F.col("monto_vigente")).alias(
            "adjusted_lines"
        ),
    )
    execution_rate = percent_of(F.col("monto_ejecutado"), F.col("monto_vigente"))
    return totals.withColumn("execution_rate_pct", execution_rate)
