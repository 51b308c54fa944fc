"""Intermediate models: the union of all budget lines, and their derived rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.numbers import percent_of, round_half_away
from erario.functions.text import surrogate_key
from erario.operators.lag import DerivedRows, with_lag_columns
from erario.operators.ranking import min_row_per_key
from erario.plans.warehouse.staging import (
    DATA_SOURCES,
    DEFAULT_RULES,
    MIN_NAME_LENGTH,
    PDF_SOURCE,
    ExtractionRules,
)

# A series is the window partition within which lines are compared over time.
SERIES_KEY = ("inciso", "categoria")
# A year has many lines, so all remaining columns act as tiebreakers to make the lag deterministic.
SERIES_ORDER = (
    "fiscal_year",
    "data_source",
    "credito_vigente",
    "ejecucion",
    "denominacion_inciso",
)
LAG_COLUMNS = {
    "prev_year_credito": "credito_vigente",
    "prev_year_ejecucion": "ejecucion",
}
BUDGET_KEY = ("inciso", "fiscal_year", "categoria", "data_source")
LINE_COLUMNS = (
    "fiscal_year",
    "inciso",
    "denominacion_inciso",
    "categoria",
    "credito_vigente",
    "ejecucion",
    "data_source",
)

MAX_BROADCAST_AGENCIES = 10_000


def budget_id() -> Column:
    """Return the surrogate key shared by lines with the same agency, year, category and source."""
    return surrogate_key(*BUDGET_KEY).alias("budget_id")


def _select_valid_names(credits_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each line's agency and name, nulling out names shorter than ``MIN_NAME_LENGTH``."""
    name = F.when(F.length("org_nombre") >= MIN_NAME_LENGTH, F.col("org_nombre"))
    return credits_df.select(
        F.col("org_id").alias("inciso"), name.alias("canonical_name"), *extra_cols
    )


def get_canonical_names(credits_df: DataFrame) -> DataFrame:
    """Return each agency's first valid credit file name in sort order, and its candidate count."""
    name = F.col("canonical_name")
    return (
        _select_valid_names(credits_df)
        .distinct()
        .groupBy("inciso")
        .agg(
            F.min(name).alias("canonical_name"), F.count(name).alias("candidate_count")
        )
        .filter(F.col("candidate_count") > 0)
    )


def build_extraction_name_lookup(
    credits_df: DataFrame, rules: ExtractionRules = DEFAULT_RULES, *tiebreakers: Column
) -> DataFrame:
    """Build a canonical name lookup for the agency codes allowed in staged PDF records.

    There is at most one row per allowed code, so the size of the code range determines whether the
    result gets a broadcast hint. Each row also has the minimum ``tiebreakers`` values for its name.
    """
    min_code, max_code = rules.agency_codes
    in_range_df = credits_df.filter(F.col("org_id").between(min_code, max_code))
    names_df = min_row_per_key(_select_valid_names(in_range_df, *tiebreakers), "inciso")
    return (
        F.broadcast(names_df)
        if max_code - min_code < MAX_BROADCAST_AGENCIES
        else names_df
    )


def credits_to_lines(
    credits_df: DataFrame,
    unknown_execution: float | None = 0.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Map staged credits to the budget line schema."""
    return credits_df.select(
        "fiscal_year",
        F.col("org_id").alias("inciso"),
        F.col("org_nombre").alias("denominacion_inciso"),
        F.col("tipo_gasto").alias("categoria"),
        F.col("monto_vigente").alias("credito_vigente"),
        F.coalesce("monto_ejecutado", F.lit(unknown_execution)).alias("ejecucion"),
        "data_source",
        *carry,
    )


def extractions_to_lines(
    extractions_df: DataFrame,
    unknown_execution: float | None = 0.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Map a batch or stream of staged PDF records to budget lines, keeping the extracted names."""
    return extractions_df.select(
        "fiscal_year",
        "inciso",
        "denominacion_inciso",
        "categoria",
        F.col("monto").alias("credito_vigente"),
        F.lit(unknown_execution).cast("double").alias("ejecucion"),
        "data_source",
        *carry,
    )


def with_canonical_names(lines_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Replace agency names on PDF lines with matches from :func:`build_extraction_name_lookup`."""
    names_df = names_df.select(F.col("inciso").alias("_agency"), "canonical_name")
    join_condition = (F.col("inciso") == F.col("_agency")) & (
        F.col("data_source") == PDF_SOURCE
    )
    return (
        lines_df.join(names_df, join_condition, "left")
        .withColumn(
            "denominacion_inciso", F.coalesce("canonical_name", "denominacion_inciso")
        )
        .drop("_agency", "canonical_name")
    )


def unify(
    credits_df: DataFrame,
    extractions_df: DataFrame,
    names_df: DataFrame,
    unknown_execution: float | None = 0.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Union staged rows into keyed lines, filling unreported spending with ``unknown_execution``.

    Columns listed in ``carry`` must exist in both staged inputs and are passed through unchanged.
    """
    pdf_lines_df = with_canonical_names(
        extractions_to_lines(extractions_df, unknown_execution, carry), names_df
    )
    lines_df = credits_to_lines(credits_df, unknown_execution, carry).unionByName(
        pdf_lines_df
    )
    return lines_df.select(budget_id(), "*")


def execution_rate() -> Column:
    """Return the percentage of a line's credit that was spent, or 0 without a positive credit."""
    return round_half_away(
        percent_of(F.col("ejecucion"), F.col("credito_vigente"), 0.0), 2
    )


def source_ordinal() -> Column:
    """Encode ``data_source`` as a 1-based integer that preserves its sort order."""
    return F.array_position(F.lit(DATA_SOURCES), F.col("data_source")).cast("int")


def _with_lagged_amounts(
    lines_df: DataFrame, sample_from: DerivedRows | None
) -> DataFrame:
    """Add lagged amounts. Integer-encoding the source shrinks the largest shuffle by a sixth."""

    def encode_source(df: DataFrame) -> DataFrame:
        return df.withColumn("data_source", source_ordinal())

    sample_from = sample_from and sample_from.transform(encode_source)
    lagged_df = with_lag_columns(
        encode_source(lines_df), SERIES_KEY, SERIES_ORDER, LAG_COLUMNS, sample_from
    )
    return lagged_df.withColumn(
        "data_source", F.get(F.lit(DATA_SOURCES), F.col("data_source") - 1)
    )


def _with_rates(
    lines_df: DataFrame, names_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Add canonical names, surrogate keys and rates to lines that already have lagged amounts."""
    prev_credit = F.col("prev_year_credito")
    pct_change = percent_of(F.col("credito_vigente") - prev_credit, prev_credit, 0.0)
    return with_canonical_names(lines_df, names_df).select(
        budget_id(),
        *LINE_COLUMNS,
        *LAG_COLUMNS,
        round_half_away(pct_change, 2).alias("credito_yoy_pct_change"),
        execution_rate().alias("execution_rate_pct"),
        *carry,
    )


def enrich(
    lines_df: DataFrame, names_df: DataFrame, sample_from: DerivedRows | None = None
) -> DataFrame:
    """Add the previous line's amounts within each series, the percent change and execution rate.

    The previous line is often in the same year; the ``yearly_credit_change`` report compares
    whole years. Series of any size are processed in parallel; see :mod:`erario.operators.lag`.

    Canonical names from ``names_df`` are joined after the lag, so neither step blocks the other.
    The result is unaffected, because lines that differ only by name become identical.
    """
    return _with_rates(_with_lagged_amounts(lines_df, sample_from), names_df)


def enrich_unordered(
    lines_df: DataFrame, names_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`enrich` columns that do not depend on the lag, plus those in ``carry``."""
    null_lags_df = lines_df.withColumns(
        dict.fromkeys(LAG_COLUMNS, F.lit(None).cast("double"))
    )
    return _with_rates(null_lags_df, names_df, carry).drop(
        *LAG_COLUMNS, "credito_yoy_pct_change"
    )
