"""Staging models: normalize the credit files and the PDF extractions to one typed schema each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from erario.frames import union_all, with_columns_no_inline
from erario.functions.numbers import as_amount, as_integer, as_number
from erario.functions.text import quoted, starts_with_any, trim_whitespace

CREDIT_CODES = ("fiscal_year", "org_id", "ue_id")
CREDIT_AMOUNTS = ("monto_aprobado", "monto_vigente", "monto_ejecutado")

# The year header is "AÑO" in the published files and "a_o" where names must be ASCII.
YEAR_COLUMN = "a_o"
YEAR_HEADER = "año"


@dataclass(frozen=True)
class CreditLayout:
    """One historical schema version of the credit files.

    ``columns`` maps each staged column to its raw source column. ``datasets`` holds the name
    prefixes of the datasets published in this layout.
    """

    table: str
    data_source: str
    datasets: tuple[str, ...]
    columns: Mapping[str, str]


_COLUMNS_UNTIL_2020 = {
    "fiscal_year": YEAR_COLUMN,
    "org_id": "org_id",
    "org_nombre": "org_nombre",
    "ue_id": "ue_id",
    "ue_nombre": "ue_nombre",
    "area_programatica": "ap_nombre",
    "programa": "programa_nombre",
    "tipo_gasto": "tipo_gasto_nombre",
    "monto_aprobado": "monto_aprobado",
    "monto_vigente": "monto_vigente",
    "monto_ejecutado": "monto_ejecutado",
}
_COLUMNS_2021 = _COLUMNS_UNTIL_2020 | {
    "org_id": "organismo_codigo",
    "org_nombre": "organismo_nombre",
    "ue_id": "ue_codigo",
    "monto_aprobado": "credito",
    "monto_vigente": "credito",
    "monto_ejecutado": "ejecutado",
}

CREDIT_LAYOUTS = (
    CreditLayout(
        table="raw_budget_credits_int",
        data_source="credits_2011_2019",
        datasets=tuple(f"credito_{year}" for year in range(2011, 2020)),
        columns=_COLUMNS_UNTIL_2020,
    ),
    CreditLayout(
        table="raw_budget_credits_str",
        data_source="credits_2020_resumen",
        datasets=("credito_2020", "credito_resumen"),
        columns=_COLUMNS_UNTIL_2020,
    ),
    CreditLayout(
        table="raw_budget_credits_2021",
        data_source="credits_2021",
        datasets=("credito_2021",),
        columns=_COLUMNS_2021,
    ),
)

PDF_TABLE = "raw_pdf_extractions"
PDF_SOURCE = "pdf_extraction"
DATA_SOURCES = sorted([*(layout.data_source for layout in CREDIT_LAYOUTS), PDF_SOURCE])

# Prefixes of equipment descriptions that the language model mistakes for agency names.
EQUIPMENT_PREFIXES = (
    "tic ",
    "hardware",
    "software",
    "notebook",
    "pc ",
    "unidad ",
    "lockers",
    "cajoneras",
    "heladera",
    "sill",
    "computador",
    "reloj ",
    "cambio de",
)

# Shorter values are abbreviations or noise rather than agency names.
MIN_NAME_LENGTH = 4


@dataclass(frozen=True)
class ExtractionRules:
    """Validation rules for records extracted from PDFs. Ranges are inclusive."""

    agency_codes: tuple[int, int] = (1, 36)
    years: tuple[int, int] = (2000, 2030)
    max_amount: float | None = None
    denied_prefixes: tuple[str, ...] = EQUIPMENT_PREFIXES


DEFAULT_RULES = ExtractionRules()


def get_layout(table: str) -> CreditLayout:
    """Return the layout of a raw credit table."""
    layouts = {layout.table: layout for layout in CREDIT_LAYOUTS}
    if table not in layouts:
        raise ValueError(f"{table} is none of the credit tables {', '.join(layouts)}.")
    return layouts[table]


def raw_column_name(header_field: Column) -> Column:
    """Map a credit file's header field to its raw column name."""
    name = F.lower(header_field)
    return F.when(name == YEAR_HEADER, YEAR_COLUMN).otherwise(name)


def stage_layout(
    raw_df: DataFrame, layout: CreditLayout, carry: Sequence[str] = ()
) -> DataFrame:
    """Stage a batch or stream of credit rows, dropping those with a null year or agency.

    Raw column names are case-insensitive. Codes and amounts may be numbers or strings; unparseable
    strings become null. Columns listed in ``carry`` are passed through unchanged.
    """
    fields = {field.name.lower(): field for field in raw_df.schema}
    if YEAR_HEADER in fields:
        fields.setdefault(YEAR_COLUMN, fields[YEAR_HEADER])

    def normalize_column(name: str, field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        if name in CREDIT_CODES:
            return (
                as_integer(field.name)
                if is_string
                else F.expr(f"bigint({quoted(field.name)})")
            )
        if name in CREDIT_AMOUNTS:
            return (
                as_amount(field.name)
                if is_string
                else F.expr(f"double({quoted(field.name)})")
            )
        return trim_whitespace(field.name)

    columns = {
        name: normalize_column(name, fields[raw_name])
        for name, raw_name in layout.columns.items()
    }
    columns["data_source"] = F.lit(layout.data_source)
    typed_df = raw_df.withColumns(columns).selectExpr(*carry, *columns)
    return typed_df.filter("fiscal_year IS NOT NULL AND org_id IS NOT NULL")


def stage_credits(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stage and union the credit tables present in ``raw_tables``."""
    layouts = [layout for layout in CREDIT_LAYOUTS if layout.table in raw_tables]
    return union_all(
        stage_layout(raw_tables[layout.table], layout) for layout in layouts
    )


def _with_parsed_values(raw_df: DataFrame) -> DataFrame:
    """Add the four parsed columns used to validate PDF records; unparseable values become null."""
    parsed_cols = {
        "code": as_integer("inciso"),
        "name": trim_whitespace("denominacion_inciso"),
        "amount": as_number("monto"),
        "year": as_integer("fiscal_year"),
    }
    return with_columns_no_inline(raw_df, parsed_cols)


def _build_validation_rules(rules: ExtractionRules) -> dict[str, Column]:
    """Return the predicates that a valid record must satisfy, keyed by rejection reason.

    A predicate evaluates to null, and so does not pass, when its input is missing or unparseable.
    """
    conditions = {
        "inciso_out_of_range": F.col("code").between(*rules.agency_codes),
        "year_out_of_range": F.col("year").between(*rules.years),
        "amount_not_positive": F.col("amount") > 0,
        "name_too_short": F.length("name") >= MIN_NAME_LENGTH,
    }
    if rules.denied_prefixes:
        conditions["name_denied"] = ~starts_with_any("name", rules.denied_prefixes)
    if rules.max_amount is not None:
        conditions["amount_too_large"] = F.col("amount") <= rules.max_amount
    return conditions


def stage_extractions(
    raw_df: DataFrame, rules: ExtractionRules = DEFAULT_RULES
) -> DataFrame:
    """Parse a batch or stream of string-typed PDF records and keep those that pass validation."""
    valid_df = _with_parsed_values(raw_df).filter(
        reduce(and_, _build_validation_rules(rules).values())
    )
    return valid_df.select(
        F.col("code").alias("inciso"),
        F.col("name").alias("denominacion_inciso"),
        trim_whitespace("categoria").alias("categoria"),
        F.col("amount").alias("monto"),
        F.col("year").alias("fiscal_year"),
        trim_whitespace("pdf_source_file").alias("pdf_source_file"),
        F.lit(PDF_SOURCE).alias("data_source"),
    )


def get_rejected_extractions(
    raw_df: DataFrame, rules: ExtractionRules = DEFAULT_RULES
) -> DataFrame:
    """Return raw records dropped by :func:`stage_extractions`, each with its first ``reason``."""

    def all_not_null(*columns: str) -> Column:
        return reduce(and_, map(F.isnotnull, columns))

    conditions = {
        "missing_field": all_not_null(
            "inciso", "monto", "fiscal_year", "denominacion_inciso"
        ),
        "unreadable_number": all_not_null("code", "year", "amount"),
        **_build_validation_rules(rules),
    }
    reason = F.coalesce(
        *[F.when(~is_valid, reason) for reason, is_valid in conditions.items()]
    )
    return (
        _with_parsed_values(raw_df)
        .select(*raw_df.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )
