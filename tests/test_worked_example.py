"""Test models, reports and audits against hand-computed results for a ten-row budget.

Agency 1 has three name variants and two sources for 2018, agency 2 appears only in a PDF, and
agency 101 has a null name.
"""

from hashlib import md5

import pytest

from erario.cli import discover_jobs
from tests.support.tables import assert_same_rows, write_source_tables
from tests.support.tricky_rows import make_credit_row, make_credit_2021_row

INT = "credits_2011_2019"
STR = "credits_2020_resumen"
NEW = "credits_2021"
PDF = "pdf_extraction"

TABLES = {
    "raw_budget_credits_int": [
        make_credit_row(2017, 1, " Faros ", "Obras", 100, 50, approved=100),
        make_credit_row(2018, 1, "Faros", "Obras", 150, 100, approved=120),
        make_credit_row(2018, 1, "Faros", "Obras", 150, 100, approved=120),
        make_credit_row(2018, 101, None, None, 0, 10),
        make_credit_row(None, 1, "Faros", "Obras", 999),
    ],
    "raw_budget_credits_str": [
        make_credit_row(2020, 1, "Faros y Mareas", "Obras", "1.234,5", " ")
    ],
    "raw_budget_credits_2021": [
        make_credit_2021_row(2021, 1, "Faros", "Becas", "62,5", "125")
    ],
    "raw_pdf_extractions": [
        ("1", "Min. de Faros", "Obras", "120", "2018", "a.pdf"),
        ("2", "Balsas", "Obras", "40", "2018", "a.pdf"),
        ("3", "Sillas de oficina", "Obras", "5", "2018", "a.pdf"),
    ],
}

# Maps each job name to the columns to compare, followed by the expected rows.
EXPECTED = {
    "int_budget_enriched": (
        "fiscal_year inciso denominacion_inciso credito_vigente ejecucion prev_year_credito "
        "prev_year_ejecucion credito_yoy_pct_change execution_rate_pct",
        (2017, 1, "Faros", 100.0, 50.0, None, None, 0.0, 50.0),
        (2018, 1, "Faros", 150.0, 100.0, 100.0, 50.0, 50.0, 66.67),
        (2018, 1, "Faros", 150.0, 100.0, 150.0, 100.0, 0.0, 66.67),
        (2018, 1, "Faros", 120.0, 0.0, 150.0, 100.0, -20.0, 0.0),
        (2020, 1, "Faros y Mareas", None, 0.0, 120.0, 0.0, None, 0.0),
        (2021, 1, "Faros", 62.5, 125.0, None, None, 0.0, 200.0),
        (2018, 2, "Balsas", 40.0, 0.0, None, None, 0.0, 0.0),
        (2018, 101, None, 0.0, 10.0, None, None, 0.0, 0.0),
    ),
    "fct_budget_execution": (
        "fiscal_year inciso categoria total_credito_vigente total_ejecucion avg_execution_rate_pct "
        "avg_credito_yoy_pct_change record_count source_count",
        (2017, 1, "Obras", 100.0, 50.0, 50.0, 0.0, 1, 1),
        (2018, 1, "Obras", 420.0, 200.0, 133.34 / 3, 10.0, 3, 2),
        (2020, 1, "Obras", None, 0.0, 0.0, None, 1, 1),
        (2021, 1, "Becas", 62.5, 125.0, 200.0, 0.0, 1, 1),
        (2018, 2, "Obras", 40.0, 0.0, 0.0, 0.0, 1, 1),
        (2018, 101, None, 0.0, 10.0, 0.0, 0.0, 1, 1),
    ),
    "dim_incisos": ("inciso denominacion_inciso", (1, "Faros"), (2, "Balsas")),
    "dim_categories": ("categoria category_id", ("Becas", 1), ("Obras", 2)),
    "fact_preview": (
        "rank_no fiscal_year inciso",
        *[
            (1, 2021, 1),
            (2, 2020, 1),
            (3, 2018, 1),
            (4, 2018, 2),
            (5, 2018, 101),
            (6, 2017, 1),
        ],
    ),
    "fact_summary": (
        "total_rows distinct_years distinct_incisos distinct_categorias min_year max_year "
        "total_budget total_ejecucion",
        (6, 4, 3, 2, 2017, 2021, 622.5, 385.0),
    ),
    "yearly_credit_vs_execution": (
        "fiscal_year credito ejecucion",
        *[
            (2017, 100.0, 50.0),
            (2018, 460.0, 210.0),
            (2020, None, 0.0),
            (2021, 62.5, 125.0),
        ],
    ),
    "top_funded_agencies": (
        "rank_no inciso denominacion_inciso total_budget",
        *[(1, 1, "Faros", 582.5), (2, 2, "Balsas", 40.0), (3, 101, None, 0.0)],
        (4, 1, "Faros y Mareas", None),
    ),
    "dashboard_top_agencies_by_year": (
        "fiscal_year rank_no denominacion_inciso",
        *[(2017, 1, "Faros"), (2018, 1, "Faros"), (2018, 2, "Balsas"), (2018, 3, None)],
        *[(2020, 1, "Faros y Mareas"), (2021, 1, "Faros")],
    ),
    "agency_execution_rate": (
        "inciso fiscal_year denominacion_inciso execution_rate_pct",
        *[
            (1, 2017, "Faros", 50.0),
            (1, 2018, "Faros", 20_000 / 420),
            (1, 2020, "Faros", 0.0),
        ],
        *[(1, 2021, "Faros", 200.0), (2, 2018, "Balsas", 0.0), (101, 2018, None, 0.0)],
    ),
    "yearly_credit_change": (
        "inciso fiscal_year prev_year_credito change_pct",
        *[(1, 2017, None, None), (1, 2018, 100.0, 320.0), (1, 2020, None, None)],
        *[(1, 2021, None, None), (2, 2018, None, None), (101, 2018, None, None)],
    ),
    # Agency 1's least-squares slope of credit on year is Sxy / Sxx, with Sxx = 26/3 and Sxy = -902.5/3.
    "agency_budget_trend": (
        "inciso year_count slope next_year next_year_credit",
        (1, 3, -902.5 / 26, 2022, 582.5 / 3 - 902.5 / 26 * 10 / 3),
        *[(2, 1, None, 2019, None), (101, 1, None, 2019, None)],
    ),
    "star_agency_category_totals": (
        "inciso denominacion_inciso category_id credito ejecucion share_of_agency_pct",
        (1, "Faros", 2, 520.0, 250.0, 52_000 / 582.5),
        (1, "Faros", 1, 62.5, 125.0, 6_250 / 582.5),
        (2, "Balsas", 2, 40.0, 0.0, 100.0),
        (101, None, None, 0.0, 10.0, None),
    ),
    "unit_program_execution": (
        "fiscal_year org_id line_count monto_aprobado adjusted_lines execution_rate_pct",
        *[(2017, 1, 1, 100.0, 0, 50.0), (2018, 1, 2, 240.0, 2, 200 / 3)],
        *[
            (2018, 101, 1, None, 0, None),
            (2020, 1, 1, None, 0, None),
            (2021, 1, 1, 62.5, 0, 200.0),
        ],
    ),
    "credit_staging_losses": (
        "data_source fiscal_year raw_rows dropped_rows blank_amounts unreadable_amounts "
        "thousands_amounts",
        *[
            (INT, 2017, 1, 0, 0, 0, 0),
            (INT, 2018, 3, 0, 0, 0, 0),
            (INT, None, 1, 1, 0, 0, 0),
        ],
        *[(STR, 2020, 1, 0, 1, 1, 1), (NEW, 2021, 1, 0, 0, 0, 0)],
    ),
    "coverage_by_year": (
        "fiscal_year data_source row_count agency_count credit_rows execution_coverage",
        *[(2017, INT, 1, 1, 1, "complete"), (2018, INT, 3, 2, 3, "complete")],
        *[(2018, PDF, 2, 2, 2, "missing"), (2020, STR, 1, 1, 0, "missing")],
        (2021, NEW, 1, 1, 1, "complete"),
    ),
    "source_overlap": (
        "inciso fiscal_year source_count credito_int credito_str credito_pdf credito_total",
        (1, 2018, 2, 300.0, None, 120.0, 420.0),
    ),
    "repeated_budget_ids": (
        "budget_id row_count distinct_rows copy_count",
        (md5(b"1-2018-Obras-credits_2011_2019").hexdigest(), 2, 1, 1),
    ),
    "orphan_fact_rows": ("fiscal_year inciso total_credito_vigente", (2018, 101, 0.0)),
    "agency_name_variants": (
        "denominacion_inciso first_year last_year record_count credito is_dimension_name",
        ("Faros", 2017, 2021, 5, 582.5, True),
        ("Faros y Mareas", 2020, 2020, 1, None, False),
    ),
    "extraction_rejects": ("inciso reason", ("3", "name_denied")),
    "build_and_test_warehouse": (
        "model_name row_count checks_run checks_failed",
        *[("stg_budget_credits", 6, 2, 0), ("stg_pdf_extractions", 2, 2, 0)],
        *[("int_budget_unified", 8, 2, 0), ("int_budget_enriched", 8, 1, 0)],
        *[
            ("fct_budget_execution", 6, 5, 1),
            ("dim_incisos", 2, 2, 0),
            ("dim_categories", 2, 4, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(spark, example_dir, name):
    columns, *rows = EXPECTED[name]
    result_df = discover_jobs()[name](spark, example_dir).select(columns.split())
    assert_same_rows(
        result_df, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )
