"""Tests for warehouse storage, rebuilds, refreshes and publishing. Its rows are specified in SQL."""

import pyarrow.parquet as pq
import pytest

from erario.cli import discover_jobs as all_jobs
from erario.frames import create_local_df
from erario.operators.checks import NotNull, run_checks
from erario.plans.reports import spending
from erario.plans.warehouse import jobs, staging
from erario.plans.warehouse.models import (
    FACTS,
    TABLE_SCHEMAS,
    VIEWS,
    Models,
    open_models,
    read_mart,
)
from erario.plans.warehouse.quality import check_models
from erario.sources.inputs import RAW_TABLES, SCHEMAS, InputTables, read_input
from erario.sources.registry import register_tables
from erario.sources.run_log import read_run_log
from tests.support import tricky_rows
from tests.support.tables import (
    append_parquet_file,
    assert_marts_match_spec,
    assert_same_rows,
    with_scan_counter,
    get_final_plan,
    read_input_rows,
    run_sql_spec,
    write_source_tables,
)
from tests.support.tricky_rows import make_credit_row


@pytest.fixture(scope="module")
def warehouse(spark, tricky_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    jobs.build_and_test_warehouse(spark, tricky_dir, str(warehouse_dir))
    return warehouse_dir


def test_staging_parses_string_amounts(spark, tricky_dir):
    staged_df = jobs.stg_budget_credits(spark, tricky_dir).filter("org_id = 6")
    amounts = [row["monto_vigente"] for row in staged_df.collect()]
    assert amounts == [208384.26, 5, 7.5, 0.5, 3, 1500, 0, 1.234, 0] + [None] * 18


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stg_pdf_extractions", [staging.PDF_TABLE]),
        ("stg_budget_credits", [layout.table for layout in staging.CREDIT_LAYOUTS]),
        ("credit_staging_losses", [layout.table for layout in staging.CREDIT_LAYOUTS]),
    ],
)
def test_job_requires_only_its_input_tables(spark, tricky_dir, tmp_path, name, tables):
    for table in tables:
        append_parquet_file(tmp_path, table, tricky_rows.TABLES[table])
    assert_same_rows(
        all_jobs()[name](spark, str(tmp_path)), run_sql_spec(tricky_dir, name)
    )


def test_staging_accepts_original_source_headers(spark, tricky_dir):
    layout = staging.CREDIT_LAYOUTS[0]
    raw_df = read_input(spark, tricky_dir, layout.table)
    renamed_df = raw_df.toDF("AÑO", *[name.upper() for name in raw_df.columns[1:]])
    assert_same_rows(
        staging.stage_layout(renamed_df, layout), staging.stage_layout(raw_df, layout)
    )


def test_extraction_rules_are_configurable(spark):
    rows = [("99", "Silla", None, amount, "1990", None) for amount in ("10", "11")]
    raw_df = create_local_df(spark, rows, SCHEMAS["raw_pdf_extractions"])
    rules = staging.ExtractionRules(
        (1, 99), (1985, 2030), max_amount=10, denied_prefixes=()
    )
    assert [
        row["monto"] for row in staging.stage_extractions(raw_df, rules).collect()
    ] == [10]
    (rejected_row,) = staging.get_rejected_extractions(raw_df, rules).collect()
    assert (rejected_row["monto"], rejected_row["reason"]) == ("11", "amount_too_large")


@pytest.mark.parametrize("name", VIEWS)
def test_models_are_exposed_as_views(spark, tricky_dir, name):
    result_df = getattr(jobs, name)(spark, tricky_dir)
    view_df = spark.table(name)
    assert view_df.columns == result_df.columns + (
        ["loaded_at"] if name.startswith("stg") else []
    )
    assert view_df.count() == result_df.count()


def test_facts_are_partitioned_by_year_and_clustered(warehouse, tricky_dir):
    years = {row["fiscal_year"] for row in run_sql_spec(tricky_dir, FACTS)}
    files = list((warehouse / FACTS).glob("*/*.parquet"))
    assert {file.parent.name for file in files} == {
        f"fiscal_year={year}" for year in years
    }
    assert {1999, 2030} <= years
    for file in files:
        sort_keys = [
            (r["inciso"], r["categoria"] or "") for r in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_single_year_report_uses_partition_pruning(spark, warehouse):
    top_df = spending.top_agencies(read_mart(spark, warehouse, FACTS), year=1999)
    assert (
        "= 1999)]"
        in get_final_plan(top_df)
        .split("PartitionFilters: ")[1]
        .split("PushedFilters")[0]
    )
    assert [row["inciso"] for row in top_df.collect()] == [101]


def test_totals_from_raw_tables_avoid_windows_joins_and_text_columns(spark, tricky_dir):
    plan = get_final_plan(
        spending.yearly_totals(open_models(spark, tricky_dir).amounts)
    )
    assert not any(
        token in plan for token in ("Window", "Join", "org_nombre", "tipo_gasto")
    )
    assert "PushedFilters: [IsNotNull(a_o), IsNotNull(org_id)]" in plan


@pytest.mark.parametrize(
    "name",
    [
        "quality_suite",
        "fact_preview",
        "fact_summary",
        "yearly_credit_vs_execution",
        "top_funded_agencies",
        "dashboard_top_agencies_by_year",
        "agency_execution_rate",
        "yearly_credit_change",
        "agency_budget_trend",
        "star_agency_category_totals",
        "orphan_fact_rows",
        "agency_name_variants",
        "agency_features",
    ],
)
def test_reports_from_materialized_warehouse_match_sql_spec(
    spark, tricky_dir, warehouse, name
):
    report_df = all_jobs()[name](spark, tricky_dir, str(warehouse))
    assert_same_rows(report_df, run_sql_spec(tricky_dir, name))


def test_failed_check_marks_run_failed_and_keeps_tables(spark, tricky_dir, warehouse):
    (run,) = read_run_log(spark, warehouse).collect()
    assert run["status"] == "failed"
    assert run["problems"] == (
        "relationships(fct_budget_execution.inciso): 1 failures; "
        "unique(fct_budget_execution.execution_id): 1 failures"
    )
    assert_marts_match_spec(spark, tricky_dir, warehouse)


def test_checks_scan_raw_table_once_and_fact_table_twice(spark, tricky_dir, warehouse):
    raw_tables = dict(InputTables(spark, tricky_dir))
    marts = {name: read_mart(spark, warehouse, name) for name in TABLE_SCHEMAS}
    raw_tables["raw_budget_credits_int"], get_raw_scans = with_scan_counter(
        raw_tables["raw_budget_credits_int"]
    )
    marts[FACTS], get_fact_scans = with_scan_counter(marts[FACTS])
    models = Models(raw_tables)
    for name in VIEWS:
        models.publish_view(name)
    baseline_scans = get_raw_scans()
    results_df = check_models(models, marts)
    assert (get_raw_scans() - baseline_scans, get_fact_scans()) == (1, 2)
    assert_same_rows(
        results_df.drop("rows_checked"), run_sql_spec(tricky_dir, "quality_suite")
    )


def test_shared_scan_counts_nulls_per_view_with_duplicate_rows(spark, tmp_path):
    duplicated_tables = {name: tricky_rows.TABLES[name] * 2 for name in RAW_TABLES}
    models = open_models(spark, write_source_tables(tmp_path, **duplicated_tables))
    views = {name: getattr(models, name) for name in VIEWS}
    columns = {name: view.columns for name, view in views.items()}
    checks = [NotNull(name, column) for name in VIEWS for column in columns[name]]
    shared_scan_df = run_checks(views, checks, models.traced(columns))
    assert_same_rows(shared_scan_df, run_checks(views, checks))
    assert {
        row["model_name"] for row in shared_scan_df.filter("failures > 0").collect()
    } == set(VIEWS)


def test_rebuild_fully_overwrites_previous_load(spark, configure, tricky_dir, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    clean_dir = write_source_tables(
        tmp_path / "in",
        raw_budget_credits_int=[make_credit_row(2018, 1, "Faros", "A", 5)],
    )
    for input_dir in (tricky_dir, clean_dir):
        jobs.build_and_test_warehouse(spark, input_dir, str(tmp_path))
    assert_marts_match_spec(spark, clean_dir, tmp_path)
    runs = read_run_log(spark, tmp_path).orderBy("started_at").collect()
    assert [run["status"] for run in runs] == ["failed", "succeeded"]


def test_facts_match_sql_spec_with_skewed_series_and_duplicate_rows(spark, tmp_path):
    skewed_series = [
        make_credit_row(2011 + n % 3, 1, "Faros", "Obras", n * 7919 % 5003, n)
        for n in range(60_000)
    ]
    duplicates = [make_credit_row(2012, 2, "Balsas", None, 800, 97)] * 60_000
    rows = skewed_series + duplicates + tricky_rows.CREDITS_INT
    input_dir = write_source_tables(
        tmp_path, **tricky_rows.TABLES | {"raw_budget_credits_int": rows}
    )
    assert_same_rows(
        jobs.fct_budget_execution(spark, input_dir), run_sql_spec(input_dir, FACTS)
    )


def test_facts_match_sql_spec_with_skewed_pdf_name_variants(spark, tmp_path):
    records = [
        (
            agency_code,
            f"Nombre {n % 5}",
            "Obras",
            str(n % 900 + 1),
            str(2011 + n % 2),
            "a.pdf",
        )
        for agency_code in ("1", "36")
        for n in range(70_000)
    ]
    input_dir = write_source_tables(
        tmp_path, **tricky_rows.TABLES | {"raw_pdf_extractions": records}
    )
    facts_df = open_models(spark, input_dir).fct_budget_execution
    assert "_slice" in get_final_plan(facts_df)
    assert_same_rows(facts_df, run_sql_spec(input_dir, FACTS))


def test_fact_table_shuffles_budget_lines_once_without_skew(spark, tricky_dir):
    facts_df = open_models(spark, tricky_dir).fct_budget_execution
    budget_lines_plan, _ = get_final_plan(facts_df).split("BroadcastExchange")
    assert budget_lines_plan.count("Exchange hashpartitioning") == 1
    assert not any(
        column in budget_lines_plan for column in ("ue_nombre", "monto_aprobado")
    )


def test_raw_source_registration_is_idempotent(spark, source_dir):
    expected = [
        {
            "table_name": table,
            "column_no": position,
            "column_name": column.split()[0],
            "data_type": column.split()[1],
            "row_count": len(read_input_rows(source_dir, table)),
        }
        for table in RAW_TABLES
        for position, column in enumerate(SCHEMAS[table].split(","), start=1)
    ]
    for _ in range(2):
        assert_same_rows(jobs.register_raw_sources(spark, source_dir), expected)
    assert {spark.catalog.getTable(table).tableType for table in RAW_TABLES} == {
        "EXTERNAL"
    }
    assert all(spark.catalog.getTable(table).description for table in RAW_TABLES)


def test_register_tables_drops_retired_tables_without_deleting_data(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/a_1")
    spark.range(4).write.parquet(f"{tmp_path}/a_2")
    spark.sql("CREATE DATABASE registry_test")
    register_tables(spark, {"old": f"{tmp_path}/a_1"}, "registry_test")
    tables = register_tables(
        spark, {"new": f"{tmp_path}/a_{{1,2}}"}, "registry_test", ["old"]
    )
    assert not spark.catalog.tableExists("registry_test.old")
    assert tables["new"].count() == 7

    spark.range(5).write.saveAsTable("registry_test.managed")
    with pytest.raises(ValueError, match="not an external table"):
        register_tables(spark, {}, "registry_test", retired=["managed"])
    assert spark.table("registry_test.managed").count() == 5


def test_published_marts_are_queryable_by_name_and_fully_overwritten(
    spark, tricky_dir, tmp_path
):
    updated_dir = write_source_tables(
        tmp_path / "in",
        raw_budget_credits_int=[make_credit_row(2044, 1, "Faros", "", 5)],
    )
    for input_dir in (tricky_dir, updated_dir, write_source_tables(tmp_path / "empty")):
        listing_df = jobs.publish_marts(
            spark, input_dir, f"{tmp_path}/el almacén", "published"
        )
        expected = []
        for table, schema in TABLE_SCHEMAS.items():
            rows = run_sql_spec(input_dir, table)
            assert_same_rows(spark.newSession().table(f"published.{table}"), rows)
            for name, data_type in map(str.split, schema.split(",")):
                null_count = sum(row[name] is None for row in rows)
                expected.append(
                    (
                        table,
                        name,
                        data_type,
                        name == "fiscal_year",
                        len(rows),
                        null_count,
                    )
                )
        assert sorted(map(tuple, listing_df.collect())) == sorted(expected)
