"""Test that refreshing late credits matches a full build and recomputes only the affected data."""

import random

import pytest

from erario.plans.reports.jobs import fact_summary
from erario.plans.warehouse import build, jobs, refresh
from erario.plans.warehouse.models import FACTS, Models, open_models, read_mart
from erario.plans.warehouse.staging import get_layout
from erario.sources.inputs import RAW_TABLES, InputTables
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
from tests.support.tricky_rows import make_credit_row, make_credit_2021_row

LATE_TABLE = "raw_budget_credits_2021"
GRAIN_COLUMNS = ("fiscal_year", "inciso", "denominacion_inciso", "categoria")


def build_marts(spark, source_dir: str, warehouse_dir) -> None:
    build.store_marts(spark, open_models(spark, source_dir), str(warehouse_dir))


def build_without_late_table(spark, source_dir: str, tmp_path) -> set[tuple]:
    """Build a warehouse in ``tmp_path`` without the late table and return its fact table keys."""
    on_time_tables = {
        name: read_input_rows(source_dir, name)
        for name in RAW_TABLES
        if name != LATE_TABLE
    }
    build_marts(
        spark, write_source_tables(tmp_path / "early", **on_time_tables), tmp_path
    )
    return set(
        map(tuple, read_mart(spark, tmp_path, FACTS).select(*GRAIN_COLUMNS).collect())
    )


def test_late_file_refresh_matches_full_build(spark, source_dir, tmp_path):
    existing_keys = build_without_late_table(spark, source_dir, tmp_path)
    facts = run_sql_spec(source_dir, FACTS)

    first_run_df = jobs.refresh_late_source(
        spark, source_dir, str(tmp_path), LATE_TABLE
    )
    expected = [
        dict(row, is_new=tuple(row[key] for key in GRAIN_COLUMNS) not in existing_keys)
        for row in facts
    ]
    assert_same_rows(first_run_df, expected)
    assert_marts_match_spec(spark, source_dir, tmp_path)

    second_run_df = jobs.refresh_late_source(
        spark, source_dir, str(tmp_path), LATE_TABLE
    )
    assert_same_rows(second_run_df, [dict(row, is_new=False) for row in facts])


def test_repeated_refresh_with_random_rows_and_names_that_sort_earlier(spark, tmp_path):
    rng = random.Random(17)

    def generate_rows(count: int, names: list[str | None]) -> list[tuple]:
        categories = ["Obras", "Becas", "", None]
        choices = (range(2005, 2025), range(1, 13), names, categories, range(1, 99))
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    pdf_rows = [
        (str(agency), name, category, str(amount), str(year), None)
        for year, agency, name, category, amount in generate_rows(300, ["Leído"])
    ]
    credits = [
        make_credit_row(*row) for row in generate_rows(900, [None] * 40 + ["Mareas"])
    ]
    source = write_source_tables(
        tmp_path / "in", raw_budget_credits_int=credits, raw_pdf_extractions=pdf_rows
    )
    build_marts(spark, source, tmp_path)
    for names in (["Mareas", "Faros", "Zonas"], ["Balsas", "AB", None]):
        append_parquet_file(
            source,
            LATE_TABLE,
            [
                make_credit_2021_row(*key, str(n))
                for *key, n in generate_rows(12, names)
            ],
        )
        jobs.refresh_late_source(spark, source, str(tmp_path), LATE_TABLE)
        assert_marts_match_spec(spark, source, tmp_path)


def test_refresh_rewrites_only_affected_year_partitions(spark, tmp_path):
    credits = [
        make_credit_row(year, 1, "Faros", "Obras", 5)
        for year in (2011, 2020, 2022, 2023)
    ]
    source = write_source_tables(
        tmp_path / "in",
        raw_budget_credits_int=[
            *credits,
            make_credit_row(2012, 2, "Balsas", "Obras", 5),
        ],
        raw_pdf_extractions=[("1", "Leído", "Obras", "7", "2005", "a.pdf")],
    )
    build_marts(spark, source, tmp_path)
    files_before = set((tmp_path / FACTS).glob("*/*.parquet"))
    append_parquet_file(
        source, LATE_TABLE, [make_credit_2021_row(2021, 1, "Faros", "Obras", "10")]
    )
    jobs.refresh_late_source(spark, source, str(tmp_path), LATE_TABLE)
    changed_files = set((tmp_path / FACTS).glob("*/*.parquet")) ^ files_before
    assert {file.parent.name for file in changed_files} == {
        "fiscal_year=2021",
        "fiscal_year=2022",
    }
    assert_marts_match_spec(spark, source, tmp_path)


def test_refresh_scans_existing_credits_only_for_names_lag_lookback_and_stale_years(
    spark, tricky_dir, tmp_path
):
    build_without_late_table(spark, tricky_dir, tmp_path)
    raw_tables = dict(InputTables(spark, tricky_dir))
    raw_tables["raw_budget_credits_int"], get_scan_count = with_scan_counter(
        raw_tables["raw_budget_credits_int"]
    )
    refresh.apply_late_credits(
        spark, Models(raw_tables), get_layout(LATE_TABLE), str(tmp_path)
    )
    assert get_scan_count() == 3
    assert_marts_match_spec(spark, tricky_dir, tmp_path)


def test_refresh_handles_nulls_duplicates_and_names_shared_across_sources(
    spark, tmp_path
):
    source = write_source_tables(
        tmp_path / "in",
        raw_budget_credits_int=[make_credit_row(2018, 1, "Faros", None, 5)] * 2,
        raw_pdf_extractions=[
            (code, "Leído", None, "7", f"200{code}", None) for code in "12"
        ],
    )
    build_marts(spark, source, tmp_path)
    late_keys = [
        (2021, 1, "Faros"),
        (2021, 1, None),
        (2021, 2, "Balsas"),
        (None, 1, "Aduanas"),
    ]
    append_parquet_file(
        source,
        LATE_TABLE,
        [make_credit_2021_row(*key, None, "10") for key in late_keys] * 2,
    )
    facts_df = jobs.refresh_late_source(spark, source, str(tmp_path), LATE_TABLE)
    new_keys = facts_df.filter("is_new").select(*GRAIN_COLUMNS[:3]).collect()
    assert set(map(tuple, new_keys)) == {*late_keys[:3], (2002, 2, "Balsas")}
    assert_marts_match_spec(spark, source, tmp_path)


def test_refresh_slices_series_skewed_by_late_rows(spark, tmp_path, monkeypatch):
    hot_key = (2021, 1, "Faros", "Obras")
    credits = [make_credit_row(*hot_key, n) for n in range(45_000)]
    source = write_source_tables(tmp_path / "in", raw_budget_credits_int=credits)
    build_marts(spark, source, tmp_path)
    append_parquet_file(
        source,
        LATE_TABLE,
        [make_credit_2021_row(*hot_key, str(n)) for n in range(45_000)],
    )
    plans, write_table = [], refresh.write_table

    def capture_plan_and_write(df, path, **options):
        plans.append(get_final_plan(df))
        return write_table(df, path, **options)

    monkeypatch.setattr(refresh, "write_table", capture_plan_and_write)
    jobs.refresh_late_source(spark, source, str(tmp_path), LATE_TABLE)
    assert "_slice" in plans[0]
    assert_marts_match_spec(spark, source, tmp_path)


def test_refresh_recovers_from_interrupted_partition_overwrite(
    spark, tricky_dir, tmp_path, monkeypatch
):
    build_without_late_table(spark, tricky_dir, tmp_path)
    write_table = refresh.write_table

    def write_partial_and_fail(df, path, **options):
        write_table(df.filter("inciso = 1"), path, **options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_table", write_partial_and_fail)
        jobs.refresh_late_source(spark, tricky_dir, str(tmp_path), LATE_TABLE)
    with pytest.raises(RuntimeError, match=f"no complete {FACTS}"):
        fact_summary(spark, tricky_dir, str(tmp_path))

    jobs.refresh_late_source(spark, tricky_dir, str(tmp_path), LATE_TABLE)
    assert_marts_match_spec(spark, tricky_dir, tmp_path)
    summary_df = fact_summary(spark, tricky_dir, str(tmp_path))
    assert_same_rows(summary_df, run_sql_spec(tricky_dir, "fact_summary"))


def test_incomplete_warehouse_triggers_full_build(spark, tricky_dir, tmp_path):
    (tmp_path / FACTS).mkdir()
    jobs.refresh_late_source(spark, tricky_dir, str(tmp_path), LATE_TABLE)
    assert_marts_match_spec(spark, tricky_dir, tmp_path)


def test_refresh_rejects_non_credit_tables(spark, tricky_dir, tmp_path):
    with pytest.raises(ValueError, match="none of the credit tables"):
        jobs.refresh_late_source(
            spark, tricky_dir, str(tmp_path), "raw_pdf_extractions"
        )
