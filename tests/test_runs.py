"""End-to-end tests for the initial load, the weekly refresh and the build from downloads."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from erario.plans.explore import jobs as explore
from erario.plans.explore.profiles import PROFILES
from erario.plans.runs import jobs
from erario.sources.inputs import RAW_TABLES, SCHEMAS
from erario.sources.run_log import read_run_log
from tests.support import brute_force, tricky_rows
from tests.support.tables import (
    append_parquet_file,
    assert_marts_match_spec,
    assert_same_rows,
    read_input_rows,
    read_lake_files,
    run_sql_spec,
)

FIRST_LOAD_INGESTS = {
    "raw/ckan/": "ingest_catalog_datastore",
    "raw/transparency/": "ingest_budget_dumps",
    "raw/pdfs/": "ingest_pdf_documents",
}


def expected_ingest_report(source_dir: str, job: str) -> list[dict]:
    if job == "ingest_pdf_documents":
        return brute_force.ingest_pdfs(source_dir)[0]
    return [row for row, _ in brute_force.ingested(source_dir, job)]


def expected_first_load_summary(source_dir: str) -> list[dict]:
    object_paths = [
        row["object_path"] for row in read_input_rows(source_dir, "lake_objects")
    ]
    summary = []
    for prefix, job in FIRST_LOAD_INGESTS.items():
        report = expected_ingest_report(source_dir, job)
        landed = [row for row in report if row["status"] == "ok"]
        cached_count = sum(row["status"] == "cached" for row in report)
        existing_files = {
            path
            for path in object_paths
            if path.startswith(prefix) and not path.endswith("/")
        }
        summary.append(
            {
                "prefix": prefix,
                "attempted": len(report),
                "landed": len(landed),
                "cached": cached_count,
                "skipped": len(report) - len(landed) - cached_count,
                "rows_landed": sum(row.get("row_count", 0) for row in landed),
                "files_after": len(
                    existing_files | {row["output_key"] for row in landed}
                ),
            }
        )
    return summary


def expected_weekly_summary(source_dir: str) -> list[dict]:
    ingest_jobs = ("ingest_catalog_csv", "ingest_portal_csv", "ingest_pdf_documents")
    counts = Counter(
        (job, row["status"])
        for job in ingest_jobs
        for row in expected_ingest_report(source_dir, job)
    )
    counts.update(
        ("test", row["status"]) for row in run_sql_spec(source_dir, "quality_suite")
    )
    for row in run_sql_spec(source_dir, "build_and_test_warehouse"):
        counts["build", row["model_name"]] = row["row_count"]
    return [
        {"task": task, "item": item, "item_count": n}
        for (task, item), n in counts.items()
    ]


def test_first_load_summary(spark, source_dir):
    assert_same_rows(
        jobs.ingest_and_explore(spark, source_dir),
        expected_first_load_summary(source_dir),
    )


def test_first_load_saves_profiles_and_is_idempotent(spark, tricky_dir, tmp_path):
    jobs.ingest_and_explore(spark, tricky_dir, str(tmp_path))
    first_run_files = read_lake_files(tmp_path)
    jobs.ingest_and_explore(spark, tricky_dir, str(tmp_path))
    assert read_lake_files(tmp_path) == first_run_files
    explore.save_dataset_profiles(spark, tricky_dir, f"{tmp_path}/apart")
    for name in ["dataset_registry", *PROFILES]:
        saved_df = spark.read.parquet(f"{tmp_path}/profiles/{name}")
        assert_same_rows(saved_df, getattr(explore, name)(spark, tricky_dir))
        assert_same_rows(
            saved_df, spark.read.parquet(f"{tmp_path}/apart/profiles/{name}")
        )


def test_weekly_summary(spark, source_dir):
    assert_same_rows(
        jobs.weekly_refresh(spark, source_dir), expected_weekly_summary(source_dir)
    )


def test_failed_ingest_blocks_build_until_rerun(spark, tmp_path):
    source, lake, warehouse = (
        tmp_path / name for name in ("source", "lake", "warehouse")
    )
    for table in SCHEMAS.keys() - {"site_pages"}:
        append_parquet_file(source, table, tricky_rows.TABLES[table])
    with pytest.raises(AnalysisException, match="site_pages"):
        jobs.weekly_refresh(spark, str(source), str(lake), str(warehouse))
    assert "raw/transparency/empresas.parquet" in read_lake_files(lake)
    assert [path.name for path in warehouse.iterdir()] == ["run_log"]
    assert [run["status"] for run in read_run_log(spark, warehouse).collect()] == [
        "failed"
    ]

    append_parquet_file(source, "site_pages", tricky_rows.SITE_PAGES)
    summary_df = jobs.weekly_refresh(
        spark, str(source), str(lake), str(warehouse), "weekly"
    )
    assert_same_rows(summary_df, expected_weekly_summary(str(source)))
    facts_df = spark.newSession().table("weekly.fct_budget_execution")
    assert_same_rows(facts_df, run_sql_spec(str(source), "fct_budget_execution"))


def test_build_from_downloads_matches_build_from_landed_tables(
    spark, source_dir, tmp_path
):
    facts_df = jobs.build_from_downloads(
        spark, source_dir, f"{tmp_path}/lake", str(tmp_path)
    )

    landed_dir = tmp_path / "landed"
    landed_dir.mkdir()
    for table in SCHEMAS:
        if table in RAW_TABLES:
            (landed_dir / f"{table}.parquet").symlink_to(
                tmp_path / "lake/processed/tables" / table
            )
        else:
            append_parquet_file(landed_dir, table, [])
    assert_same_rows(facts_df, run_sql_spec(str(landed_dir), "fct_budget_execution"))
    assert_marts_match_spec(spark, str(landed_dir), tmp_path)

    credits = brute_force.stage_credit_dumps(source_dir)
    assert len(run_sql_spec(str(landed_dir), "stg_budget_credits")) == len(credits)
    extracted_pdfs = {
        row["pdf_source_file"]
        for row in read_input_rows(str(landed_dir), "raw_pdf_extractions")
    }
    assert extracted_pdfs >= {
        row["pdf_source_file"]
        for row in brute_force.consolidate_checkpoints(source_dir)
    }
