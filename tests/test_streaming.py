"""Test that streaming output is independent of arrival order, batch size and restarts."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from erario.sources.inputs import SCHEMAS
from erario.sources.lake import storable_name
from erario.sources.upserts import UpsertTable
from erario.streaming import jobs
from tests.support import brute_force
from tests.support.tables import (
    append_parquet_file,
    assert_same_rows,
    read_input_rows,
    read_lake_files,
    run_sql_spec,
    write_source_tables,
)

STREAMED_TABLES = {
    "stream_credit_totals": [table for table in SCHEMAS if "credits" in table],
    "stream_weekly_download_outcomes": ["csv_downloads", "pdf_downloads"],
    "stream_catalog_upsert": ["catalog_replies"],
    "stream_unify_extractions": ["raw_pdf_extractions"],
    "stream_pdf_landing": ["pdf_downloads"],
    "stream_csv_landing": ["csv_downloads"],
}
NUM_BATCHES = 3


def attempts_by_url(source_dir: str) -> dict[str, list[brute_force.CsvFile]]:
    attempts = {}
    for row in brute_force.read_in_fetch_order(source_dir, "csv_downloads"):
        attempts.setdefault(row["url"], []).append(brute_force.read_csv(row))
    return attempts


def get_latest_valid_file(files: list[brute_force.CsvFile]) -> brute_force.CsvFile:
    return next(
        (f for f in reversed(files) if f.status == "ok"), brute_force.read_csv(None)
    )


def expected_rows(source_dir: str, job: str) -> list[dict]:
    if job != "stream_csv_landing":
        return run_sql_spec(source_dir, job)
    return [
        {
            "url": url,
            "attempt_count": len(files),
            "skipped_count": sum(file.status != "ok" for file in files),
            "last_status": files[-1].status,
            "landed_download_id": get_latest_valid_file(files).download_id,
            **get_latest_valid_file(files).shape(),
        }
        for url, files in attempts_by_url(source_dir).items()
    ]


def assert_files_landed(spark, source_dir: str, job: str, state_dir) -> None:
    if job == "stream_pdf_landing":
        contents = {
            r["download_id"]: r["content"]
            for r in read_input_rows(source_dir, "pdf_downloads")
        }
        assert read_lake_files(state_dir / "pdf_landing") == {
            f"raw/pdfs/{storable_name(row['file_name'])}": contents[row["download_id"]]
            or b""
            for row in expected_rows(source_dir, job)
        }
    if job == "stream_csv_landing":
        landing_dir = state_dir / "csv_landing"
        attempts = attempts_by_url(source_dir)
        landed_files = {
            key: [
                column.to_pylist()
                for column in pq.read_table(landing_dir / key).columns
            ]
            for key in read_lake_files(landing_dir)
        }
        assert landed_files == {
            f"raw/sources/{hashlib.sha256(url.encode()).hexdigest()}.parquet": file.typed_columns()
            for url, files in attempts.items()
            if (file := get_latest_valid_file(files)).status == "ok"
        }
        skipped_files = [
            f for files in attempts.values() for f in files if f.status != "ok"
        ]
        assert_same_rows(
            spark.read.parquet(f"{landing_dir}/skipped").select(
                "download_id", "status"
            ),
            [
                {"download_id": file.download_id, "status": file.status}
                for file in skipped_files
            ],
        )


def deliver_batches(source_dir: str, job: str, target_dir, newest_first: bool):
    """Write the static tables, then yield the input directory after appending each streaming batch."""
    streaming_tables = {
        table: read_input_rows(source_dir, table) for table in STREAMED_TABLES[job]
    }
    static_tables = {
        table: read_input_rows(source_dir, table)
        for table in SCHEMAS.keys() - streaming_tables.keys()
    }
    for rows in streaming_tables.values():
        random.Random(1).shuffle(rows)
        rows.sort(key=lambda row: row.get("fetched_at", 0), reverse=newest_first)
    input_dir = write_source_tables(target_dir, **static_tables)
    for batch_id in range(NUM_BATCHES):
        for table, rows in streaming_tables.items():
            start, end = (
                len(rows) * n // NUM_BATCHES for n in (batch_id, batch_id + 1)
            )
            append_parquet_file(input_dir, table, rows[start:end])
        yield input_dir


@pytest.mark.parametrize("job", STREAMED_TABLES)
@pytest.mark.parametrize("newest_first", [False, True], ids=["in order", "late"])
def test_each_run_processes_all_available_data(
    spark, tricky_dir, tmp_path, job, newest_first
):
    run_job = getattr(jobs, job)
    state_dir = tmp_path / "state"
    for input_dir in deliver_batches(tricky_dir, job, tmp_path / "in", newest_first):
        assert_same_rows(
            run_job(spark, input_dir, str(state_dir)), expected_rows(input_dir, job)
        )
    assert_files_landed(spark, tricky_dir, job, state_dir)

    def get_output_mtimes() -> dict:
        files = [path for path in state_dir.rglob("*") if path.is_file()]
        return {
            path: path.stat().st_mtime_ns
            for path in files
            if "checkpoint" not in path.parts
        }

    mtimes_before = get_output_mtimes()
    assert_same_rows(
        run_job(spark, input_dir, str(state_dir)), expected_rows(tricky_dir, job)
    )
    assert get_output_mtimes() == mtimes_before


@pytest.mark.parametrize("job", [job for job in STREAMED_TABLES if "unify" not in job])
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    spark, tricky_dir, tmp_path, monkeypatch, job
):
    *_, input_dir = deliver_batches(tricky_dir, job, tmp_path / "in", newest_first=True)
    original_upsert = UpsertTable.upsert
    failure_points = {1: "before", 2: "after"}

    def failing_upsert(table, changes, commit_id):
        failure_point = failure_points.pop(commit_id, None)
        if failure_point == "before":
            changes.collect()
        else:
            original_upsert(table, changes, commit_id)
        if failure_point:
            raise InterruptedError("stopped for the test")

    def run_job():
        return getattr(jobs, job)(
            spark, input_dir, f"{tmp_path}/state", files_per_batch=1
        )

    monkeypatch.setattr(UpsertTable, "upsert", failing_upsert)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_job()
    assert_same_rows(run_job(), expected_rows(tricky_dir, job))
    assert_files_landed(spark, tricky_dir, job, tmp_path / "state")


def test_csv_landing_in_one_batch(spark, source_dir):
    result_df = jobs.stream_csv_landing(spark, source_dir)
    assert_same_rows(result_df, expected_rows(source_dir, "stream_csv_landing"))
