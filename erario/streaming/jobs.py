"""Entry points of the incremental jobs.

Each job stores its checkpoint and output table in its own subdirectory of ``state_dir`` and returns
the table after processing all available input. Rerun it with the same ``state_dir`` to ingest new
files; without one, it starts from scratch in a new shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.joins import broadcast_if_small
from erario.plans.ingest import catalog
from erario.plans.warehouse import staging, unified
from erario.plans.warehouse.models import open_models
from erario.session import new_scratch_dir
from erario.sources.inputs import read_input, stream_input
from erario.sources.tables import read_table
from erario.sources.upserts import UpsertTable
from erario.streaming import landing, totals
from erario.streaming.runner import run_available_now, upsert_stream

FILES_PER_BATCH = 10_000


def _get_job_state_dir(spark: SparkSession, state_dir: str | None, job: str) -> str:
    return f"{state_dir or new_scratch_dir(spark, 'streams')}/{job}"


def _upsert_aggregate(
    aggregate: DataFrame, keys: Sequence[str], job_dir: str
) -> DataFrame:
    table = UpsertTable(
        aggregate.sparkSession, f"{job_dir}/table", aggregate.schema, keys
    )
    return upsert_stream(aggregate, table, job_dir)


def stream_credit_totals(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each agency's yearly totals from credit files of any layout."""
    raw_streams = {
        layout.table: stream_input(spark, source_dir, layout.table, files_per_batch)
        for layout in staging.CREDIT_LAYOUTS
    }
    return _upsert_aggregate(
        totals.aggregate_credit_totals(staging.stage_credits(raw_streams)),
        ["fiscal_year", "inciso"],
        _get_job_state_dir(spark, state_dir, "credit_totals"),
    )


def stream_weekly_download_outcomes(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count successful, skipped and blocked downloads per weekly run to detect failing sources."""
    logs = {
        kind: stream_input(spark, source_dir, f"{kind}_downloads", files_per_batch)
        for kind in ("csv", "pdf")
    }
    job_dir = _get_job_state_dir(spark, state_dir, "download_outcomes")
    return _upsert_aggregate(
        totals.count_weekly_outcomes(logs), ["week_start", "kind"], job_dir
    )


def stream_catalog_upsert(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    datastore_url: str = catalog.DATASTORE_URL,
) -> DataFrame:
    """Upsert CSV resources by package; a newer version of a package replaces all its rows."""
    job_dir = _get_job_state_dir(spark, state_dir, "catalog_resources")
    responses = stream_input(spark, source_dir, "catalog_replies", files_per_batch)
    packages = catalog.get_latest_csv_lists(responses)

    def extract_resources(updated_packages: DataFrame, _: int = 0) -> DataFrame:
        return catalog.flatten_resources(updated_packages, datastore_url).drop(
            "url", "output_key"
        )

    table = UpsertTable(
        spark, f"{job_dir}/table", extract_resources(packages).schema, ["package_name"]
    )
    # A package with no remaining CSV resources is stored as a single row with a null resource_id.
    resources = upsert_stream(packages, table, job_dir, extract_resources)
    return resources.filter(F.col("resource_id").isNotNull())


def stream_unify_extractions(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new PDF records to the budget lines exactly once, validated and with canonical names."""
    job_dir = _get_job_state_dir(spark, state_dir, "unified_extractions")
    canonical_names = broadcast_if_small(open_models(spark, source_dir).names)
    records = stream_input(spark, source_dir, staging.PDF_TABLE, files_per_batch)
    lines = unified.extractions_to_lines(staging.stage_extractions(records))
    lines = unified.with_canonical_names(lines, canonical_names).select(
        unified.budget_id(), "*"
    )
    run_available_now(
        lines.writeStream.format("parquet").option("path", f"{job_dir}/table"), job_dir
    )
    return read_table(spark, f"{job_dir}/table", lines.schema)


def stream_pdf_landing(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Land new PDF downloads, deduplicated by file name, skipping files already in the lake."""
    job_dir = _get_job_state_dir(spark, state_dir, "pdf_landing")
    ledger = UpsertTable(
        spark, f"{job_dir}/table", landing.PDF_LEDGER_SCHEMA, ["file_name"]
    )
    lake_objects = read_input(spark, source_dir, "lake_objects")

    def land_batch(downloads: DataFrame, _: int) -> DataFrame:
        return landing.land_pdfs(
            downloads, ledger.read(), lake_objects, lake_dir or job_dir
        )

    downloads = stream_input(spark, source_dir, "pdf_downloads", files_per_batch)
    return upsert_stream(downloads, ledger, job_dir, land_batch).drop("fetched_at")


def stream_csv_landing(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep the latest valid download of each CSV URL, so a failed fetch never overwrites data."""
    job_dir = _get_job_state_dir(spark, state_dir, "csv_landing")
    ledger = UpsertTable(spark, f"{job_dir}/table", landing.CSV_LEDGER_SCHEMA, ["url"])

    def land_batch(downloads: DataFrame, batch_id: int) -> DataFrame:
        skip_log_path = f"{job_dir}/skipped/batch={batch_id}"
        return landing.land_csv_files(
            downloads, ledger.read(), lake_dir or job_dir, skip_log_path
        )

    downloads = stream_input(spark, source_dir, "csv_downloads", files_per_batch)
    return upsert_stream(downloads, ledger, job_dir, land_batch).select(
        "url",
        "attempt_count",
        "skipped_count",
        F.col("last.status").alias("last_status"),
        F.col("landed.download_id").alias("landed_download_id"),
        "landed.row_count",
        "landed.column_count",
    )
