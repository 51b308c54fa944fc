"""Entry points for a scheduler.

Every step is idempotent: it either overwrites its own output or skips output that already exists,
so an interrupted run can safely be rerun.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from erario.plans.explore import profiles, registry
from erario.plans.extraction.jobs import extract_pdf_records
from erario.plans.extraction.readers import Reader, table_line_reader
from erario.plans.ingest import credit_dumps, csv_files, datasets
from erario.plans.ingest import jobs as ingest
from erario.plans.ingest.catalog import DATASTORE_URL
from erario.plans.runs import summaries
from erario.plans.warehouse import build
from erario.plans.warehouse.models import FACTS, Models, open_models, read_mart
from erario.session import new_scratch_dir, run_in_parallel
from erario.sources.inputs import RAW_TABLES, read_input
from erario.sources.lake import (
    CATALOG_PREFIX,
    MANIFEST_PREFIX,
    PDF_PREFIX,
    source_table_path,
)
from erario.sources.run_log import recorded_run

WEEKLY_INGESTS = (
    ingest.ingest_catalog_csv,
    ingest.ingest_portal_csv,
    ingest.ingest_pdf_documents,
)


def ingest_and_explore(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    datastore_url: str = DATASTORE_URL,
) -> DataFrame:
    """Run the initial load: populate the lake, profile every dataset and summarize each raw prefix.

    Datasets are profiled during ingestion to avoid parsing any file twice.
    """
    lake_dir = lake_dir or new_scratch_dir(spark, "lake")
    ingest_args = (spark, source_dir, lake_dir)
    profile_kwargs = profiles.details(*profiles.PROFILES)
    ingest_tasks = {
        CATALOG_PREFIX: partial(
            ingest.ingest_catalog_datastore,
            *ingest_args,
            datastore_url,
            **profile_kwargs,
        ),
        MANIFEST_PREFIX: partial(
            ingest.ingest_budget_dumps, *ingest_args, datastore_url, **profile_kwargs
        ),
        PDF_PREFIX: partial(ingest.ingest_pdf_documents, *ingest_args),
    }
    reports = run_in_parallel(spark, ingest_tasks)
    candidates = registry.candidates(reports[CATALOG_PREFIX], reports[MANIFEST_PREFIX])
    unique_datasets = registry.deduplicate_by_name(
        candidates.filter(csv_files.is_ok()), profiles.PROFILES
    )
    profiles.save_registry_and_profiles(unique_datasets, lake_dir)
    return summaries.summarize_load(
        reports, read_input(spark, source_dir, "lake_objects")
    )


def weekly_refresh(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the three ingest jobs in parallel, then build the warehouse and run its quality checks.

    The build starts only if all ingest jobs succeed. The run is logged as failed if a step raises
    or a check fails; the summary is still returned after a failed check. If ``database`` is given,
    the marts are registered in it.
    """
    lake_dir = lake_dir or new_scratch_dir(spark, "lake")
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    ingest_tasks = {
        job.__name__: partial(job, spark, source_dir, lake_dir)
        for job in WEEKLY_INGESTS
    }
    with recorded_run(spark, warehouse_dir, "weekly_refresh") as failures:
        reports = run_in_parallel(spark, ingest_tasks)
        check_results = build.build_and_check(
            spark, open_models(spark, source_dir), warehouse_dir
        )
        if database:
            build.register_marts(spark, warehouse_dir, database)
        failures.extend(build.format_failed_checks(check_results))
    return summaries.summarize_refresh(reports, check_results)


def build_from_downloads(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    warehouse_dir: str | None = None,
    reader: Reader = table_line_reader,
    datastore_url: str = DATASTORE_URL,
) -> DataFrame:
    """Build and check the warehouse from downloaded CSV and PDF bytes, and return the fact table.

    The four raw tables are rebuilt in the lake rather than read as inputs: three from the credit
    dumps, and one from the saved LLM responses and any unprocessed PDFs.
    """
    lake_dir = lake_dir or new_scratch_dir(spark, "lake")
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    with recorded_run(spark, warehouse_dir, "build_from_downloads") as failures:
        manifest = read_input(spark, source_dir, "dataset_manifest")
        dumps = datasets.select_budget_dumps(manifest, datastore_url)
        downloads = read_input(spark, source_dir, "csv_downloads")
        tasks = {
            "credits": partial(credit_dumps.land_tables, dumps, downloads, lake_dir),
            "reports": partial(
                extract_pdf_records, spark, source_dir, lake_dir, reader
            ),
        }
        run_in_parallel(spark, tasks)
        raw_tables = {
            name: spark.read.parquet(source_table_path(lake_dir, name))
            for name in RAW_TABLES
        }
        check_results = build.build_and_check(spark, Models(raw_tables), warehouse_dir)
        failures.extend(build.format_failed_checks(check_results))
    return read_mart(spark, warehouse_dir, FACTS)
