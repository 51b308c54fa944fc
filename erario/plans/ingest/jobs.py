"""Entry points that read the fetch logs and load the lake.

Each ingest writes its files and its report (under ``reports/``) to ``lake_dir``, which defaults to
a new shared scratch directory, and returns the stored report. For ``details``, see
:class:`DatasetIngest`. ``datastore_url`` is the base URL used to look up dumps in the fetch log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from erario.operators.joins import repartition_if_underutilized
from erario.operators.profiles import describe_schemas
from erario.plans.ingest import (
    catalog,
    credit_dumps,
    csv_files,
    datasets,
    documents,
    history,
    inventory,
    side_tables,
)
from erario.plans.ingest.catalog import DATASTORE_URL
from erario.plans.ingest.datasets import DatasetIngest
from erario.session import new_scratch_dir
from erario.sources.csv_tables import read_csv_table
from erario.sources.inputs import read_input
from erario.sources.lake import (
    CATALOG_PREFIX,
    MANIFEST_PREFIX,
    report_path,
    source_table_path,
)
from erario.sources.lake_listing import list_lake
from erario.sources.registry import register_tables
from erario.sources.tables import write_table


def catalog_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the catalogue's current packages and their available formats."""
    return catalog.get_latest_packages(read_input(spark, source_dir, "catalog_replies"))


def catalog_csv_resources(
    spark: SparkSession, source_dir: str, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """List the catalogue's current CSV resources with their URLs and lake output keys."""
    return catalog.get_csv_resources(
        read_input(spark, source_dir, "catalog_replies"), datastore_url
    )


def catalog_resource_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the catalogue's packages, datastore dumps and direct CSV downloads."""
    return catalog.count_resources(read_input(spark, source_dir, "catalog_replies"))


def _parse_all_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    downloads = read_input(spark, source_dir, "csv_downloads").drop("url", "fetched_at")
    return csv_files.parse(repartition_if_underutilized(downloads, "download_id"))


def csv_download_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each downloaded CSV file's row and column counts, or why it failed validation."""
    return _parse_all_csv_files(spark, source_dir).drop("header", "records")


def csv_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the schema of every valid CSV file from all of its values."""
    return csv_files.column_types(
        csv_files.typed_leniently(_parse_all_csv_files(spark, source_dir))
    )


def csv_typed_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all valid CSV files, regardless of schema, into one table of typed cells."""
    return csv_files.explode_typed_cells(
        csv_files.typed_leniently(_parse_all_csv_files(spark, source_dir))
    )


def _run_ingest(
    ingest: DatasetIngest, requested: DataFrame, source_dir: str, lake_dir: str | None
) -> DataFrame:
    spark = requested.sparkSession
    downloads = read_input(spark, source_dir, "csv_downloads")
    return ingest.land(requested, downloads, lake_dir or new_scratch_dir(spark, "lake"))


def ingest_catalog_csv(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the catalogue's CSV resources from their direct URLs, with strict type inference."""
    requested = datasets.select_catalog_files(catalog_csv_resources(spark, source_dir))
    ingest = DatasetIngest(
        "ingest_catalog_csv", CATALOG_PREFIX, csv_files.typed_strictly
    )
    return _run_ingest(ingest, requested, source_dir, lake_dir).drop("column_types")


def ingest_portal_csv(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the manifest's transparency portal CSV files, with strict type inference."""
    requested = datasets.select_portal_files(
        read_input(spark, source_dir, "dataset_manifest")
    )
    ingest = DatasetIngest(
        "ingest_portal_csv", MANIFEST_PREFIX, csv_files.typed_strictly
    )
    return _run_ingest(ingest, requested, source_dir, lake_dir).drop("column_types")


def ingest_catalog_datastore(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    datastore_url: str = DATASTORE_URL,
    **details: Column,
) -> DataFrame:
    """Land the catalogue's CSV resources through the datastore, with lenient type inference."""
    requested = datasets.select_catalog_dumps(
        catalog_csv_resources(spark, source_dir, datastore_url)
    )
    ingest = DatasetIngest(
        "ingest_catalog_datastore", CATALOG_PREFIX, csv_files.typed_leniently, details
    )
    return _run_ingest(ingest, requested, source_dir, lake_dir)


def ingest_budget_dumps(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    datastore_url: str = DATASTORE_URL,
    **details: Column,
) -> DataFrame:
    """Land the named budget datasets from the datastore, with lenient type inference."""
    requested = datasets.select_budget_dumps(
        read_input(spark, source_dir, "dataset_manifest"), datastore_url
    )
    ingest = DatasetIngest(
        "ingest_budget_dumps", MANIFEST_PREFIX, csv_files.typed_leniently, details
    )
    return _run_ingest(ingest, requested, source_dir, lake_dir)


def credit_dumps_to_staging(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    datastore_url: str = DATASTORE_URL,
) -> DataFrame:
    """Land the credit dumps as one source table per layout and return the staged rows."""
    tables = credit_dumps.land_tables(
        datasets.select_budget_dumps(
            read_input(spark, source_dir, "dataset_manifest"), datastore_url
        ),
        read_input(spark, source_dir, "csv_downloads"),
        lake_dir or new_scratch_dir(spark, "lake"),
    )
    return credit_dumps.stage_tables(tables)


def register_side_tables(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    database: str | None = None,
    datastore_url: str = DATASTORE_URL,
) -> DataFrame:
    """Land budget plans, execution history and agencies as SQL tables and return their schemas."""
    requested = side_tables.list_dataset_urls(
        read_input(spark, source_dir, "dataset_manifest"),
        catalog_csv_resources(spark, source_dir, datastore_url),
        datastore_url,
    )
    downloads = read_input(spark, source_dir, "csv_downloads")
    locations = side_tables.land_tables(
        requested, downloads, lake_dir or new_scratch_dir(spark, "lake")
    )
    return describe_schemas(register_tables(spark, locations, database, retired=()))


def register_catalog_history(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    database: str | None = None,
    datastore_url: str = DATASTORE_URL,
) -> DataFrame:
    """Land the catalogue's credit and execution history by unit as a SQL table and return it."""
    requested = datasets.select_catalog_dumps(
        catalog_csv_resources(spark, source_dir, datastore_url)
    )
    path = source_table_path(
        lake_dir or new_scratch_dir(spark, "lake"), history.HISTORY_TABLE
    )
    write_table(
        history.build_unit_history(
            requested, read_input(spark, source_dir, "csv_downloads")
        ),
        path,
    )
    return register_tables(spark, {history.HISTORY_TABLE: path}, database, retired=())[
        history.HISTORY_TABLE
    ]


def import_csv_table(
    spark: SparkSession,
    csv_path: str,
    table: str,
    lake_dir: str | None = None,
    split_lines: bool = False,
) -> DataFrame:
    """Land CSV files from storage as one typed table, for datasets too large for a fetch log."""
    path = source_table_path(lake_dir or new_scratch_dir(spark, "lake"), table)
    return write_table(read_csv_table(spark, csv_path, split_lines), path)


def page_pdf_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each web page's report links as absolute URLs, numbered in order of appearance."""
    return documents.extract_report_links(read_input(spark, source_dir, "site_pages"))


def ingest_pdf_documents(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land each linked PDF report once, skipping cached files and failed downloads."""
    lake_dir = lake_dir or new_scratch_dir(spark, "lake")
    downloads = read_input(spark, source_dir, "pdf_downloads")
    lake_objects = read_input(spark, source_dir, "lake_objects")
    plan = documents.plan_landing(
        page_pdf_links(spark, source_dir), downloads, lake_objects
    )
    report = documents.land(plan, downloads, lake_dir)
    return write_table(report, report_path(lake_dir, "ingest_pdf_documents")).drop(
        "stored_path"
    )


def pdf_corruption_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the downloaded PDF files and flag those that extraction must skip."""
    return documents.validate_pdfs(read_input(spark, source_dir, "pdf_downloads"))


def lake_listing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the lake's raw files, for use as the next run's ``lake_objects`` input."""
    return list_lake(spark, lake_dir)


def lake_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the lake listing by raw prefix."""
    return inventory.build_inventory(read_input(spark, source_dir, "lake_objects"))


def lake_landing_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the lake listing with the catalogue and the manifest."""
    return inventory.find_landing_gaps(
        catalog_csv_resources(spark, source_dir),
        read_input(spark, source_dir, "dataset_manifest"),
        read_input(spark, source_dir, "lake_objects"),
    )
