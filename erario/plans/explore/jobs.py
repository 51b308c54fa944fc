"""Entry points for profiling the datasets landed by the datastore and dump ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.plans.explore import profiles, registry
from erario.plans.ingest import datasets
from erario.plans.ingest.catalog import DATASTORE_URL
from erario.plans.ingest.downloads import resolve_downloads
from erario.plans.ingest.inventory import filter_files_by_prefix
from erario.plans.ingest.jobs import catalog_csv_resources
from erario.sources.inputs import read_input
from erario.sources.lake import CATALOG_PREFIX, MANIFEST_PREFIX
from erario.sources.lake_listing import list_lake, read_footers

CREDIT_DATASET_PREFIX = "credito_"


def _load_named_datasets(
    spark: SparkSession, source_dir: str, datastore_url: str, *profile_names: str
) -> DataFrame:
    candidate_datasets = registry.candidates(
        datasets.select_catalog_dumps(
            catalog_csv_resources(spark, source_dir, datastore_url)
        ),
        datasets.select_budget_dumps(
            read_input(spark, source_dir, "dataset_manifest"), datastore_url
        ),
    )
    downloads = read_input(spark, source_dir, "csv_downloads")
    return registry.build_dataset_registry(
        candidate_datasets, downloads, profiles.details(*profile_names)
    )


def _run_profile(
    spark: SparkSession, source_dir: str, datastore_url: str, name: str
) -> DataFrame:
    return profiles.report(
        _load_named_datasets(spark, source_dir, datastore_url, name), name
    )


def dataset_registry(
    spark: SparkSession, source_dir: str, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """List the ingested datasets by name, with their origin and row and column counts."""
    return _load_named_datasets(spark, source_dir, datastore_url)


def dataset_column_profile(
    spark: SparkSession, source_dir: str, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """List every dataset's columns with their types and null counts."""
    return _run_profile(spark, source_dir, datastore_url, "dataset_column_profile")


def dataset_numeric_summary(
    spark: SparkSession, source_dir: str, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """Summarize every numeric column of every dataset, with exact quartiles."""
    return _run_profile(spark, source_dir, datastore_url, "dataset_numeric_summary")


def dataset_previews(
    spark: SparkSession, source_dir: str, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """Return the first five records of every dataset, with one output row per cell."""
    return _run_profile(spark, source_dir, datastore_url, "dataset_previews")


def dataset_budget_columns(
    spark: SparkSession, source_dir: str, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """Search all headers for budget keywords and flag the budget files."""
    return _run_profile(spark, source_dir, datastore_url, "dataset_budget_columns")


def save_dataset_profiles(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str,
    datastore_url: str = DATASTORE_URL,
) -> DataFrame:
    """Write the registry and all profiles from one pass over the files; return the registry."""
    profiled_datasets = _load_named_datasets(
        spark, source_dir, datastore_url, *profiles.PROFILES
    )
    return profiles.save_registry_and_profiles(profiled_datasets, lake_dir)


def credit_dump_schema_drift(
    spark: SparkSession, source_dir: str, datastore_url: str = DATASTORE_URL
) -> DataFrame:
    """Report schema drift across the credit dumps, to decide which files can share a table."""
    dumps = datasets.select_budget_dumps(
        read_input(spark, source_dir, "dataset_manifest"), datastore_url
    )
    downloads = read_input(spark, source_dir, "csv_downloads")
    datasets_per_download = (
        resolve_downloads(
            dumps.filter(F.col("dataset_name").startswith(CREDIT_DATASET_PREFIX)),
            downloads,
        )
        .groupBy("download_id")
        .agg(
            F.count("*").alias("datasets"), F.min("dataset_name").alias("first_dataset")
        )
    )
    return profiles.compute_schema_drift(
        registry.parse_valid_files(datasets_per_download, downloads)
    )


def lake_file_schemas(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report the stored schema of each dataset file in the lake; flag budget and corrupt files."""
    files = filter_files_by_prefix(
        list_lake(spark, lake_dir), (CATALOG_PREFIX, MANIFEST_PREFIX)
    )
    footers = read_footers(
        files.filter(F.col("object_path").endswith(".parquet")), lake_dir
    )
    return profiles.summarize_file_schemas(footers)
