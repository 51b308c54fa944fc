"""Registry of ingested datasets, deduplicated by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import join_lookup, join_payloads, salted_join
from erario.plans.ingest import csv_files
from erario.plans.ingest.downloads import resolve_downloads
from erario.session import checkpoint_to_shared_dir

_FILE_COLUMNS = ("download_id", "row_count", "column_count")


def candidates(catalog_dumps: DataFrame, budget_dumps: DataFrame) -> DataFrame:
    """Union catalog resources and budget dumps, each with a ``dataset_name`` and ``origin``."""
    catalog_datasets = catalog_dumps.withColumnRenamed("resource_name", "dataset_name")
    return catalog_datasets.withColumn("origin", F.lit("catalog")).unionByName(
        budget_dumps.withColumn("origin", F.lit("dump")), allowMissingColumns=True
    )


def parse_valid_files(requested_files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Parse and type the files that pass lenient ingestion, given one row per ``download_id``."""
    contents = downloads.select("download_id", "http_status", "content")
    files = csv_files.parse(
        join_payloads(
            contents, requested_files.dropna(subset="download_id"), "download_id"
        )
    )
    return csv_files.typed_leniently(files.filter(csv_files.is_ok()))


def build_dataset_registry(
    candidate_datasets: DataFrame, downloads: DataFrame, details: Mapping[str, Column]
) -> DataFrame:
    """Apply :func:`deduplicate_by_name` to the candidates, adding their shapes and ``details``.

    A detail is an expression over a file's ``header``, ``kinds`` and ``cells``. Each download is
    parsed once, even if several datasets share it. Deduplication runs on narrow rows; the details
    are then added with a salted join, so datasets sharing a download are spread across tasks.
    """
    resolved = resolve_downloads(candidate_datasets, downloads).dropna(
        subset="download_id"
    )
    files = parse_valid_files(resolved.select("download_id").distinct(), downloads)
    file_profiles = checkpoint_to_shared_dir(
        files.withColumns(dict(details)).select(*_FILE_COLUMNS, *details)
    )
    deduplicated = deduplicate_by_name(
        join_lookup(resolved, file_profiles.drop(*details), "download_id", how="inner")
    )
    if not details:
        return deduplicated
    payloads = file_profiles.select("download_id", *details)
    enriched = salted_join(
        checkpoint_to_shared_dir(deduplicated),
        payloads,
        "download_id",
        ["dataset_name"],
    )
    return enriched.select(*deduplicated.columns, *details)


def deduplicate_by_name(
    valid_candidates: DataFrame, details: Iterable[str] = ()
) -> DataFrame:
    """Deduplicate valid :func:`candidates` by name, counting the duplicates dropped for each.

    Budget dumps take precedence over catalog resources, then the highest package name and ID.
    """
    precedence = F.struct(F.col("origin") == "dump", "package_name", "resource_id")
    return (
        valid_candidates.groupBy("dataset_name")
        .agg(
            F.max_by(F.struct("origin", *_FILE_COLUMNS, *details), precedence).alias(
                "winner"
            ),
            (F.count("*") - 1).alias("replaced_count"),
        )
        .select("dataset_name", "winner.*", "replaced_count")
    )
